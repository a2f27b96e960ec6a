"""The seven bulk updates in sequence, and the dead rows they leave behind."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.defaults import LOAD_TIME
from tillbook.health.space import count_live_and_dead_tuples, list_data_files
from tillbook.maintenance import steps
from tillbook.maintenance.jobs import DEFAULT_RUN_ID
from tillbook.maintenance.totals import filter_changed_totals
from tillbook.operators.joins import union_all
from tillbook.sources.counting import CountingWarehouse
from tillbook.sources.schema import CUSTOMERS, ORDERS, TableSpec
from tillbook.sources.scratch import scratch_scope, create_local_df
from tillbook.sources.warehouse import Warehouse, open_target

logger = logging.getLogger(__name__)

LOG_COLUMNS = {
    "step_number": "int",
    "step_name": "string",
    "table_name": "string",
    "rows_changed": "bigint",
    "rows_after": "bigint",
}


class Step(NamedTuple):
    """An update of one table. ``apply`` returns the rows that it inserted, deleted or altered.

    A step either only inserts, only deletes, or ``alters`` rows and can count them as ``altered``.
    """

    name: str
    table: TableSpec
    apply: Callable[..., DataFrame]
    alters: bool


def build_maintenance_steps(now: datetime) -> list[Step]:
    """The updates in the order they run. Each purge removes the copies made just before it."""

    def step(
        update: Callable, table: TableSpec, alters: bool = False, **arguments
    ) -> Step:
        return Step(update.__name__, table, partial(update, **arguments), alters)

    def recompute_order_totals(warehouse: Warehouse, **options) -> DataFrame:
        return filter_changed_totals(steps.recompute_order_totals(warehouse, **options))

    return [
        step(recompute_order_totals, ORDERS, alters=True),
        step(steps.clone_orders, ORDERS, now=now),
        step(steps.delete_marked_orders, ORDERS),
        step(steps.clone_customers, CUSTOMERS, now=now),
        step(steps.delete_customers_like, CUSTOMERS),
        step(steps.append_customer_address, CUSTOMERS, alters=True),
        step(steps.set_order_addresses, ORDERS, alters=True),
    ]


def run_bulk_maintenance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_id: str = DEFAULT_RUN_ID,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the seven bulk updates, each as a version of its own, and return the step log.

    A step is committed together with its log line, so running the same ``run_id`` again picks up
    after the last finished step.
    """
    log = _run_steps(CountingWarehouse(open_target(spark, source, target)), run_id, now)
    ddl = ", ".join(f"{name} {kind}" for name, kind in LOG_COLUMNS.items())
    return create_local_df(
        spark, [[line[name] for name in LOG_COLUMNS] for line in log], ddl
    )


def table_churn(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_id: str = DEFAULT_RUN_ID,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Measure the dead rows and stored bytes of a maintenance run, finishing it if need be."""
    warehouse = CountingWarehouse(open_target(spark, source, target))
    with warehouse.transaction():
        for spec in (ORDERS, CUSTOMERS):
            if not warehouse.has(spec):
                warehouse.replace(spec, warehouse.read(spec))
    log = _run_steps(warehouse, run_id, now)

    def measure(spec: TableSpec) -> DataFrame:
        numbers = [line["version"] for line in log if line["table_name"] == spec.name]
        states = [warehouse.at_version(number) for number in (numbers[0] - 1, *numbers)]
        folders = sorted({folder for state in states for folder in state.folders(spec)})
        size = list_data_files(spark, folders).agg(F.sum("size_bytes")).scalar()
        figures = count_live_and_dead_tuples(
            [state.read(spec) for state in _select_versions_to_compare(states, spec)],
            spec.key,
        )
        return figures.select(
            lit(spec.name).alias("tablename"), size.alias("size_bytes"), "*"
        )

    return union_all(map(measure, (ORDERS, CUSTOMERS)))


def _select_versions_to_compare(
    states: list[Warehouse], spec: TableSpec
) -> list[Warehouse]:
    """The versions, except those whose folders are all read again as part of the next.

    An append leaves no row dead and adds only new ids, so the versions on either side of it lack
    the same earlier rows.
    """
    rewritten = [
        state
        for state, following in pairwise(states)
        if not set(state.folders(spec)) <= set(following.folders(spec))
    ]
    return [*rewritten, states[-1]]


def _run_steps(warehouse: CountingWarehouse, run_id: str, now: datetime) -> list[dict]:
    note = f"bulk maintenance {run_id}"
    for number, step in enumerate(build_maintenance_steps(now), start=1):
        if number <= len(warehouse.notes_on(ORDERS).get(note, [])):
            continue
        with scratch_scope(), warehouse.transaction():
            changed = _apply_and_count(step, warehouse)
            line = {
                "step_number": number,
                "step_name": step.name,
                "table_name": step.table.name,
                "rows_changed": changed,
                "rows_after": warehouse.row_count(step.table),
                "version": warehouse.version + 1,
            }
            warehouse.notes_on(ORDERS).setdefault(note, []).append(line)
        logger.info("Step %d, %s, changed %d rows.", number, step.name, changed)
    return warehouse.notes_on(ORDERS)[note]


def _apply_and_count(step: Step, warehouse: CountingWarehouse) -> int:
    """Run a step. Its own writes tell how many rows it changed."""
    if step.alters:
        altered = Observation()
        step.apply(warehouse, altered=altered)
        return altered.get["rows"]
    before = warehouse.row_count(step.table)
    step.apply(warehouse)
    return abs(warehouse.row_count(step.table) - before)
