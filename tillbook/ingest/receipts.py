"""Exactly-once loading of a feed.

Each feed row gets one receipt, which records its outcome and the row that was stored. The target
table, quarantine, receipts and next id are committed atomically, and rows that already have a
receipt are skipped. Loads are therefore idempotent: they can be retried after any failure, or
rerun incrementally on a feed that has new rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators.inserts import apply_defaults, assign_ids
from tillbook.operators.joins import union_all
from tillbook.sources.catalog import record_dependent
from tillbook.sources.quarantine import quarantine_rows
from tillbook.sources.schema import TableSpec
from tillbook.sources.scratch import scratch_scope, stage
from tillbook.sources.warehouse import Warehouse

INSERTED = "inserted"


def receipts_table_name(feed: TableSpec) -> str:
    """Return the name of the feed's receipts table."""
    return f"{feed.name}_receipts"


def pending(warehouse: Warehouse, feed: TableSpec, df: DataFrame) -> DataFrame:
    """Return the rows that have no receipt yet. ``df`` must be unique on the feed's key."""
    if not warehouse.has(receipts_table_name(feed)):
        return df
    return df.join(warehouse.read(receipts_table_name(feed)), feed.key, "left_anti")


@scratch_scope()
def load(
    warehouse: Warehouse,
    feed: TableSpec,
    table: TableSpec,
    screened: DataFrame,
    now: datetime,
    id_order: Sequence[str] | None = None,
) -> DataFrame:
    """Insert or quarantine pending rows by ``outcome``, and return all of the feed's receipts.

    ``screened`` contains the feed's columns and the values for the target table's columns. Ids are
    assigned in ``id_order``, which defaults to the feed's key.
    """
    id_order = list(id_order or [feed.key])
    screened = stage(screened)
    accepted = screened.filter(col("outcome") == INSERTED)
    start_id = warehouse.next_id(table)
    rejected = screened.filter(col("outcome") != INSERTED)
    new_rows = apply_defaults(
        assign_ids(accepted, table, id_order, start_id), table, now
    )
    receipts = union_all(
        [
            new_rows.select(*id_order, "outcome", *table.columns),
            rejected.select(*id_order, "outcome"),
        ]
    )
    with warehouse.transaction():
        record_dependent(warehouse, receipts_table_name(feed), "table", [table])
        receipts = warehouse.append(receipts_table_name(feed), receipts)
        inserted = warehouse.append(table, receipts.filter(col("outcome") == INSERTED))
        warehouse.keep_next_id(table, start_id + inserted.count())
        quarantine_rows(
            warehouse, feed, rejected.select(*feed.columns, "outcome"), feed.key
        )
    return warehouse.read(receipts_table_name(feed))
