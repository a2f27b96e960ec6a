"""Materialized monthly summaries, which only change when they are refreshed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from tillbook.functions.dates import in_months, trunc_to_month
from tillbook.functions.money import is_completed
from tillbook.ingest import order_changes
from tillbook.operators.joins import union_all
from tillbook.reports.sales import sales_summary
from tillbook.sources.catalog import materialize, record_dependent
from tillbook.sources.schema import ORDERS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse, open_target

SALES_SUMMARY = "sales_summary"
SALES_BY_MONTH = "sales_by_month"
MONTHLY_METRICS = ("order_count", "total_sales", "min_order", "max_order")


def store_sales_summary(warehouse: Warehouse, refresh: bool = False) -> DataFrame:
    """Materialize ``sales_summary`` if it does not exist or ``refresh`` is set.

    Must be called inside a transaction.
    """
    summary = sales_summary(warehouse.read(ORDERS))
    return materialize(warehouse, SALES_SUMMARY, summary, [ORDERS], refresh)


def refresh_stored_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute the materialized ``sales_summary`` from the current orders and return it."""
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        return store_sales_summary(warehouse, refresh=True)


def refresh_sales_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the orders, then fully refresh the materialized summary.

    Returns the summary both before (``stage`` 'stale') and after ('refreshed') the refresh.
    """
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        store_sales_summary(warehouse)
    with warehouse.transaction():
        order_changes.merge(warehouse)
    snapshots = {"stale": warehouse.read(SALES_SUMMARY)}
    with warehouse.transaction():
        snapshots["refreshed"] = store_sales_summary(warehouse, refresh=True)
    return union_all(
        df.select(lit(name).alias("stage"), "*") for name, df in snapshots.items()
    )


def refresh_changed_months(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed and overwrite only the changed partitions of ``sales_by_month``.

    Returns the changed months with their old and new metrics. If other jobs have modified the
    orders since the last refresh, all months are compared so that the summary stays correct.
    """
    warehouse = open_target(spark, source, target)
    if not warehouse.has(SALES_BY_MONTH):
        with warehouse.transaction():
            record_dependent(warehouse, SALES_BY_MONTH, "summary", [ORDERS])
            _write_month_partitions(warehouse, sales_summary(warehouse.read(ORDERS)))

    with warehouse.transaction():
        was_current = warehouse.notes_on(SALES_BY_MONTH)["orders"] == warehouse.stamp(
            ORDERS
        )
        changes = order_changes.merge(warehouse)
        old_summary, orders = warehouse.read(SALES_BY_MONTH), warehouse.read(ORDERS)
        if was_current:
            affected_months = get_affected_months(changes)
            old_summary = old_summary.filter(in_months("first_day", affected_months))
            orders = orders.filter(in_months("order_date", affected_months))
        diff_df = stage(diff_summaries(old_summary, sales_summary(orders)))
        changed_months = [
            row[0] for row in diff_df.select(trunc_to_month("month")).collect()
        ]
        _write_month_partitions(
            warehouse, diff_df.filter("action != 'removed'"), changed_months
        )
    return diff_df


def get_affected_months(changes: DataFrame) -> list[date | None]:
    """Return the months in which a completed order was added, removed or updated."""
    versions = order_changes.drop_noop_changes(changes).select(
        inline(array("before", "after"))
    )
    months = (
        versions.filter(is_completed()).select(trunc_to_month("order_date")).distinct()
    )
    return [row[0] for row in months.collect()]


def diff_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the months that were 'added', 'removed' or 'updated' between two summaries."""
    sides = {"old": old, "new": new}
    paired = (
        union_all(
            df.select("month", struct(*MONTHLY_METRICS).alias(side))
            for side, df in sides.items()
        )
        .groupBy("month")
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    action = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("updated")
    )
    return paired.filter(~col("old").eqNullSafe(col("new"))).select(
        "month",
        action.alias("action"),
        col("old.order_count").alias("old_order_count"),
        col("old.total_sales").alias("old_total_sales"),
        "new.*",
    )


def _write_month_partitions(
    warehouse: Warehouse,
    summary: DataFrame,
    months_to_clear: list[date | None] | None = None,
) -> None:
    df = summary.select(
        "month", *MONTHLY_METRICS, trunc_to_month("month").alias("first_day")
    )
    # Each row gets its own file and opening files dominates the cost, so write on all cores.
    repartitioned_df = df.repartition(
        warehouse.spark.sparkContext.defaultParallelism, "first_day"
    )
    warehouse.replace_partitions(
        SALES_BY_MONTH, repartitioned_df, "first_day", months_to_clear
    )
    warehouse.notes_on(SALES_BY_MONTH)["orders"] = warehouse.stamp(ORDERS)
