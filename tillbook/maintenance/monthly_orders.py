"""A copy of the orders table partitioned by month, so period reports can use partition pruning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tillbook.functions.dates import in_months, trunc_to_month
from tillbook.functions.money import coalesce_zero
from tillbook.sources.catalog import record_dependent
from tillbook.sources.schema import ORDERS
from tillbook.sources.warehouse import Warehouse

ORDERS_BY_MONTH = "orders_by_month"


def write_month_partitions(
    warehouse: Warehouse, months: list[date | None] | None = None
) -> None:
    """Overwrite the given month partitions (all by default). Must run inside a transaction."""
    orders = warehouse.read(ORDERS)
    record_dependent(warehouse, ORDERS_BY_MONTH, "summary", [ORDERS])
    if months is None:
        warehouse.notes_on(ORDERS_BY_MONTH)["orders"] = warehouse.stamp(ORDERS)
    else:
        orders = orders.filter(in_months("order_date", months))
    # Range partitioning splits a large month across many tasks and writes a small month as one
    # file instead of one per task.
    partitioned_df = (
        orders.withColumn("order_month", trunc_to_month("order_date"))
        .repartitionByRange("order_month", "order_id")
        .sortWithinPartitions("order_month", "order_id")
    )
    warehouse.replace_partitions(
        ORDERS_BY_MONTH, partitioned_df, "order_month", cleared=months
    )


def read_recent_orders(warehouse: Warehouse, today: date, days_back: int) -> DataFrame:
    """Return a superset of the orders from the last ``days_back`` days.

    Reads only the relevant months if the partitioned copy is up to date, otherwise the full table.
    """
    source_version = warehouse.notes_on(ORDERS_BY_MONTH).get("orders")
    if source_version is None or source_version != warehouse.stamp(ORDERS):
        return warehouse.read(ORDERS)
    first_month = (today - timedelta(days_back)).replace(day=1)
    recent_orders = warehouse.read(ORDERS_BY_MONTH).filter(
        col("order_month") >= first_month
    )
    return recent_orders.select(ORDERS.columns)


def compute_monthly_control_totals(monthly_orders: DataFrame) -> DataFrame:
    """Compute monthly control totals to reconcile the partitioned copy with the orders table."""
    return monthly_orders.groupBy(
        col("order_month").cast("timestamp_ntz").alias("month")
    ).agg(
        count("*").alias("row_count"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.sum("total_amount").alias("amount_total"),
        count("notes").alias("rows_with_notes"),
        coalesce_zero(F.sum(length("notes"))).alias("notes_length"),
    )
