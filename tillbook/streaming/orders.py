"""Streaming jobs for orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillbook.functions.dates import trunc_to_month
from tillbook.functions.money import lifetime_value
from tillbook.operators.joins import lookup_join, matching, union_all
from tillbook.reports.customers import aggregate_customer_metrics
from tillbook.sources.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse, get_schema_ddl, open_target
from tillbook.streaming.runner import TriggerConfig, read_stream, run_stream
from tillbook.streaming.tables import KeyedTable, read_key_range

ARRIVED_ORDERS_TABLE = "product_sales_orders"
PENDING_LINES_TABLE = "product_sales_waiting_lines"
BUYERS_TABLE = "product_sales_buyers"

_PRODUCT_MONTH_KEY = ["product_id", "month"]
_BUYER_KEY = [*_PRODUCT_MONTH_KEY, "customer_id"]
_BUYER_SORT_COLUMNS = ["month", "customer_id"]


def stream_lifetime_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain order metrics and lifetime value for each customer with orders in ``lifetime_values``."""
    warehouse = open_target(spark, source, target)
    metrics_df = aggregate_customer_metrics(
        read_stream(spark, source, ORDERS, pace)
    ).select(
        "customer_id",
        "order_count",
        "total_spent",
        "first_order",
        "last_order",
        lifetime_value().alias("lifetime_value"),
    )
    table = KeyedTable(warehouse, "lifetime_values", ["customer_id"])
    with warehouse.transaction():
        table.start_empty(get_schema_ddl(metrics_df))
    run_stream(warehouse, table.name, metrics_df, table.upsert, pace)
    return table.read()


def stream_product_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain units sold and exact distinct buyer counts per product and month in ``product_sales``.

    Orders and lines arrive independently, with unbounded delay. A stream-stream join would keep
    every line in state indefinitely; here a line is buffered only until its order arrives. Each
    batch reads only the relevant key ranges of the stored orders, lines, buyers and monthly totals.
    """
    warehouse = open_target(spark, source, target)
    orders_df = read_stream(spark, source, ORDERS, pace).select(
        "order_id", "customer_id", trunc_to_month("order_date").alias("month")
    )
    lines_df = read_stream(spark, source, ORDER_ITEMS, pace).drop(
        "unit_price", "discount"
    )
    pending_table = KeyedTable(
        warehouse, PENDING_LINES_TABLE, ["order_id", "order_item_id"], ["order_id"]
    )
    sales_table = KeyedTable(
        warehouse,
        "product_sales",
        _PRODUCT_MONTH_KEY,
        sorted_by=_PRODUCT_MONTH_KEY[::-1],
    )
    with warehouse.transaction():
        warehouse.create(ARRIVED_ORDERS_TABLE, get_schema_ddl(orders_df))
        pending_table.start_empty(get_schema_ddl(lines_df))
        warehouse.create(
            BUYERS_TABLE, "product_id bigint, month date, customer_id bigint"
        )
        sales_table.start_empty(
            "product_id bigint, month date, total_sold bigint, unique_customers bigint"
        )

    def process_batch(batch_df: DataFrame) -> None:
        is_line = col("order_item_id").isNotNull()
        new_orders_df = batch_df.filter(~is_line).select(orders_df.columns)
        warehouse.append(ARRIVED_ORDERS_TABLE, new_orders_df.orderBy("order_id"))
        sales_df = _join_lines_to_orders(
            pending_table,
            batch_df.filter(is_line).select(lines_df.columns),
            new_orders_df,
        )
        increments_df = _compute_sales_increments(
            warehouse, sales_df.filter(col("month").isNotNull())
        )
        sales_table.accumulate(
            increments_df, {"total_sold": F.sum, "unique_customers": F.sum}
        )

    run_stream(
        warehouse,
        sales_table.name,
        union_all([orders_df, lines_df]),
        process_batch,
        pace,
    )
    enriched_df = sales_table.read().join(warehouse.read(PRODUCTS), "product_id")
    month = col("month").cast("timestamp_ntz")
    return enriched_df.select(
        "product_id", month, "product_name", "total_sold", "unique_customers"
    )


def _join_lines_to_orders(
    pending_table: KeyedTable, new_lines_df: DataFrame, new_orders_df: DataFrame
) -> DataFrame:
    """Join new and pending lines to their orders, buffering unmatched lines in the pending table."""
    ready_lines_df = pending_table.matching(new_orders_df, ["order_id"]).withColumn(
        "waited", lit(True)
    )
    lines_df = union_all([new_lines_df, ready_lines_df])
    lookup_df = union_all([new_lines_df, new_orders_df])
    orders_df = read_key_range(
        pending_table.warehouse, ARRIVED_ORDERS_TABLE, lookup_df, "order_id"
    )
    orders_df = matching(orders_df, lookup_df, "order_id").withColumn(
        "arrived", lit(True)
    )
    joined_df = stage(
        lookup_join(lines_df, orders_df, "order_id", "left", spread_by="order_item_id")
    )
    pending_table.upsert(
        joined_df.filter("waited OR arrived IS NULL"), deleted=isnotnull("arrived")
    )
    return joined_df.filter("arrived")


def _compute_sales_increments(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Return units sold and new buyer counts per product and month, and record those buyers as seen."""
    units_df = sales_df.select(*_BUYER_KEY, "quantity")
    seen_df = matching(
        read_key_range(warehouse, BUYERS_TABLE, units_df, *_BUYER_SORT_COLUMNS),
        units_df,
        _BUYER_KEY,
    )
    unseen_df = (
        units_df.select(_BUYER_KEY).distinct().join(seen_df, _BUYER_KEY, "left_anti")
    )
    new_buyers_df = warehouse.append(
        BUYERS_TABLE, unseen_df.orderBy(*_BUYER_SORT_COLUMNS)
    )
    return (
        union_all([units_df.drop("customer_id"), new_buyers_df])
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").alias("total_sold"),
            count("customer_id").alias("unique_customers"),
        )
    )
