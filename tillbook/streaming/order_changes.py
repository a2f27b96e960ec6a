"""Streaming jobs for the order change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from tillbook.functions.dates import trunc_to_month
from tillbook.functions.money import TOTAL_TYPE, is_completed
from tillbook.functions.ranges import any_of
from tillbook.ingest.order_changes import (
    CHANGE_SORT_COLUMNS,
    CHANGED_COLUMNS,
    is_delete,
    is_rejected,
)
from tillbook.operators.joins import union_all
from tillbook.operators.ordered import get_latest_per_key
from tillbook.sources.quarantine import quarantine_rows
from tillbook.sources.schema import ORDER_CHANGES, ORDERS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import open_target
from tillbook.streaming.runner import TriggerConfig, read_stream, run_stream
from tillbook.streaming.tables import KeyedTable

LIVE_SUMMARY_TABLE = "live_sales_summary"


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return a stream of the latest change per order, plus each rejected change as its own row.

    Deletes are retained in the state, so a late-arriving older change cannot undo one.
    """
    keyed_df = changes_df.withColumn(
        "rejected_id", when(is_rejected(), col("change_id"))
    )
    return get_latest_per_key(
        keyed_df, ["order_id", "rejected_id"], CHANGE_SORT_COLUMNS
    ).drop("rejected_id")


def stream_order_upserts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Apply the change feed to ``live_orders``, which is initialized from the orders table."""
    warehouse = open_target(spark, source, target)
    live_orders_table = KeyedTable(warehouse, "live_orders", ["order_id"])
    null_change_id = lit(None).cast("bigint").alias("last_change_id")
    with warehouse.transaction():
        live_orders_table.start_from(
            warehouse.read(ORDERS).select("order_id", *CHANGED_COLUMNS, null_change_id)
        )

    def process_batch(batch_df: DataFrame) -> None:
        rejected_df = batch_df.filter(is_rejected()).withColumn(
            "outcome", lit("null_value")
        )
        quarantine_rows(warehouse, ORDER_CHANGES, rejected_df, ORDER_CHANGES.key)
        valid_df = batch_df.filter(~is_rejected()).withColumnRenamed(
            "change_id", "last_change_id"
        )
        live_orders_table.upsert(valid_df, deleted=is_delete())

    changes_df = get_latest_changes(read_stream(spark, source, ORDER_CHANGES, pace))
    run_stream(warehouse, live_orders_table.name, changes_df, process_batch, pace)
    return live_orders_table.read()


def stream_sales_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Incrementally maintain monthly aggregates of completed orders in ``live_sales_summary``.

    Amounts are stored twice: sorted by order ID to look up the row a change replaces, and by month
    to recompute a month. A batch therefore reads only its own orders and the months whose minimum
    or maximum was retracted.
    """
    warehouse = open_target(spark, source, target)
    sales_by_order = KeyedTable(
        warehouse, "live_sales", ["order_id"], sorted_by=["order_id"]
    )
    sales_by_month = KeyedTable(
        warehouse, "live_sales_by_month", ["order_id"], sorted_by=["month"]
    )
    month = trunc_to_month("order_date").alias("month")
    if not warehouse.has(LIVE_SUMMARY_TABLE):
        with warehouse.transaction():
            completed_df = warehouse.read(ORDERS).filter(is_completed())
            sales_by_order.start_from(
                completed_df.select("order_id", month, "total_amount")
            )
            sales_by_month.start_from(sales_by_order.read())
            warehouse.replace(
                LIVE_SUMMARY_TABLE, _summarize_sales(sales_by_order.read())
            )

    def process_batch(batch_df: DataFrame) -> None:
        is_sale = (~is_delete() & is_completed()).eqNullSafe(True)
        with_month_df = batch_df.withColumn("month", month)
        retracted_df = sales_by_order.matching(batch_df, ["order_id"])
        for table in (sales_by_order, sales_by_month):
            table.upsert(with_month_df, deleted=~is_sale)
        summary_df = warehouse.read(LIVE_SUMMARY_TABLE)
        updated_df = update_summary(
            summary_df,
            retracted_df,
            with_month_df.filter(is_sale),
            sales_by_month.read(),
        )
        warehouse.replace(LIVE_SUMMARY_TABLE, updated_df)

    changes_df = read_stream(spark, source, ORDER_CHANGES, pace).filter(~is_rejected())
    run_stream(
        warehouse,
        LIVE_SUMMARY_TABLE,
        get_latest_changes(changes_df),
        process_batch,
        pace,
    )
    avg_order_value = try_divide(col("total_sales").cast("double"), "priced_orders")
    return warehouse.read(LIVE_SUMMARY_TABLE).select(
        col("month").cast("timestamp_ntz"),
        "order_count",
        "total_sales",
        avg_order_value.alias("avg_order_value"),
        "min_order",
        "max_order",
    )


def update_summary(
    summary_df: DataFrame,
    retracted_df: DataFrame,
    added_df: DataFrame,
    all_sales_df: DataFrame,
) -> DataFrame:
    """Return the monthly summary with retracted sales removed and added sales included.

    Counts and sums are updated with deltas. A minimum or maximum cannot be, so months whose
    minimum or maximum was retracted, and only those, are recomputed from ``all_sales_df``.
    """
    negative_deltas_df = _summarize_sales(retracted_df).select(
        "month",
        *(
            (-col(name)).alias(name)
            for name in ("order_count", "priced_orders", "total_sales")
        ),
        col("min_order").alias("least_lost"),
        col("max_order").alias("greatest_lost"),
    )
    min_order = F.min("min_order")
    max_order = F.max("max_order")
    needs_recompute = (F.min("least_lost") <= min_order) | (
        F.max("greatest_lost") >= max_order
    )
    merged_df = stage(
        union_all([summary_df, _summarize_sales(added_df), negative_deltas_df])
        .groupBy("month")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("priced_orders").alias("priced_orders"),
            F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
            min_order.alias("min_order"),
            max_order.alias("max_order"),
            needs_recompute.eqNullSafe(True).alias("in_doubt"),
        )
        .filter("order_count > 0")
    )
    stale_months = [
        row[0] for row in merged_df.filter("in_doubt").select("month").collect()
    ]
    recomputed_df = _summarize_sales(
        all_sales_df.filter(any_of([*map(col("month").eqNullSafe, stale_months)]))
    )
    return merged_df.filter("NOT in_doubt").drop("in_doubt").unionByName(recomputed_df)


def _summarize_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy("month").agg(
        count("*").alias("order_count"),
        count("total_amount").alias("priced_orders"),
        F.sum("total_amount").alias("total_sales"),
        F.min("total_amount").alias("min_order"),
        F.max("total_amount").alias("max_order"),
    )
