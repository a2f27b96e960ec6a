"""The weekly load, which ingests all four feeds into the shop tables in dependency order."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillbook.audit.jobs import audit_order_merge
from tillbook.defaults import LOAD_TIME
from tillbook.functions.money import TOTAL_TYPE
from tillbook.ingest.jobs import (
    import_customers,
    import_orders_json,
    update_totals_after_import,
)
from tillbook.operators.joins import matching, union_all
from tillbook.plans.summary_refresh import SALES_SUMMARY, refresh_stored_summary
from tillbook.sources.quarantine import quarantine_table_name
from tillbook.sources.schema import (
    AUDIT_LOG,
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_CSV_LINES,
    ORDER_CHANGES,
    ORDER_INTAKE,
    ORDER_ITEMS,
    ORDERS,
    TableSpec,
)
from tillbook.sources.warehouse import Table, Warehouse, name_of, open_target

logger = logging.getLogger(__name__)

# Maps each output table to its input feeds and the amount expression to sum.
OUTPUT_TABLES = {
    CUSTOMERS: ((CUSTOMER_INTAKE,), None),
    ORDERS: ((ORDER_CHANGES, ORDER_INTAKE), "total_amount"),
    ORDER_ITEMS: ((ITEM_CSV_LINES,), "quantity * unit_price"),
    AUDIT_LOG: ((), None),
    SALES_SUMMARY: ((), "total_sales"),
}

_PROGRESS_KEY = "weekly load"


def load_weekly_feeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Load sign-ups, order changes, orders and line items; update totals, audit log and summary.

    Completed steps are recorded and skipped until a feed changes. Each step also tracks the rows it
    has ingested, so rerunning it after an interruption is idempotent. Returns one summary row per
    output table.
    """
    warehouse = open_target(spark, source, target)
    target = warehouse.path
    feed_stamps = [
        warehouse.stamp(feed) for feeds, _ in OUTPUT_TABLES.values() for feed in feeds
    ]
    progress = warehouse.notes_on(ORDERS).get(_PROGRESS_KEY, {})
    completed = progress["finished"] if progress.get("feeds") == feed_stamps else []
    steps = {
        "sign-ups": partial(import_customers, now=now),
        "order changes": partial(audit_order_merge, now=now),
        "order ids": _reserve_changed_ids,
        "orders": partial(import_orders_json, now=now),
        "lines and totals": update_totals_after_import,
        "summary": refresh_stored_summary,
    }
    for name, step in steps.items():
        if name in completed:
            continue
        step(spark, source, target)
        warehouse, completed = Warehouse(spark, target, source), [*completed, name]
        with warehouse.transaction():
            warehouse.notes_on(ORDERS)[_PROGRESS_KEY] = {
                "feeds": feed_stamps,
                "finished": completed,
            }
        logger.info("Step %r is finished.", name)
    return union_all(
        _summarize_loaded_table(warehouse, table, *config)
        for table, config in OUTPUT_TABLES.items()
    )


def _reserve_changed_ids(spark: SparkSession, source: str, target: str) -> None:
    """Reserve all ids in the change feed, even from rejected changes, so new orders avoid them."""
    warehouse = Warehouse(spark, target, source)
    with warehouse.transaction():
        warehouse.reserve_ids(ORDERS, warehouse.read(ORDER_CHANGES))


def _summarize_loaded_table(
    warehouse: Warehouse, table: Table, feeds: tuple[TableSpec, ...], amount: str | None
) -> DataFrame:
    def count_rejected(feed: TableSpec) -> Column:
        df = matching(
            warehouse.read(quarantine_table_name(feed)), warehouse.read(feed), feed.key
        )
        return df.agg(count("*")).scalar()

    max_id = F.max(table.key) if isinstance(table, TableSpec) else lit(None)
    return warehouse.read(table).agg(
        lit(name_of(table)).alias("table_name"),
        count("*").alias("row_count"),
        max_id.cast("bigint").alias("max_id"),
        sum(map(count_rejected, feeds), lit(0)).cast("bigint").alias("rows_rejected"),
        (F.sum(expr(amount)) if amount else lit(None))
        .cast(TOTAL_TYPE)
        .alias("amount_total"),
    )
