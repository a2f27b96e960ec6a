"""Jobs that load source feeds into target tables.

Rejected rows are written to ``<feed>_quarantine`` with the rejection reason. Every job is
idempotent: rerunning it on the same feed, even after an interruption, creates no duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from tillbook.defaults import LOAD_TIME
from tillbook.ingest import external_orders, order_changes, receipts, sign_ups
from tillbook.ingest.item_lines import validate_lines
from tillbook.ingest.order_messages import MESSAGE_FIELDS, validate_messages
from tillbook.maintenance.totals import (
    apply_total_updates,
    compute_line_totals,
    compute_total_updates,
)
from tillbook.operators.inserts import append_rows, apply_defaults
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import filter_newer_rows
from tillbook.sources.catalog import record_dependent
from tillbook.sources.columns import require_columns
from tillbook.sources.quarantine import quarantine_table_name, quarantine_rows
from tillbook.sources.schema import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_CSV_LINES,
    ORDER_EXPORT,
    ORDER_INTAKE,
    ORDER_ITEMS,
    ORDERS,
)
from tillbook.sources.scratch import scratch_scope, stage
from tillbook.sources.warehouse import Warehouse, open_target

APPLIED_SIGN_UPS_TABLE = "customer_intake_applied"
EXTERNAL_ORDERS_TABLE = "external_orders"
TOTAL_UPDATES_TABLE = "order_total_updates"


def import_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Insert a customer per valid sign-up with an unused email. Returns a receipt per sign-up."""
    warehouse = open_target(spark, source, target)
    intake = warehouse.read(CUSTOMER_INTAKE).distinct()
    pending = receipts.pending(warehouse, CUSTOMER_INTAKE, intake)
    validated = sign_ups.validate_sign_ups(
        pending, warehouse.read(CUSTOMERS), sign_ups.get_valid_sign_ups(pending)
    )
    loaded = receipts.load(warehouse, CUSTOMER_INTAKE, CUSTOMERS, validated, now)
    return loaded.select("intake_id", "outcome", *CUSTOMERS.columns)


def append_customer_batches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Load each batch of sign-ups atomically. Returns the outcome of every batch.

    Rejected rows still reserve their email, since their batch may be resubmitted. Late-arriving
    rows of a rejected batch are also rejected. Those of a committed batch are validated together
    as its remainder; committed customers are not rolled back, as they may already have orders.
    """
    warehouse = open_target(spark, source, target)
    intake = warehouse.read(CUSTOMER_INTAKE)
    pending = receipts.pending(warehouse, CUSTOMER_INTAKE, intake.distinct())
    with scratch_scope():
        validated = stage(
            sign_ups.validate_sign_ups(pending, warehouse.read(CUSTOMERS), intake)
        )
        receipt_tables = filter(
            warehouse.has, [receipts.receipts_table_name(CUSTOMER_INTAKE)]
        )
        validated = sign_ups.reject_invalid_batches(
            validated, *map(warehouse.read, receipt_tables)
        )
        id_order = ["batch_id", "intake_id"]
        loaded = receipts.load(
            warehouse, CUSTOMER_INTAKE, CUSTOMERS, validated, now, id_order
        )
    # Receipts for individually imported sign-ups have a null batch_id.
    return sign_ups.summarize_batches(loaded.filter(col("batch_id").isNotNull()))


def upsert_customers_by_email(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert customers from the latest sign-up for each email in the feed.

    Sign-ups that are not newer than the last one applied are skipped, so a rerun is a no-op.
    Returns the customer table with an ``action``: 'updated', 'inserted' or 'kept'.
    """
    warehouse = open_target(spark, source, target)
    customers = warehouse.read(CUSTOMERS)
    intake = warehouse.read(CUSTOMER_INTAKE)
    latest = sign_ups.get_latest_per_email(intake, customers)
    if warehouse.has(APPLIED_SIGN_UPS_TABLE):
        latest = filter_newer_rows(
            latest,
            warehouse.read(APPLIED_SIGN_UPS_TABLE),
            "email",
            sign_ups.SIGN_UP_SORT_COLUMNS,
        )
    with warehouse.transaction():
        record_dependent(warehouse, APPLIED_SIGN_UPS_TABLE, "table", [CUSTOMERS])
        latest = warehouse.append(APPLIED_SIGN_UPS_TABLE, latest)
        updates = latest.filter("action = 'updated'")
        inserts = latest.filter("action = 'inserted'")
        quarantine_rows(
            warehouse,
            CUSTOMER_INTAKE,
            sign_ups.get_invalid_sign_ups(intake),
            CUSTOMER_INTAKE.key,
        )
        warehouse.replace(
            CUSTOMERS, sign_ups.update_customer_details(customers, updates, now)
        )
        append_rows(
            warehouse,
            CUSTOMERS,
            inserts,
            order_by=["intake_id"],
            now=now,
            screened=True,
        )
    actions = latest.select("email", "action")
    merged = lookup_join(
        warehouse.read(CUSTOMERS), actions, "email", "left", spread_by="customer_id"
    )
    return merged.select(*CUSTOMERS.columns, "action").fillna({"action": "kept"})


def import_orders_json(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Parse JSON messages and load them into the order table. Returns a receipt per message."""
    warehouse = open_target(spark, source, target)
    pending = receipts.pending(
        warehouse, ORDER_INTAKE, warehouse.read(ORDER_INTAKE).distinct()
    )
    loaded = receipts.load(
        warehouse, ORDER_INTAKE, ORDERS, validate_messages(pending, now), now
    )
    field_names = [field.name for field in MESSAGE_FIELDS]
    return loaded.select("message_id", "outcome", "order_id", *field_names)


def import_order_items_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse CSV lines and load them into the order item table. Returns a receipt per line."""
    return _import_lines(open_target(spark, source, target))


def update_totals_after_import(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Import CSV order items, then incrementally recompute the totals of the affected orders.

    A high-water mark on the item id also picks up items from earlier or interrupted imports.
    Returns the orders from the latest non-empty update, as stored in ``order_total_updates``.
    """
    warehouse = open_target(spark, source, target)
    imported = _import_lines(warehouse).filter(col("outcome") == receipts.INSERTED)
    high_water_mark = warehouse.notes_on(ORDER_ITEMS).get("totalled below")
    if high_water_mark == warehouse.next_id(ORDER_ITEMS):
        return warehouse.read(TOTAL_UPDATES_TABLE)
    if high_water_mark is not None:
        imported = imported.filter(col("order_item_id") >= high_water_mark)

    orders = warehouse.read(ORDERS)
    items = warehouse.read(ORDER_ITEMS)
    affected_orders = imported.groupBy("order_id").agg(count("*").alias("lines_added"))
    affected_items = lookup_join(
        items, affected_orders, "order_id", "left_semi", spread_by="order_item_id"
    )
    updates = compute_total_updates(
        orders.join(affected_orders, "order_id", "left_semi"),
        compute_line_totals(affected_items),
    )
    with warehouse.transaction():
        updates = warehouse.replace(
            TOTAL_UPDATES_TABLE, affected_orders.join(updates, "order_id")
        )
        warehouse.replace(ORDERS, apply_total_updates(orders, updates))
        warehouse.notes_on(ORDER_ITEMS)["totalled below"] = warehouse.next_id(
            ORDER_ITEMS
        )
    return updates


def merge_order_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change data capture (CDC) feed into the order table.

    Returns the table with an ``action``: 'updated', 'inserted' or 'kept'.
    """
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        net_changes = order_changes.merge(warehouse)
    action = when(isnull("before"), "inserted").otherwise("updated").alias("action")
    merged = warehouse.read(ORDERS).join(
        net_changes.select("order_id", action), "order_id", "left"
    )
    return merged.fillna({"action": "kept"})


def load_external_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Load an external ``orders.parquet`` using the shop's order schema. Returns the table.

    The ids come from the external system, so rows go to a separate ``external_orders`` table.
    """
    warehouse = open_target(spark, source, target)
    require_columns(warehouse, ORDER_EXPORT)
    orders, rejected = external_orders.split_valid_and_rejected(
        warehouse.read(ORDER_EXPORT)
    )
    with warehouse.transaction():
        warehouse.replace(quarantine_table_name(EXTERNAL_ORDERS_TABLE), rejected)
        return warehouse.replace(
            EXTERNAL_ORDERS_TABLE, apply_defaults(orders, ORDERS, now)
        )


def _import_lines(warehouse: Warehouse) -> DataFrame:
    pending = receipts.pending(
        warehouse, ITEM_CSV_LINES, warehouse.read(ITEM_CSV_LINES)
    )
    return receipts.load(
        warehouse, ITEM_CSV_LINES, ORDER_ITEMS, validate_lines(pending), LOAD_TIME
    )
