"""Audit log jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.audit import entries, verification
from tillbook.defaults import LOAD_TIME
from tillbook.ingest import order_changes
from tillbook.operators.inserts import apply_defaults, assign_ids
from tillbook.sources.schema import AUDIT_LOG, CUSTOMERS, ORDERS
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.warehouse import open_target, read_table, read_tables

MERGE_LOG_TABLE = "order_merge_log"


def audit_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count audit entries and distinct records per month, table, operation and user."""
    return entries.summarize_activity(read_table(spark, source, AUDIT_LOG))


def audit_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the fields changed by each audited update, with their old and new values."""
    return entries.extract_field_changes(read_table(spark, source, AUDIT_LOG))


def audit_record_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each audited record's versions and validity periods to the ``record_versions`` table."""
    warehouse = open_target(spark, source, target)
    with scratch_scope():
        versions_df = entries.record_versions(warehouse.read(AUDIT_LOG))
        return warehouse.store("record_versions", versions_df)


def audit_records_as_of(
    spark: SparkSession, source: str, *, now: datetime = LOAD_TIME
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of all audited records as of ``now``."""
    return entries.get_records_as_of(read_table(spark, source, AUDIT_LOG), now)


def verify_audit_trail(spark: SparkSession, source: str) -> DataFrame:
    """Find the orders and customers that were changed or deleted without an audit entry."""
    log_df, orders_df, customers_df = read_tables(
        spark, source, AUDIT_LOG, ORDERS, CUSTOMERS
    )
    return verification.verify_trail(
        log_df, {ORDERS: orders_df, CUSTOMERS: customers_df}
    )


def audit_order_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = LOAD_TIME,
    user_name: str = "order_merge",
) -> DataFrame:
    """Merge the change feed into the orders table and write an audit entry per changed order.

    Both writes commit atomically, so the job is idempotent: a rerun changes and logs nothing.
    Returns all entries logged by merges into this target, from the ``order_merge_log`` table.
    """
    warehouse = open_target(spark, source, target)
    with scratch_scope(), warehouse.transaction():
        new_entries_df = entries.build_merge_audit_entries(
            order_changes.merge(warehouse), user_name
        )
        start_id = warehouse.next_id(AUDIT_LOG)
        insert_df = apply_defaults(
            assign_ids(new_entries_df, AUDIT_LOG, ["order_id"], start_id),
            AUDIT_LOG,
            now,
        )
        appended_df = warehouse.append(
            AUDIT_LOG, warehouse.append(MERGE_LOG_TABLE, insert_df)
        )
        warehouse.keep_next_id(AUDIT_LOG, start_id + appended_df.count())
    return warehouse.read(MERGE_LOG_TABLE).select(
        "order_id", "audit_id", "operation", "changed_columns", "old_data", "new_data"
    )
