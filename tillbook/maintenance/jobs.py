"""Bulk update jobs. Each writes a new table version to the target and leaves the source unchanged.

Updates that are not inherently idempotent take a ``run_id``. A run that has already been committed
is skipped, so a scheduler can retry safely; a new id applies the update again.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import LOAD_TIME
from tillbook.maintenance import accounts, duplicates, monthly_orders, steps
from tillbook.sources.schema import CUSTOMERS, ORDERS, TableSpec
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.warehouse import Warehouse, open_target

logger = logging.getLogger(__name__)

DEFAULT_RUN_ID = "first"


def recompute_order_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_id: int | None = None,
) -> DataFrame:
    """Recompute each order's total from its line items. Returns the old and new totals."""
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        updates = steps.recompute_order_totals(warehouse, max_id)
    return updates.withColumnRenamed("new_total", "total_amount")


def clone_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_id: str = DEFAULT_RUN_ID,
    now: datetime = LOAD_TIME,
    max_id: int | None = None,
) -> DataFrame:
    """Append a copy of each order, marked for purging, for scale testing. Returns the table."""
    warehouse = open_target(spark, source, target)
    _apply_once(warehouse, ORDERS, run_id, steps.clone_orders, now, max_id)
    return warehouse.read(ORDERS)


def delete_marked_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    marker: str = steps.PURGE_MARKER,
) -> DataFrame:
    """Delete the orders whose notes equal ``marker``. Returns the remaining orders."""
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        steps.delete_marked_orders(warehouse, marker)
    return warehouse.read(ORDERS)


def clone_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_id: str = DEFAULT_RUN_ID,
    now: datetime = LOAD_TIME,
    max_id: int | None = None,
) -> DataFrame:
    """Append a renamed copy of each customer, keeping emails unique. Returns the table.

    Copies that violate the table's constraints are written to ``customer_copies_quarantine``.
    """
    warehouse = open_target(spark, source, target)
    _apply_once(warehouse, CUSTOMERS, run_id, steps.clone_customers, now, max_id)
    return warehouse.read(CUSTOMERS)


def delete_customers_like(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pattern: str = steps.COPY_NAME_PATTERN,
) -> DataFrame:
    """Delete the customers whose name matches a LIKE pattern. Returns the remaining customers.

    The underscore is a wildcard, so the default pattern matches 'Roundup' as well as 'Ria_dup'.
    The delete does not cascade to their orders.
    """
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        steps.delete_customers_like(warehouse, pattern)
    return warehouse.read(CUSTOMERS)


def append_customer_address(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_id: str = DEFAULT_RUN_ID,
    suffix: str = steps.ADDRESS_SUFFIX,
    max_id: int | None = None,
) -> DataFrame:
    """Append a suffix to every customer's address. Returns the table."""
    warehouse = open_target(spark, source, target)
    _apply_once(
        warehouse, CUSTOMERS, run_id, steps.append_customer_address, suffix, max_id
    )
    return warehouse.read(CUSTOMERS)


def set_order_addresses(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    shipping: str = steps.SHIPPING_ADDRESS,
    billing: str = steps.BILLING_ADDRESS,
    max_id: int | None = None,
) -> DataFrame:
    """Set every order's shipping and billing address to the given values. Returns the table."""
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        steps.set_order_addresses(warehouse, shipping, billing, max_id)
    return warehouse.read(ORDERS)


def remove_duplicate_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove duplicate orders and their line items. Returns a summary of the removed orders."""
    warehouse = open_target(spark, source, target)
    with scratch_scope(), warehouse.transaction():
        return duplicates.remove_duplicates(warehouse)


def merge_duplicate_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge each person's accounts into their oldest one, and reassign the orders to it.

    Both tables are updated in one commit. Removed accounts are written to ``merged_customers``.
    Returns each account with its surviving account id and its order counts before and after.
    """
    warehouse = open_target(spark, source, target)
    with scratch_scope(), warehouse.transaction():
        return accounts.merge_accounts(warehouse)


def write_orders_by_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Write the orders to ``orders_by_month``, partitioned by month. Returns monthly control totals.

    Reports on recent orders read this copy until the orders next change. With ``month``, only the
    partition containing that date is overwritten, which does not mark a stale copy as up to date.
    """
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        monthly_orders.write_month_partitions(
            warehouse, [month.replace(day=1)] if month else None
        )
    return monthly_orders.compute_monthly_control_totals(
        warehouse.read(monthly_orders.ORDERS_BY_MONTH)
    )


def _apply_once(
    warehouse: Warehouse, table: TableSpec, run_id: str, step: Callable, *args
) -> None:
    with scratch_scope(), warehouse.transaction():
        applied_run_ids = warehouse.notes_on(table).setdefault(
            f"runs of {step.__name__}", []
        )
        if run_id in applied_run_ids:
            logger.info("Run %r of %s has been applied already.", run_id, step.__name__)
        else:
            step(warehouse, *args)
            applied_run_ids.append(run_id)
