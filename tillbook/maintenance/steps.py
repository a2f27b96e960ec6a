"""The seven bulk maintenance steps. Each must be called inside a warehouse transaction.

Every step returns the rows it inserted, deleted or updated as a lazy DataFrame, which is only
computed if used. ``max_id`` limits a step to rows with a primary key up to that value. The update
steps accept an optional Observation, ``altered``, whose ``rows`` metric counts the changed rows
during the write.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat, count_if, lit, when

from tillbook.maintenance.totals import (
    apply_total_updates,
    is_total_changed,
    compute_line_totals,
    compute_total_updates,
)
from tillbook.operators.constraints import exceeds_max_length
from tillbook.operators.inserts import append_rows
from tillbook.operators.joins import lookup_join
from tillbook.operators.mutations import (
    get_changed_rows,
    delete_where,
    is_changed_by_update,
    update_where,
)
from tillbook.sources.quarantine import quarantine_rows
from tillbook.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SIGN_UP_COLUMNS,
    TableSpec,
)
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse

# Marker values written to cloned rows so that the delete steps can identify them.
PURGE_MARKER = "DELETED ROW FOR BLOAT"
COPY_STATUS = "deleted"
COPY_NAME_SUFFIX = "_dup"
COPY_EMAIL_PREFIX = "dup_"
COPY_NAME_PATTERN = "%_dup"

# Default padding text for the address updates.
ADDRESS_SUFFIX = " - " + "Extra data for size. " * 3
SHIPPING_ADDRESS = "Shipping address padding. " * 3
BILLING_ADDRESS = "Billing address padding. " * 3


def has_marker(marker: str = PURGE_MARKER) -> Column:
    return col("notes") == marker


def matches_name_pattern(pattern: str = COPY_NAME_PATTERN) -> Column:
    return col("customer_name").like(pattern)


def recompute_order_totals(
    warehouse: Warehouse, max_id: int | None = None, altered: Observation | None = None
) -> DataFrame:
    """Recompute order totals from line items.

    Returns the ``compute_total_updates`` result for every order in scope, changed or not.
    """
    orders = warehouse.read(ORDERS)
    in_scope = _is_within_max_id(ORDERS, max_id)
    totals = compute_line_totals(warehouse.read(ORDER_ITEMS).filter(in_scope))
    updates = compute_total_updates(orders.filter(in_scope), totals)
    updates = stage(_counted(updates, is_total_changed(), altered))
    warehouse.replace(ORDERS, apply_total_updates(orders, updates))
    return updates


def clone_orders(
    warehouse: Warehouse, now: datetime, max_id: int | None = None
) -> DataFrame:
    """Append a purge-marked copy of each order, keeping only its customer, date and amount."""
    copies = (
        warehouse.read(ORDERS)
        .filter(_is_within_max_id(ORDERS, max_id))
        .select(
            col("order_id").alias("original_id"),
            "customer_id",
            "order_date",
            "total_amount",
            lit(COPY_STATUS).alias("status"),
            lit(PURGE_MARKER).alias("notes"),
        )
    )
    return append_rows(
        warehouse, ORDERS, copies, order_by=["original_id"], now=now, screened=True
    )


def clone_customers(
    warehouse: Warehouse, now: datetime, max_id: int | None = None
) -> DataFrame:
    """Append a renamed copy of each customer, quarantining copies that violate a constraint."""
    customers = warehouse.read(CUSTOMERS)
    overrides = {
        "customer_name": concat("customer_name", lit(COPY_NAME_SUFFIX)),
        "email": concat(lit(COPY_EMAIL_PREFIX), "email"),
    }
    copies = (
        customers.filter(_is_within_max_id(CUSTOMERS, max_id))
        .select(col("customer_id").alias("original_id"), *SIGN_UP_COLUMNS)
        .withColumns(overrides)
    )
    # Only existing emails that already have the prefix can collide with a cloned email.
    existing_emails = customers.filter(col("email").startswith(COPY_EMAIL_PREFIX))
    existing_emails = existing_emails.select(
        "email", lit("email_taken").alias("outcome")
    ).distinct()
    outcome = when(
        exceeds_max_length(CUSTOMERS.pick(*overrides)), "too_long"
    ).otherwise(col("outcome"))
    joined_df = lookup_join(
        copies, existing_emails, "email", "left", spread_by="original_id"
    )
    validated_df = stage(joined_df.withColumn("outcome", outcome))

    quarantine_rows(
        warehouse,
        "customer_copies",
        validated_df.filter("outcome IS NOT NULL"),
        "original_id",
    )
    valid_df = validated_df.filter("outcome IS NULL")
    return append_rows(
        warehouse, CUSTOMERS, valid_df, order_by=["original_id"], now=now, screened=True
    )


def delete_marked_orders(warehouse: Warehouse, marker: str = PURGE_MARKER) -> DataFrame:
    """Delete orders whose notes exactly match the marker."""
    return _delete_rows(warehouse, ORDERS, has_marker(marker))


def delete_customers_like(
    warehouse: Warehouse, pattern: str = COPY_NAME_PATTERN
) -> DataFrame:
    """Delete customers whose name matches a LIKE pattern (``_`` matches any single character)."""
    return _delete_rows(warehouse, CUSTOMERS, matches_name_pattern(pattern))


def append_customer_address(
    warehouse: Warehouse,
    suffix: str = ADDRESS_SUFFIX,
    max_id: int | None = None,
    altered: Observation | None = None,
) -> DataFrame:
    """Append a suffix to each customer's address. Null addresses stay null."""
    assignments = {"address": concat("address", lit(suffix))}
    return _update(warehouse, CUSTOMERS, max_id, assignments, altered)


def set_order_addresses(
    warehouse: Warehouse,
    shipping: str = SHIPPING_ADDRESS,
    billing: str = BILLING_ADDRESS,
    max_id: int | None = None,
    altered: Observation | None = None,
) -> DataFrame:
    """Overwrite the shipping and billing addresses of each order."""
    assignments = {"shipping_address": lit(shipping), "billing_address": lit(billing)}
    return _update(warehouse, ORDERS, max_id, assignments, altered)


def _is_within_max_id(spec: TableSpec, max_id: int | None) -> Column:
    return lit(True) if max_id is None else col(spec.key) <= max_id


def _delete_rows(warehouse: Warehouse, spec: TableSpec, condition: Column) -> DataFrame:
    df = warehouse.read(spec)
    warehouse.keep_next_id(spec)
    warehouse.replace(spec, delete_where(df, condition))
    return df.filter(condition)


def _update(
    warehouse: Warehouse,
    spec: TableSpec,
    max_id: int | None,
    assignments: Mapping[str, Column],
    altered: Observation | None,
) -> DataFrame:
    df = warehouse.read(spec)
    in_scope = _is_within_max_id(spec, max_id)
    observed_df = _counted(df, is_changed_by_update(in_scope, assignments), altered)
    warehouse.replace(spec, update_where(observed_df, in_scope, assignments))
    return get_changed_rows(df, in_scope, assignments)


def _counted(
    df: DataFrame, condition: Column, observation: Observation | None
) -> DataFrame:
    return (
        df
        if observation is None
        else df.observe(observation, count_if(condition).alias("rows"))
    )
