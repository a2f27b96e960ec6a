"""Change data capture (CDC) for orders. Events may arrive late or be duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillbook.operators.joins import matching, union_all
from tillbook.operators.mutations import delete_where, update_where
from tillbook.operators.ordered import filter_newer_rows, get_latest_per_key
from tillbook.sources.catalog import record_dependent
from tillbook.sources.quarantine import quarantine_rows
from tillbook.sources.schema import ORDER_CHANGES, ORDERS
from tillbook.sources.warehouse import Warehouse

CHANGED_COLUMNS = ("customer_id", "order_date", "status", "total_amount")
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")
APPLIED_CHANGES_TABLE = "order_changes_applied"


def is_delete() -> Column:
    return col("operation") == "DELETE"


def is_rejected() -> Column:
    """Return whether a change is an insert or update with a null ``customer_id``."""
    return ~is_delete() & col("customer_id").isNull()


def compute_net_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the net change for each order in the feed, based on its latest valid event.

    ``before`` and ``after`` are structs of the changed columns, null where the order is absent.
    """
    latest_changes = get_latest_per_key(
        changes.filter(~is_rejected()), ["order_id"], CHANGE_SORT_COLUMNS
    )
    row_image = struct(*CHANGED_COLUMNS)
    before = matching(orders, changes, "order_id").select(
        "order_id", row_image.alias("before")
    )
    after = latest_changes.select(
        "order_id", *CHANGE_SORT_COLUMNS, when(~is_delete(), row_image).alias("after")
    )
    return after.join(before, "order_id", "left")


def drop_noop_changes(net_changes: DataFrame) -> DataFrame:
    """Keep only the net changes that insert, delete or modify an order."""
    return net_changes.filter(~col("before").eqNullSafe(col("after")))


def apply_net_changes(orders: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply the net changes to ``orders``. A small feed is applied without shuffling the orders."""
    before = col("before")
    after = col("after")
    changed_at = col("changed_at")
    matched_changes = net_changes.filter(before.isNotNull()).drop("before")
    remaining = delete_where(
        orders.join(matched_changes, "order_id", "left"),
        changed_at.isNotNull() & after.isNull(),
    )
    assignments = {column: after[column] for column in CHANGED_COLUMNS}
    updated = update_where(
        remaining, after.isNotNull(), {**assignments, "updated_at": changed_at}
    )
    inserted = net_changes.filter(before.isNull() & after.isNotNull()).select(
        "order_id",
        "after.*",
        changed_at.alias("created_at"),
        changed_at.alias("updated_at"),
    )
    return union_all([updated.select(orders.columns), inserted])


def merge(warehouse: Warehouse) -> DataFrame:
    """Merge the feed into the order table and return the net changes. Call within a transaction.

    Net changes are recorded in ``order_changes_applied`` so that stale or replayed events are
    skipped, whichever feed they arrive in. The order table is not rewritten if there are none.
    """
    orders = warehouse.read(ORDERS)
    changes = warehouse.read(ORDER_CHANGES)
    rejected = (
        changes.filter(is_rejected())
        .distinct()
        .withColumn("outcome", lit("null_value"))
    )
    quarantine_rows(warehouse, ORDER_CHANGES, rejected, ORDER_CHANGES.key)

    net_changes = compute_net_changes(orders, changes)
    if warehouse.has(APPLIED_CHANGES_TABLE):
        net_changes = filter_newer_rows(
            net_changes,
            warehouse.read(APPLIED_CHANGES_TABLE),
            "order_id",
            CHANGE_SORT_COLUMNS,
        )
    record_dependent(warehouse, APPLIED_CHANGES_TABLE, "table", [ORDERS])
    net_changes = warehouse.append(APPLIED_CHANGES_TABLE, net_changes)
    if not net_changes.isEmpty():
        warehouse.reserve_ids(ORDERS, net_changes)
        warehouse.replace(ORDERS, apply_net_changes(orders, net_changes))
    return net_changes
