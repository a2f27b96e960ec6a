"""Find and remove duplicate orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.money import coalesce_zero
from tillbook.operators.components import build_edges_by_key
from tillbook.operators.joins import lookup_join
from tillbook.sources.schema import ORDER_ITEMS, ORDERS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse

ORDER_DEDUP_KEY = ["customer_id", "order_date", "total_amount"]


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Map each duplicate ``order_id`` to the lower ``kept_order_id`` that it duplicates.

    Orders match on customer, date and amount. An order with a null in any of these never matches.
    """
    nodes = orders.select(col("order_id").alias("node"), *ORDER_DEDUP_KEY).dropna()
    edges = build_edges_by_key(nodes, ORDER_DEDUP_KEY).filter(
        col("node") != col("other")
    )
    return edges.select(
        col("node").alias("order_id"), col("other").alias("kept_order_id")
    )


def remove_duplicates(warehouse: Warehouse) -> DataFrame:
    """Move duplicate orders to ``removed_orders`` and their line items to ``removed_order_items``.

    Call inside a transaction.
    """
    orders = warehouse.read(ORDERS)
    items = warehouse.read(ORDER_ITEMS)
    duplicates = stage(find_duplicate_orders(orders))

    def filter_items(join_type: str) -> DataFrame:
        joined = lookup_join(
            items, duplicates, "order_id", join_type, spread_by="order_item_id"
        )
        return joined.select(items.columns)

    warehouse.keep_next_id(ORDERS)
    warehouse.keep_next_id(ORDER_ITEMS)
    removed_orders = warehouse.append(
        "removed_orders", orders.join(duplicates, "order_id")
    )
    removed_items = warehouse.append("removed_order_items", filter_items("left_semi"))
    warehouse.replace(ORDERS, orders.join(duplicates, "order_id", "left_anti"))
    warehouse.replace(ORDER_ITEMS, filter_items("left_anti"))

    return removed_orders.join(
        removed_items.groupBy("order_id").count(), "order_id", "left"
    ).select(
        "order_id",
        "kept_order_id",
        "customer_id",
        coalesce_zero("count").alias("lines_removed"),
    )
