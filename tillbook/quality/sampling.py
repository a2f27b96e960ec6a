"""Sampling of the shop tables that preserves referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillbook.functions.draws import RandomSampler
from tillbook.functions.money import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.warehouse import Warehouse


def copy_sample(
    source: Warehouse, target: Warehouse, fraction: float, seed: int
) -> None:
    """Copy a random sample of customers with all their orders and line items, plus all products."""
    # Sampling depends only on the customer ID, so orders can be filtered before any join.
    is_sampled = RandomSampler(seed, "customer_id").fraction("sample") < fraction
    with target.transaction():
        customers = target.replace(CUSTOMERS, source.read(CUSTOMERS).filter(is_sampled))
        orders = source.read(ORDERS).filter(is_sampled)
        customer_ids = customers.select("customer_id")
        orders = lookup_join(
            orders, customer_ids, "customer_id", "left_semi", spread_by="order_id"
        )
        order_ids = target.replace(ORDERS, orders).select("order_id")
        items = source.read(ORDER_ITEMS)
        items = lookup_join(
            items, order_ids, "order_id", "left_semi", spread_by="order_item_id"
        )
        target.replace(ORDER_ITEMS, items)
        target.replace(PRODUCTS, source.read(PRODUCTS))


def count_rows_per_customer(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each customer's ``order_count`` and ``line_count``."""
    counts = (
        orders.join(items.groupBy("order_id").count(), "order_id", "left")
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), F.sum("count").alias("line_count"))
    )
    return customers.join(counts, "customer_id", "left").select(
        "customer_id",
        coalesce_zero("order_count").alias("order_count"),
        coalesce_zero("line_count").alias("line_count"),
    )
