"""Merge duplicate customer accounts without orphaning their orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillbook.functions.money import TOTAL_TYPE, coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.quality.accounts import find_mergeable_accounts
from tillbook.sources.schema import CUSTOMERS, ORDERS
from tillbook.sources.warehouse import Warehouse

MERGED_CUSTOMERS = "merged_customers"


def merge_accounts(warehouse: Warehouse) -> DataFrame:
    """Move duplicate accounts to ``merged_customers`` and reassign their orders.

    Call inside a transaction.
    """
    customers = warehouse.read(CUSTOMERS)
    orders = warehouse.read(ORDERS)
    duplicates = customers.join(find_mergeable_accounts(customers), "customer_id")
    id_mapping = warehouse.append(MERGED_CUSTOMERS, duplicates).select(
        "customer_id", "kept_customer_id"
    )
    surviving_id = coalesce("kept_customer_id", "customer_id")
    if not id_mapping.isEmpty():
        warehouse.keep_next_id(CUSTOMERS)
        warehouse.replace(
            CUSTOMERS, customers.join(id_mapping, "customer_id", "left_anti")
        )
        mapped_orders = lookup_join(
            orders, id_mapping, "customer_id", "left", spread_by="order_id"
        )
        warehouse.replace(ORDERS, mapped_orders.withColumn("customer_id", surviving_id))

    stats_before = orders.groupBy("customer_id").agg(count("*").alias("before"))
    stats_after = warehouse.read(ORDERS).groupBy("customer_id")
    stats_after = stats_after.agg(
        count("*").alias("after"), F.sum("total_amount").alias("spent")
    )
    return (
        customers.join(id_mapping, "customer_id", "left")
        .join(stats_before, "customer_id", "left")
        .join(stats_after, "customer_id", "left")
        .select(
            "customer_id",
            surviving_id.alias("kept_customer_id"),
            coalesce_zero("before").alias("orders_before"),
            coalesce_zero("after").alias("orders_after"),
            col("spent").cast(TOTAL_TYPE).alias("spent_after"),
        )
    )
