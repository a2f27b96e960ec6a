"""Order-level reports that compare each order with the same customer's other orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.dates import epoch_micros
from tillbook.functions.money import is_completed, lifetime_value, coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import (
    RunningAggregate,
    add_strictly_preceding_aggregates,
)
from tillbook.reports.customers import aggregate_customer_metrics


def add_customer_history(orders: DataFrame) -> DataFrame:
    """Add customer metrics to each order, computed over strictly earlier orders of any status."""
    history_aggs = {
        "order_count": RunningAggregate("sum", lit(1)),
        "priced_orders": RunningAggregate(
            "sum", col("total_amount").isNotNull().cast("int")
        ),
        "total_spent": RunningAggregate("sum", col("total_amount")),
        "first_order": RunningAggregate("min", col("order_date")),
        "last_order": RunningAggregate("max", col("order_date")),
    }
    return add_strictly_preceding_aggregates(
        orders,
        history_aggs,
        position=epoch_micros("order_date"),
        group_by=["customer_id"],
        spread_by="order_id",
    )


def order_analysis(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return completed orders with line item count, units, customer name and previous order count."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"), F.sum("quantity").alias("total_items")
    )
    completed_orders = add_customer_history(orders).filter(is_completed())
    customer_names = customers.select("customer_id", "customer_name")
    enriched_orders = lookup_join(
        completed_orders,
        customer_names,
        "customer_id",
        "left",
        spread_by="order_id",
        keys_like=orders,
    )
    return enriched_orders.join(item_totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "total_amount",
        coalesce_zero("item_count").alias("item_count"),
        "total_items",
        "customer_name",
        coalesce_zero("order_count").alias("previous_orders"),
    )


def lifetime_value_before_each_order(orders: DataFrame) -> DataFrame:
    """Return each order with its customer's lifetime value as of just before that order."""
    return add_customer_history(orders).select(
        "order_id",
        "customer_id",
        coalesce_zero("order_count").alias("previous_orders"),
        lifetime_value().alias("lifetime_value"),
    )


def orders_above_customer_average(orders: DataFrame) -> DataFrame:
    """Return orders strictly above their customer's mean amount, compared without division."""
    priced_orders = orders.filter(col("total_amount").isNotNull())
    customer_totals = (
        aggregate_customer_metrics(priced_orders)
        .filter("priced_orders > 1")
        .select("customer_id", "priced_orders", "total_spent")
    )
    return (
        lookup_join(priced_orders, customer_totals, "customer_id", spread_by="order_id")
        .filter(col("total_amount") * col("priced_orders") > col("total_spent"))
        .select(orders.columns)
    )
