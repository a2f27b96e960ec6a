"""Product reports: best sellers, category sales and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc, grouping, when

from tillbook.functions.dates import month_start_timestamp, within_last_days
from tillbook.functions.money import (
    is_completed,
    coalesce_zero,
    round_to_cents,
    sum_line_amounts,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.pairs import find_frequent_pairs


def join_lines_to_dated_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join line items to orders with a non-null date, adding ``customer_id`` and ``order_date``."""
    dated_orders = orders.filter(col("order_date").isNotNull())
    order_headers = dated_orders.select("order_id", "customer_id", "order_date")
    return lookup_join(items, order_headers, "order_id", spread_by="order_item_id")


def top_products(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    today: date,
    days_back: int = 30,
    limit: int = 20,
) -> DataFrame:
    """Return the top products by units in recent orders of any status, breaking ties by lower ID."""
    recent_orders = orders.filter(within_last_days("order_date", today, days_back))
    sales = (
        join_lines_to_dated_orders(items, recent_orders)
        .groupBy("product_id")
        .agg(
            countDistinct("customer_id").alias("unique_customers"),
            F.sum("quantity").alias("total_sold"),
        )
    )
    return (
        sales.join(products, "product_id")
        .orderBy(desc("total_sold"), "product_id")
        .limit(limit)
        .select("product_name", "category", "unique_customers", "total_sold")
    )


def category_monthly_sales(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute units, revenue, orders and buyers of completed orders by category and month, with totals.

    A cube with two distinct counts would shuffle twelve copies of every line item. Aggregating by
    order and then by customer turns both into plain counts over progressively fewer rows.
    """
    categories = products.select("product_id", "category")
    categorized_items = lookup_join(
        items, categories, "product_id", spread_by="order_item_id"
    )
    per_order = categorized_items.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    ).agg(
        (grouping("category") == 0).alias("by_category"),
        F.sum("quantity").alias("units"),
        sum_line_amounts().alias("revenue"),
    )

    completed_orders = orders.filter(is_completed() & col("order_date").isNotNull())
    order_headers = completed_orders.select(
        "order_id", "customer_id", month_start_timestamp("order_date").alias("month")
    )
    buyer_keys = ["by_category", "category", "customer_id"]
    per_buyer = (
        per_order.join(order_headers, "order_id")
        .groupingSets([[*buyer_keys, "month"], buyer_keys], *buyer_keys, "month")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("order_count"),
        )
    )

    by_category = col("by_category")
    by_month = col("month").isNotNull()
    grain = (
        when(by_category & by_month, "category_month")
        .when(by_category, "category")
        .when(by_month, "month")
        .otherwise("all")
    )
    return per_buyer.groupBy(grain.alias("grain"), "category", "month").agg(
        F.sum("units").alias("units"),
        round_to_cents(coalesce_zero(F.sum("revenue"))).alias("revenue"),
        F.sum("order_count").alias("order_count"),
        count("*").alias("unique_customers"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs found in at least two orders. Lift above 1 means more often than chance."""
    basket_items = items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(basket_items).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("together").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("together").cast("double") * col("baskets") / lift_denominator).alias(
            "lift"
        ),
    )
