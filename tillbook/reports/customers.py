"""Reports per customer or customer name.

Orders are always aggregated to one row per customer before joining the customer table. Partial
aggregation collapses a skewed customer's rows within each task, and the join is one-to-one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    countDistinct,
    desc_nulls_first,
    lit,
    stddev_samp,
    try_divide,
)

from tillbook.functions.dates import trunc_to_month, trunc_to_week, within_last_days
from tillbook.functions.money import (
    TOTAL_TYPE,
    is_completed,
    lifetime_value,
    mean,
    coalesce_zero,
)
from tillbook.operators.ordered import RunningAggregate, add_running_aggregates
from tillbook.sources.scratch import stage


def order_metrics() -> list[Column]:
    """Return the order aggregates shared by customer reports. Spark prunes the unused ones."""
    return [
        count("*").alias("order_count"),
        count("total_amount").alias("priced_orders"),
        F.sum("total_amount").alias("total_spent"),
        mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ]


def aggregate_customer_metrics(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``order_metrics`` and any extra aggregates per ``customer_id``."""
    return orders.groupBy("customer_id").agg(*order_metrics(), *extra_aggs)


def customer_report(
    customers: DataFrame, orders: DataFrame, today: date, days_back: int = 90
) -> DataFrame:
    """Aggregate recent completed orders by customer name, sorted by spend descending, nulls first."""
    recent_orders = orders.filter(
        is_completed() & within_last_days("order_date", today, days_back)
    )
    total_spent = F.sum("total_spent")
    return (
        customers.join(aggregate_customer_metrics(recent_orders), "customer_id")
        .groupBy("customer_name")
        .agg(
            F.sum("order_count").alias("total_orders"),
            total_spent.cast(TOTAL_TYPE).alias("total_spent"),
            try_divide(total_spent.cast("double"), F.sum("priced_orders")).alias(
                "avg_order"
            ),
            F.max("last_order").alias("last_order"),
        )
        .orderBy(desc_nulls_first("total_spent"), "customer_name")
    )


def repeat_customers(
    customers: DataFrame,
    orders: DataFrame,
    today: date,
    days_back: int = 30,
    orders_over: int = 3,
) -> DataFrame:
    """Return lifetime totals by name for recently active accounts with over ``orders_over`` orders."""
    qualifying_customers = aggregate_customer_metrics(orders).filter(
        (col("order_count") > orders_over)
        & within_last_days("last_order", today, days_back)
    )
    return (
        customers.join(qualifying_customers, "customer_id")
        .groupBy("customer_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_spent").cast(TOTAL_TYPE).alias("total_spent"),
        )
    )


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every customer with their lifetime metrics, computed over orders of any status."""
    return customers.join(
        aggregate_customer_metrics(orders), "customer_id", "left"
    ).select(
        *customers.columns,
        coalesce_zero("order_count").alias("order_count"),
        "total_spent",
        "last_order",
        "first_order",
        "avg_order_value",
    )


def customer_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute every customer's lifetime value; see ``functions.money.lifetime_value``."""
    metrics = customers.join(aggregate_customer_metrics(orders), "customer_id", "left")
    return metrics.select("customer_id", lifetime_value().alias("lifetime_value"))


def get_customer_lifetime_value(orders: DataFrame, customer_id: int) -> DataFrame:
    """Return one row with the lifetime value for an ID, even if it has no account or orders."""
    metrics = orders.filter(col("customer_id") == customer_id).agg(*order_metrics())
    return metrics.select(
        lit(customer_id).cast("bigint").alias("customer_id"),
        lifetime_value().alias("lifetime_value"),
    )


def customer_order_patterns(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's active months and weeks, and order value mean and standard deviation."""
    metrics = aggregate_customer_metrics(
        orders,
        countDistinct(trunc_to_month("order_date")).alias("active_months"),
        countDistinct(trunc_to_week("order_date")).alias("active_weeks"),
        stddev_samp("total_amount").alias("order_value_stddev"),
    )
    return customers.join(metrics, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        coalesce_zero("active_months").alias("active_months"),
        coalesce_zero("active_weeks").alias("active_weeks"),
        coalesce_zero("order_count").alias("total_orders"),
        "avg_order_value",
        "order_value_stddev",
        col("last_order").alias("last_order_date"),
        col("first_order").alias("first_order_date"),
    )


def orders_per_customer(
    customers: DataFrame, orders: DataFrame, limit: int = 100
) -> DataFrame:
    """Count orders for the first ``limit`` names in code point order, including names with none."""
    return (
        customers.join(aggregate_customer_metrics(orders), "customer_id", "left")
        .groupBy("customer_name")
        .agg(coalesce_zero(F.sum("order_count")).alias("order_count"))
        .orderBy("customer_name")
        .limit(limit)
    )


def frequent_high_value_customers(
    customers: DataFrame,
    orders: DataFrame,
    amount_over: int = 500,
    orders_over: int = 5,
) -> DataFrame:
    """Return the name of each account with more than ``orders_over`` orders above ``amount_over``."""
    high_value_metrics = aggregate_customer_metrics(
        orders.filter(col("total_amount") > amount_over)
    )
    frequent_customers = high_value_metrics.filter(col("order_count") > orders_over)
    return customers.join(frequent_customers, "customer_id", "left_semi").select(
        "customer_name"
    )


def customer_spend_ranking(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all customers by lifetime spend, with their decile and a running total."""
    metrics = customers.join(aggregate_customer_metrics(orders), "customer_id", "left")
    spend = stage(
        metrics.select("customer_id", coalesce_zero("total_spent").alias("total_spent"))
    )
    ranked = add_running_aggregates(
        spend,
        {
            "ahead": RunningAggregate("sum", lit(1)),
            "spent_ahead": RunningAggregate("sum", col("total_spent")),
        },
        order_by=[-col("total_spent"), "customer_id"],
    )
    decile_index = call_function(
        "div", 10 * coalesce_zero("ahead"), spend.agg(count("*")).scalar()
    )
    return ranked.select(
        "customer_id",
        "total_spent",
        (coalesce_zero("ahead") + 1).alias("spend_rank"),
        (decile_index + 1).cast("int").alias("decile"),
        (coalesce_zero("spent_ahead") + col("total_spent"))
        .cast(TOTAL_TYPE)
        .alias("running_spent"),
    )
