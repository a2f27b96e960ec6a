"""Time-series reports: revenue, activity and retention by month or day.

Window functions run after aggregation, over each customer's distinct days or months. Window
partition size is therefore bounded by the date range, regardless of the customer's order count.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from tillbook.functions.dates import (
    trunc_to_day,
    timestamp_literal,
    trunc_to_month,
    month_start_timestamp,
    within_last_days,
)
from tillbook.functions.money import TOTAL_TYPE, is_completed, mean, coalesce_zero
from tillbook.reports.customers import order_metrics


def recent_monthly_revenue(
    orders: DataFrame, today: date, days_back: int = 90
) -> DataFrame:
    """Return monthly count and revenue of recent orders of any status.

    The first month is partial.
    """
    return (
        orders.filter(within_last_days("order_date", today, days_back))
        .groupBy(month_start_timestamp("order_date").alias("month"))
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )


def sales_summary(orders: DataFrame) -> DataFrame:
    """Aggregate all completed orders by month. Null order dates are grouped under a null month."""
    return (
        orders.filter(is_completed())
        .groupBy(month_start_timestamp("order_date").alias("month"))
        .agg(
            count("*").alias("order_count"),
            F.sum("total_amount").alias("total_sales"),
            mean("total_amount").alias("avg_order_value"),
            F.min("total_amount").alias("min_order"),
            F.max("total_amount").alias("max_order"),
        )
    )


def rolling_30_day_activity(orders: DataFrame, today: date) -> DataFrame:
    """Return trailing 30-day orders, revenue and exact distinct customer counts for each day.

    Each order day marks a customer as active for 30 days or until their next order day, whichever
    comes first. A customer's spans never overlap, so the distinct count reduces to a sum. Only
    pre-aggregated totals, bounded by the date range, are exploded across the days they cover.
    """
    window_days = 30
    customer_days = (
        orders.filter(col("order_date") < timestamp_literal(today + timedelta(1)))
        .groupBy("customer_id", trunc_to_day("order_date").alias("day"))
        .agg(*order_metrics())
    )
    next_order_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    span_totals = (
        customer_days.withColumn(
            "span", least(datediff(next_order_day, "day"), lit(window_days))
        )
        .groupBy("day", "span")
        .agg(
            F.sum("order_count").alias("orders"),
            F.sum("total_spent").alias("revenue"),
            count("*").alias("customers"),
        )
    )
    age_days = col("age")
    metrics = (
        span_totals.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", age_days).alias("activity_date"))
        .agg(
            F.sum(when(age_days == 0, col("orders"))).alias("day_orders"),
            F.sum("orders").alias("orders_30d"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue_30d"),
            F.sum(when(age_days < col("span"), col("customers"))).alias(
                "customers_30d"
            ),
        )
    )
    first_day = orders.agg(F.min("order_date").cast("date").alias("day")).filter(
        col("day") <= today
    )
    date_spine = first_day.select(
        explode(sequence("day", lit(today))).alias("activity_date")
    )
    return date_spine.join(metrics, "activity_date", "left").select(
        "activity_date",
        *(coalesce_zero(column).alias(column) for column in metrics.columns[1:])
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return monthly retention for customer cohorts defined by month of first completed order."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = months_between("month", "cohort").cast("int")
    activity = (
        _aggregate_customer_months(customers, orders.filter(is_completed()))
        .withColumn("cohort", cohort)
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"), F.sum("total_spent").alias("revenue")
        )
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        col("cohort").cast("timestamp_ntz").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        col("revenue").cast(TOTAL_TYPE),
    )


def repeat_customers_by_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return cumulative repeat-customer totals as of the last day of each month with orders.

    A repeat customer has more than three orders, at least one of them in the last 30 days. In a
    short month the lookback period starts in the previous month, so a customer's running totals
    are also carried forward to the month after each active month, unless they ordered in that
    month too.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    next_month = add_months("month", 1)
    running_totals = _aggregate_customer_months(customers, orders).select(
        col("month").alias("active_month"),
        "last_order",
        F.sum("order_count").over(customer_window).alias("orders"),
        F.sum("total_spent").over(customer_window).alias("spent"),
        when(lead("month").over(customer_window) == next_month, array("month"))
        .otherwise(array("month", next_month))
        .alias("months"),
    )
    period_start = date_sub(last_day("month"), 30).cast("timestamp_ntz")
    is_repeat = (col("orders") > 3) & (col("last_order") > period_start)
    return (
        running_totals.withColumn("month", explode("months"))
        .groupBy("month")
        .agg(
            bool_or(col("active_month") == col("month")).alias("has_orders"),
            count_if(is_repeat).alias("repeat_customers"),
            coalesce_zero(F.sum(when(is_repeat, col("orders")))).alias("order_count"),
            coalesce_zero(F.sum(when(is_repeat, col("spent"))))
            .cast(TOTAL_TYPE)
            .alias("total_spent"),
        )
        .filter("has_orders")
        .withColumn("month", col("month").cast("timestamp_ntz"))
        .drop("has_orders")
    )


def _aggregate_customer_months(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate order metrics by customer and month, excluding null dates and unknown customers."""
    return (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_id", trunc_to_month("order_date").alias("month"))
        .agg(*order_metrics())
        .join(customers, "customer_id", "left_semi")
    )
