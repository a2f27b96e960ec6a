"""Forecast of each product's unit sales in the next period.

For a slow-moving product, a single period's sales are mostly noise. The baseline is therefore the
product's long-term share of order lines, scaled to the shop's latest volume. A regression over all
earlier periods estimates the adjustment towards recent sales and the shop's overall growth.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.money import coalesce_zero
from tillbook.learning.linear import fit_linear, deterministic_sum
from tillbook.reports.products import join_lines_to_dated_orders
from tillbook.sources.scratch import stage

# Half-life, in periods, of the sample weights. Every past period is a training example.
EXAMPLE_HALF_LIFE = 4
# Half-lives, in periods, of the exponentially decayed long-term and short-term sales features.
HALF_LIVES = {"long": 26, "short": 3}


def forecast_demand(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    cutoff: date,
    period_days: int = 28,
) -> DataFrame:
    """Return each product's previous, actual and predicted units for the period from the cutoff."""
    sales = stage(_aggregate_sales_by_period(items, orders, cutoff, period_days))
    features_df = stage(_build_rolling_origin_features(sales.filter("period >= 1")))
    features = {
        "growth": col("long"),
        "trend": col("short") - col("long"),
        "order_size": col("long_units") - col("long"),
        "last_period": col("previous") - col("long"),
    }
    # Variance grows with sales volume, so inverse weighting keeps best sellers from dominating.
    model = fit_linear(
        features_df.filter("origin >= 1"),
        features,
        col("outcome") - col("long"),
        weight=F.pow(0.5, col("origin") / EXAMPLE_HALF_LIFE) / (1 + col("long")),
        intercept=False,
    )
    predicted = features_df.filter("origin = 0").select(
        "product_id", (col("long") + model.score(features)).alias("predicted")
    )
    observed = sales.groupBy("product_id").agg(
        _sum_units_in_period(lit(1)).alias("previous"),
        _sum_units_in_period(lit(0)).alias("actual"),
    )
    return (
        products.join(observed, "product_id", "left")
        .join(predicted, "product_id", "left")
        .select(
            "product_id",
            "stock_quantity",
            coalesce_zero("previous").alias("previous_units"),
            coalesce_zero("actual").alias("actual_units"),
            greatest("predicted", lit(0.0)).alias("predicted_units"),
        )
    )


def _aggregate_sales_by_period(
    items: DataFrame, orders: DataFrame, cutoff: date, period_days: int
) -> DataFrame:
    """Total units and lines per product and ``period`` (0 starts at the cutoff, 1 ends at it)."""
    days_before_cutoff = datediff(lit(cutoff), col("order_date").cast("date"))
    orders_in_range = orders.filter(
        col("order_date") < timestamp_literal(cutoff + timedelta(period_days))
    )
    return (
        join_lines_to_dated_orders(items, orders_in_range)
        .groupBy("product_id", ceil(days_before_cutoff / period_days).alias("period"))
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    )


def _build_rolling_origin_features(sales: DataFrame) -> DataFrame:
    """Build the ``outcome`` label and prior-period features per product and ``origin`` period."""
    lag = col("period") - col("origin")

    def decayed_sum(column: str, half_life: int) -> Column:
        weighted = when(lag > 0, col(column) * F.pow(0.5, lag / half_life))
        return greatest(deterministic_sum(weighted), lit(0))

    decayed_sums = {
        name: decayed_sum("lines", half_life) for name, half_life in HALF_LIVES.items()
    }
    decayed_sums["long_units"] = decayed_sum("units", HALF_LIVES["long"])
    features_df = (
        sales.withColumn("origin", explode(sequence(lit(0), "period")))
        .groupBy("product_id", "origin")
        .agg(
            _sum_units_in_period(col("origin")).alias("outcome"),
            _sum_units_in_period(col("origin") + 1).alias("previous"),
            *(expr.alias(name) for name, expr in decayed_sums.items()),
        )
    )
    total_volume = greatest(F.sum("previous"), lit(0)).cast("double")
    scale_exprs = (
        coalesce_zero(try_divide(total_volume, F.sum(name))).alias(f"{name}_scale")
        for name in decayed_sums
    )
    # Safe to broadcast: there is only one row per period.
    scale_factors = broadcast(features_df.groupBy("origin").agg(*scale_exprs))
    scaled_columns = {name: col(name) * col(f"{name}_scale") for name in decayed_sums}
    return (
        features_df.join(scale_factors, "origin")
        .withColumns(scaled_columns)
        .select(features_df.columns)
    )


def _sum_units_in_period(period: Column) -> Column:
    return coalesce_zero(F.sum(when(col("period") == period, col("units"))))
