"""Repeat purchase and customer spend models based on order history.

Both models are trained on a customer snapshot taken one horizon before the cutoff. Features come
from the orders up to that snapshot, and labels from the orders between it and the cutoff.
"""

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.money import coalesce_zero
from tillbook.learning.linear import (
    LinearModel,
    fit_linear,
    fit_logistic,
    deterministic_sum,
)
from tillbook.operators.mutations import delete_where
from tillbook.sources.scratch import stage

# Half-lives, in days, of the exponentially decayed order counts that measure recent activity.
HALF_LIVES = (60, 240)
# Far above any real spend; this cap only prevents overflow in the exponential.
MAX_LOG_SPEND = 40.0


def build_customer_snapshot(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate order history and horizon labels for each customer who ordered by the cutoff."""
    is_past = col("order_date") <= timestamp_literal(cutoff)
    age_days = when(is_past, datediff(lit(cutoff), col("order_date").cast("date")))
    amount = col("total_amount")
    decay_weights = {
        half_life: F.pow(0.5, age_days / half_life) for half_life in HALF_LIVES
    }
    return (
        orders.filter(
            col("order_date") <= timestamp_literal(cutoff + timedelta(horizon_days))
        )
        .groupBy("customer_id")
        .agg(
            count(age_days).alias("past_orders"),
            coalesce_zero(F.sum(when(is_past, amount))).alias("past_spend"),
            F.min(age_days).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            *(
                deterministic_sum(weight).alias(f"activity_{half_life}")
                for half_life, weight in decay_weights.items()
            ),
            bool_or(~is_past).alias("bought_again"),
            coalesce_zero(F.sum(when(~is_past, amount))).alias("actual_spend"),
        )
        .filter("past_orders > 0")
    )


def features() -> dict[str, Column]:
    """Return recency, frequency and monetary features, log-scaled so outliers do not dominate."""
    order_count = col("past_orders")
    recency_days = col("days_since_last")
    avg_order_interval = (col("days_since_first") - recency_days + 90) / order_count
    return {
        "orders": log(order_count),
        "silence": log1p(recency_days / 30),
        "tenure": log1p(col("days_since_first") / 30),
        "gaps_missed": log1p(recency_days / avg_order_interval),
        "mean_amount": _log_spend("past_spend") - log(order_count),
        **{
            f"activity_{half_life}": log1p(f"activity_{half_life}")
            for half_life in HALF_LIVES
        },
    }


def fit_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> dict[str, LinearModel]:
    """Fit the probability of a repeat order within the horizon, using orders up to the cutoff."""
    train_df = _build_training_set(orders, cutoff, horizon_days)
    return {"returns": fit_logistic(train_df, features(), col("bought_again"))}


def fit_spend(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> dict[str, LinearModel]:
    """Fit a two-part model: the probability of spend in the horizon, and log spend if positive."""
    train_df = _build_training_set(orders, cutoff, horizon_days)
    has_spend = col("actual_spend") > 0
    spenders = train_df.filter(has_spend)
    label = _log_spend("actual_spend")
    amount_model = fit_linear(spenders, features(), label)
    # Back-transforming log spend underestimates the mean; Duan's smearing factor corrects the bias.
    smearing_factor = (
        spenders.agg(avg(exp(label - amount_model.score(features())))).first()[0] or 1.0
    )
    return {
        "returns": fit_logistic(train_df, features(), has_spend),
        "amount": LinearModel(
            round(amount_model.intercept + math.log(smearing_factor), 7),
            amount_model.weights,
        ),
    }


def estimate_first_order_prior(
    customers: DataFrame, orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[float, float]:
    """Estimate first-order probability and mean spend in the horizon for accounts with no orders.

    Both are estimated from the accounts that had no orders one horizon before the cutoff.
    """
    horizon_start = cutoff - timedelta(horizon_days)
    buyers = orders.filter(col("order_date") <= timestamp_literal(cutoff)).groupBy(
        "customer_id"
    )
    buyers = buyers.agg(
        F.min("order_date").alias("first_order"), F.sum("total_amount").alias("spend")
    )
    existing = delete_where(
        customers, col("created_at") > timestamp_literal(horizon_start)
    )
    prospects = delete_where(
        existing.join(buyers, "customer_id", "left"),
        col("first_order") <= timestamp_literal(horizon_start),
    )
    probability = (count("first_order") + 1) / (count("*") + 2)
    return prospects.agg(
        probability, greatest(avg(coalesce_zero("spend")).cast("double"), lit(0.0))
    ).first()


def repeat_probability(models: Mapping[str, LinearModel]) -> Column:
    """Return the repeat purchase probability for rows from ``build_customer_snapshot``."""
    return models["returns"].probability(features())


def expected_spend(models: Mapping[str, LinearModel]) -> Column:
    """Return the expected spend for rows from ``build_customer_snapshot``."""
    log_amount = least(models["amount"].score(features()), lit(MAX_LOG_SPEND))
    return repeat_probability(models) * greatest(expm1(log_amount), lit(0.0))


def _build_training_set(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    return stage(
        build_customer_snapshot(orders, cutoff - timedelta(horizon_days), horizon_days)
    )


def _log_spend(column: str) -> Column:
    return log1p(greatest(column, lit(0)))
