"""Model training and scoring jobs.

The ``predict`` and ``forecast`` jobs are backtests: they train on the data available one horizon
before today, and return their predictions alongside the actual values.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tillbook.defaults import SEED, TODAY
from tillbook.functions.dates import timestamp_literal
from tillbook.learning import customer_outlook as outlook
from tillbook.learning import demand, linear, recommendations, segments, statement_time
from tillbook.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    STATEMENT_LOG,
)
from tillbook.sources.scratch import scratch_scope, stage
from tillbook.sources.warehouse import Warehouse, open_target, read_tables

REPEAT_MODEL = "repeat_purchase_model"
REPEAT_DAYS = 90
SPEND_MODEL = "customer_spend_model"
SPEND_DAYS = 365
TIME_MODEL = "statement_time_model"
TIME_PROFILES = "statement_time_profiles"


def predict_repeat_purchase(
    spark: SparkSession, source: str, target: str | None = None, *, today: date = TODAY
) -> DataFrame:
    """Backtest the 90-day repeat purchase probability, and store ``repeat_purchase_model``."""
    warehouse = open_target(spark, source, target)
    cutoff = today - timedelta(REPEAT_DAYS)
    orders = warehouse.read(ORDERS)
    models = outlook.fit_repeat_purchase(orders, cutoff, REPEAT_DAYS)
    warehouse.store(REPEAT_MODEL, linear.to_table(spark, models))
    return outlook.build_customer_snapshot(orders, cutoff, REPEAT_DAYS).select(
        "customer_id",
        "bought_again",
        outlook.repeat_probability(models).alias("probability"),
    )


def predict_customer_spend(
    spark: SparkSession, source: str, target: str | None = None, *, today: date = TODAY
) -> DataFrame:
    """Backtest each customer's spend over a year, and store ``customer_spend_model``."""
    warehouse = open_target(spark, source, target)
    cutoff = today - timedelta(SPEND_DAYS)
    orders = warehouse.read(ORDERS)
    models = outlook.fit_spend(orders, cutoff, SPEND_DAYS)
    warehouse.store(SPEND_MODEL, linear.to_table(spark, models))
    predicted_spend = outlook.expected_spend(models).alias("predicted_spend")
    snapshot = outlook.build_customer_snapshot(orders, cutoff, SPEND_DAYS)
    return snapshot.select("customer_id", "past_spend", "actual_spend", predicted_spend)


def score_customer_outlook(
    spark: SparkSession, source: str, target: str | None = None, *, today: date = TODAY
) -> DataFrame:
    """Score purchase probability and expected spend after today, and store ``customer_outlook``.

    Returns one row per account, based on its orders up to the end of today. Models are loaded from
    the target; any missing model is trained and stored first. Accounts with no dated orders fall
    back to priors: the averages for such accounts over the last 90 days and the last year.
    """
    warehouse = open_target(spark, source, target)
    cutoff = today + timedelta(1)
    customers = warehouse.read(CUSTOMERS)
    orders = warehouse.read(ORDERS).filter(
        col("order_date") < timestamp_literal(cutoff)
    )

    def load_or_fit_models(
        name: str, fit_fn, horizon_days: int
    ) -> dict[str, linear.LinearModel]:
        if not warehouse.has(name):
            warehouse.store(
                name, linear.to_table(spark, fit_fn(orders, cutoff, horizon_days))
            )
        return linear.models_from_table(warehouse.read(name))

    repeat_models = load_or_fit_models(
        REPEAT_MODEL, outlook.fit_repeat_purchase, REPEAT_DAYS
    )
    spend_models = load_or_fit_models(SPEND_MODEL, outlook.fit_spend, SPEND_DAYS)
    scores = outlook.build_customer_snapshot(orders, cutoff, horizon_days=0).select(
        "customer_id",
        "past_spend",
        (col("days_since_last") - 1).alias("days_since_last"),
        outlook.repeat_probability(repeat_models).alias("repeat_probability"),
        outlook.expected_spend(spend_models).alias("predicted_spend"),
    )
    priors = {
        "past_spend": 0,
        "repeat_probability": outlook.estimate_first_order_prior(
            customers, orders, cutoff, REPEAT_DAYS
        )[0],
        "predicted_spend": outlook.estimate_first_order_prior(
            customers, orders, cutoff, SPEND_DAYS
        )[1],
    }
    all_customers = customers.select("customer_id").join(scores, "customer_id", "left")
    return warehouse.store("customer_outlook", all_customers.fillna(priors))


def customer_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date = TODAY,
    count: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, and store the ``segment_centres``."""
    warehouse = open_target(spark, source, target)
    customers = warehouse.read(CUSTOMERS)
    orders = warehouse.read(ORDERS)
    rfm_df = stage(segments.compute_rfm_metrics(customers, orders, today))
    model = segments.fit_segments(rfm_df, count, seed)
    warehouse.store("segment_centres", model.to_table(spark))
    return rfm_df.withColumn("segment", model.segment())


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date = TODAY,
    holdout_days: int = 90,
    choices: int = 10,
) -> DataFrame:
    """Store each customer's top-ranked unpurchased products in the ``recommendations`` table.

    The last ``holdout_days`` are held out for evaluation; use 0 for production recommendations.
    """
    warehouse = open_target(spark, source, target)
    customers, products, orders, items = map(warehouse.read, SHOP_TABLES)
    train_orders = orders.filter(
        col("order_date") <= timestamp_literal(today - timedelta(holdout_days))
    )
    with scratch_scope():
        purchases = stage(
            recommendations.get_distinct_purchases(
                customers, products, train_orders, items
            )
        )
        top_products = recommendations.recommend(purchases, products, choices)
        return warehouse.store("recommendations", top_products)


def forecast_product_demand(
    spark: SparkSession, source: str, *, today: date = TODAY, period_days: int = 28
) -> DataFrame:
    """Backtest each product's demand forecast on the period ending today."""
    tables = read_tables(spark, source, PRODUCTS, ORDER_ITEMS, ORDERS)
    return demand.forecast_demand(
        *tables, today - timedelta(period_days - 1), period_days
    )


def stock_shortfalls(
    spark: SparkSession, source: str, *, today: date = TODAY, period_days: int = 28
) -> DataFrame:
    """List products whose forecast demand from tomorrow exceeds stock, largest shortfall first.

    Null stock is treated as zero, and negative stock as backordered units.
    """
    tables = read_tables(spark, source, PRODUCTS, ORDER_ITEMS, ORDERS)
    shortfall = F.round("predicted_units").cast("bigint") - coalesce(
        "stock_quantity", lit(0)
    )
    return (
        demand.forecast_demand(*tables, today + timedelta(1), period_days)
        .withColumn("shortfall", shortfall)
        .filter("shortfall > 0")
        .drop("actual_units")
        .orderBy(desc("shortfall"), "product_id")
    )


def predict_statement_time(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date = TODAY,
    holdout_days: int = 7,
) -> DataFrame:
    """Compare actual and expected execution times over the holdout period, and store the model."""
    warehouse = open_target(spark, source, target)
    runs = stage(statement_time.get_timed_runs(warehouse.read(STATEMENT_LOG)))
    is_train = col("started_at") < timestamp_literal(
        today - timedelta(holdout_days - 1)
    )
    model = statement_time.fit(runs.filter(is_train))
    with warehouse.transaction():
        warehouse.replace(TIME_PROFILES, model.profiles)
        warehouse.replace(
            TIME_MODEL, linear.to_table(spark, {"adjustment": model.adjustment})
        )
    scored = load_time_model(warehouse).predict(runs.filter(~is_train))
    return scored.select("statement_id", "exec_ms", "expected_ms")


def load_time_model(warehouse: Warehouse) -> statement_time.ExecutionTimeModel:
    """Load the model stored by ``predict_statement_time`` to score new runs."""
    adjustment = linear.models_from_table(warehouse.read(TIME_MODEL))["adjustment"]
    return statement_time.ExecutionTimeModel(warehouse.read(TIME_PROFILES), adjustment)
