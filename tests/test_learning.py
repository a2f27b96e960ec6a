"""Check that the models beat simple baselines on holdout data, without data leakage."""

import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_duckdb_query, tuples, write_tables
from tillbook.learning import jobs
from tillbook.learning.recommendations import recommend
from tillbook.sources import schema
from tillbook.sources.scratch import create_local_df
from tillbook.sources.warehouse import Warehouse


def table(source: str, sql: str) -> pd.DataFrame:
    return run_duckdb_query(source, sql).to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_repeat_purchase_is_calibrated_and_beats_recency_baseline(spark, medium_shop):
    sql = """
        SELECT customer_id, max(order_date) FILTER (order_date <= '2025-03-17') AS latest,
               bool_or(order_date > '2025-03-17' AND order_date <= '2025-06-15') AS returned
        FROM shop_orders GROUP BY customer_id HAVING latest IS NOT NULL
    """
    predictions_pdf = jobs.predict_repeat_purchase(spark, medium_shop).toPandas()
    pdf = predictions_pdf.merge(table(medium_shop, sql), how="outer")
    assert pdf.bought_again.equals(pdf.returned)
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.05)
    assert roc_auc(pdf.probability, pdf.returned) > roc_auc(pdf.latest, pdf.returned)


def test_predicted_spend_ranks_better_than_past_spend(spark, medium_shop):
    sql = """
        SELECT customer_id, coalesce(sum(total_amount) FILTER (order_date <= '2024-06-15'), 0),
               coalesce(sum(total_amount) FILTER (order_date > '2024-06-15'), 0)
        FROM shop_orders WHERE order_date <= '2025-06-15'
        GROUP BY customer_id HAVING min(order_date) <= '2024-06-15'
    """
    predictions_df = jobs.predict_customer_spend(spark, medium_shop)
    assert_same_rows(
        predictions_df.drop("predicted_spend"), run_duckdb_query(medium_shop, sql)
    )
    pdf = predictions_df.toPandas().astype(float)
    rank_correlation = pdf.rank().corr().actual_spend
    assert pdf.predicted_spend.between(0, 1e12).all()
    assert rank_correlation.predicted_spend > rank_correlation.past_spend + 0.1


def test_segments_have_low_within_cluster_variance(spark, medium_shop, target):
    pdf = jobs.customer_segments(spark, medium_shop, target).toPandas()
    features = np.log1p(
        pdf[["recency_days", "order_count", "total_spent"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        < 0.4 * (features**2).sum().sum()
    )
    assert Warehouse(spark, target).read("segment_centres").count() == 15


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_shop
):
    sql = """
        SELECT DISTINCT customer_id, product_id, order_date <= '2025-03-17' AS early
        FROM shop_order_items JOIN shop_orders USING (order_id)
        JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
        WHERE quantity > 0 AND order_date IS NOT NULL
    """
    purchases_pdf = table(medium_shop, sql)
    purchase_history = (
        purchases_pdf[purchases_pdf.early].groupby("customer_id").product_id.agg(set)
    )
    holdout = set(
        zip(
            purchases_pdf[~purchases_pdf.early].customer_id,
            purchases_pdf[~purchases_pdf.early].product_id,
        )
    )
    popular_products = list(
        purchases_pdf[purchases_pdf.early].product_id.value_counts().index
    )
    baseline = {
        (customer, product)
        for customer, purchased in purchase_history.items()
        for product in [
            product for product in popular_products if product not in purchased
        ][:10]
    }

    rows = tuples(jobs.recommend_products(spark, medium_shop))
    recommended = {(customer, product) for customer, _, product in rows}
    assert sorted(row[:2] for row in rows) == [
        (c, rank) for c in purchase_history.index for rank in range(1, 11)
    ]
    assert len(recommended) == len(rows)
    assert not any(
        product in purchase_history[customer] for customer, product in recommended
    )
    assert len(recommended & holdout) > 1.3 * len(baseline & holdout)


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark, awkward):
    sql = """
        SELECT customer_id, least(10, 25 - count(DISTINCT product_id))
        FROM shop_order_items JOIN shop_orders USING (order_id)
        JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
        WHERE quantity > 0 AND order_date <= '2025-03-17' GROUP BY customer_id
    """
    recommendation_counts_df = (
        jobs.recommend_products(spark, awkward).groupBy("customer_id").count()
    )
    assert_same_rows(recommendation_counts_df, run_duckdb_query(awkward, sql))


def test_demand_forecast_beats_naive_last_period_baseline(spark, large_shop):
    sql = """
        SELECT product_id, stock_quantity,
               coalesce(sum(quantity) FILTER (day BETWEEN '2025-04-21' AND '2025-05-18'), 0)::INT,
               coalesce(sum(quantity) FILTER (day BETWEEN '2025-05-19' AND '2025-06-15'), 0)::INT
        FROM shop_products LEFT JOIN shop_order_items USING (product_id)
        LEFT JOIN (SELECT order_id, order_date::DATE AS day FROM shop_orders) USING (order_id)
        GROUP BY ALL
    """
    forecast_df = jobs.forecast_product_demand(spark, large_shop)
    assert_same_rows(
        forecast_df.drop("predicted_units"), run_duckdb_query(large_shop, sql)
    )
    pdf = forecast_df.toPandas()
    mae = (
        pdf[["predicted_units", "previous_units"]]
        .sub(pdf.actual_units, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_units < 0.9 * mae.previous_units


def test_shortfalls_include_negative_stock_and_are_sorted_descending(
    spark, medium_shop
):
    pdf = jobs.stock_shortfalls(spark, medium_shop).toPandas()
    negative_stock_pdf = table(
        medium_shop, "SELECT product_id FROM shop_products WHERE stock_quantity < 0"
    )
    assert set(negative_stock_pdf.product_id) <= set(pdf.product_id)
    assert pdf.shortfall.is_monotonic_decreasing
    assert np.allclose(
        pdf.shortfall, pdf.predicted_units - pdf.stock_quantity.fillna(0), atol=0.5
    )


def test_predicted_statement_times_beat_median_baseline(spark, medium_shop):
    executions_pdf = table(
        medium_shop,
        "SELECT DISTINCT * FROM statement_log WHERE exec_ms >= 0 AND query_text NOTNULL",
    )
    is_holdout = executions_pdf.started_at >= "2025-06-09"
    pdf = jobs.predict_statement_time(spark, medium_shop).toPandas()
    actual_log_ms = np.log1p(pdf.exec_ms.astype(float))
    baseline_mae = (
        (
            actual_log_ms
            - np.log1p(executions_pdf.exec_ms[~is_holdout].astype(float).median())
        )
        .abs()
        .mean()
    )
    assert sorted(pdf.statement_id) == sorted(executions_pdf.statement_id[is_holdout])
    assert (actual_log_ms - np.log1p(pdf.expected_ms)).abs().mean() < 0.5 * baseline_mae


@pytest.mark.parametrize(
    ("job", "columns", "held_out"),
    [
        (
            jobs.predict_repeat_purchase,
            ["customer_id", "probability"],
            "> '2025-03-17'",
        ),
        (
            jobs.predict_customer_spend,
            ["customer_id", "predicted_spend"],
            "> '2024-06-15'",
        ),
        (
            jobs.recommend_products,
            ["customer_id", "choice_rank", "product_id"],
            "> '2025-03-17'",
        ),
        (
            jobs.forecast_product_demand,
            ["product_id", "predicted_units"],
            ">= '2025-05-19'",
        ),
        (
            jobs.predict_statement_time,
            ["statement_id", "expected_ms"],
            ">= '2025-06-09'",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, small_shop, tmp_path, job, columns, held_out
):
    for path in Path(small_shop).glob("shop_*.parquet"):
        shutil.copyfile(path, tmp_path / path.name)
    override_queries = {
        "shop_orders": f"FROM shop_orders WHERE NOT order_date {held_out}",
        "statement_log": f"""
            SELECT * REPLACE (
                if(started_at {held_out}, 0 * exec_ms, exec_ms)::DECIMAL(12, 3) AS exec_ms
            )
            FROM statement_log
        """,
    }
    for name, sql in override_queries.items():
        pq.write_table(run_duckdb_query(small_shop, sql), tmp_path / f"{name}.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).select(columns),
        job(spark, small_shop).select(columns),
    )


def test_live_scoring_uses_the_stored_model(spark, medium_shop, target):
    backtest_df = jobs.predict_repeat_purchase(spark, medium_shop, target)
    live_df = jobs.score_customer_outlook(
        spark, medium_shop, target, today=date(2025, 3, 16)
    )
    # Exclude customers who ordered at exactly the following midnight: only the backtest sees those orders.
    midnight_customer_ids = table(
        medium_shop, "FROM shop_orders WHERE order_date = '2025-03-17'"
    ).customer_id
    joined_pdf = live_df.join(backtest_df, "customer_id").toPandas()
    joined_pdf = joined_pdf[~joined_pdf.customer_id.isin(midnight_customer_ids)]
    assert len(joined_pdf) > 1_000 and np.allclose(
        joined_pdf.repeat_probability, joined_pdf.probability, rtol=1e-9
    )


def test_outlook_has_one_row_per_customer_and_includes_same_day_orders(
    spark, medium_shop
):
    sql = """
        SELECT customer_id, coalesce(sum(total_amount), 0), DATE '2025-06-15' - max(order_date)::DATE
        FROM shop_customers
        LEFT JOIN (FROM shop_orders WHERE order_date < '2025-06-16') USING (customer_id)
        GROUP BY ALL
    """
    scores_df = jobs.score_customer_outlook(spark, medium_shop)
    assert_same_rows(
        scores_df.select(scores_df.columns[:3]), run_duckdb_query(medium_shop, sql)
    )
    ((probability, spend),) = tuples(
        scores_df.where("days_since_last IS NULL")
        .select(scores_df.columns[3:])
        .distinct()
    )
    assert 0 < probability < 0.5 and spend > 0


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a synthetic shop dataset with known patterns and a few edge-case rows.

    Customers order ten units of product 1 every four weeks. Those with even IDs stay active; the
    others churned between six months and three years ago. Product 2 never sells. Statement 'slow'
    takes 100 times as long as 'fast'.
    """
    today = datetime(2025, 6, 15)
    orders = [
        {
            "customer_id": customer,
            "order_date": today - timedelta(days_ago),
            "total_amount": Decimal(50),
        }
        for customer in range(200)
        for days_ago in range(
            customer % 28 if customer % 2 == 0 else 180 + 5 * customer, 1_500, 28
        )
    ]
    orders += [
        {"customer_id": 2**40},
        {"customer_id": 1, "order_date": datetime(1999, 1, 1)},
    ]
    orders += [
        {
            "customer_id": -1,
            "order_date": datetime(2021, 1, 1),
            "total_amount": Decimal(-9),
        }
    ]
    order_items = [
        {"order_item_id": key, "order_id": key, "product_id": 1, "quantity": 10}
        for key in range(len(orders) + 5)
    ]
    exec_ms_by_query = {
        "fast": 2,
        "slow": 200,
        "slow /* once: %d */": 200,
        "unfinished": None,
        None: 7,
    }
    executions = [
        {
            "statement_id": len(exec_ms_by_query) * hour + index,
            "started_at": today - timedelta(hours=hour),
            "query_text": query and query.replace("%d", str(hour)),
            "exec_ms": ms and Decimal(ms),
        }
        for hour in range(500)
        for index, (query, ms) in enumerate(exec_ms_by_query.items())
    ]
    tables = {
        schema.CUSTOMERS: [{"customer_id": customer} for customer in range(-1, 200)],
        schema.PRODUCTS: [{"product_id": 1, "stock_quantity": 400}, {"product_id": 2}],
        schema.ORDERS: [order | {"order_id": key} for key, order in enumerate(orders)],
        schema.ORDER_ITEMS: order_items,
        schema.STATEMENT_LOG: executions * 2,
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_outlook_separates_active_and_churned_customers(spark, planted):
    pdf = jobs.score_customer_outlook(spark, planted).toPandas()
    active_pdf = pdf[pdf.customer_id % 2 == 0]
    churned_pdf = pdf[pdf.customer_id % 2 == 1]
    assert (
        active_pdf.repeat_probability.min()
        > 0.9
        > 0.1
        > churned_pdf.repeat_probability.max()
    )
    assert active_pdf.predicted_spend.mean() == pytest.approx(13 * 50, rel=0.25)
    assert churned_pdf.predicted_spend.mean() < 50


def test_forecasts_constant_demand_and_reports_stock_shortfall(spark, planted):
    forecast = sorted(tuples(jobs.forecast_product_demand(spark, planted)))
    assert forecast == [
        (1, 400, 1_000, 1_000, pytest.approx(1_000, rel=0.02)),
        (2, None, 0, 0, 0),
    ]
    shortfalls_df = jobs.stock_shortfalls(spark, planted).select(
        "product_id", "shortfall"
    )
    assert tuples(shortfalls_df) == [(1, pytest.approx(600, abs=20))]


def test_unseen_statements_fall_back_to_comment_stripped_query_time(spark, planted):
    pdf = jobs.predict_statement_time(spark, planted).toPandas()
    assert len(pdf) == 3 * (6 * 24 + 1)
    assert np.allclose(pdf.expected_ms, pdf.exec_ms.astype(float), rtol=0.01)


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_repeat_purchase,
        jobs.predict_customer_spend,
        jobs.forecast_product_demand,
        jobs.predict_statement_time,
    ],
)
def test_predictions_are_finite_and_non_negative_on_edge_cases(spark, awkward, job):
    predictions = [row[-1] for row in tuples(job(spark, awkward))]
    assert predictions and all(
        0 <= prediction < float("inf") for prediction in predictions
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    categories = np.arange(90) % 3
    purchase_matrix = np.zeros((60, 90), dtype=bool)
    for customer in range(60):
        preferred_products = rng.sample(
            range(customer % 3, 90, 3), rng.randrange(2, 12)
        )
        purchase_matrix[customer, [*preferred_products, rng.randrange(9)]] = True

    category_counts = purchase_matrix @ np.eye(3)[categories]
    buyer_counts = purchase_matrix.sum(axis=0)
    customer_totals = category_counts.sum(axis=1)
    category_totals = category_counts.sum(axis=0)
    same_category_rate = (
        (category_counts * (category_counts - 1)).sum(axis=1)
        / (customer_totals * (customer_totals - 1))
    ).mean()
    affinity_weight = (
        same_category_rate - ((category_totals / category_totals.sum()) ** 2).sum()
    ) / (1 - same_category_rate)
    scores = np.where(
        purchase_matrix,
        -1,
        (
            affinity_weight * category_counts / category_totals
            + 1 / category_totals.sum()
        )[:, categories]
        * buyer_counts,
    )

    catalog = [(product, f"c{product % 3}") for product in range(90)]
    purchases = [
        (int(customer), *catalog[product])
        for customer, product in np.argwhere(purchase_matrix)
    ]
    recommendations_df = recommend(
        create_local_df(
            spark, purchases, "customer_id bigint, product_id bigint, category string"
        ),
        create_local_df(spark, catalog, "product_id bigint, category string"),
    )
    recommended_scores = [
        scores[customer, product]
        for customer, _, product in sorted(tuples(recommendations_df))
    ]
    assert np.allclose(recommended_scores, -np.sort(-scores)[:, :10].ravel())
