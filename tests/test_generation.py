"""Check that generated tables have the declared values and distributions under any partitioning."""

import math
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    physical_plan,
    run_duckdb_query,
    collect_records,
    tuples,
)
from tillbook.defaults import LOAD_TIME
from tillbook.generation import jobs, tables
from tillbook.generation.tables import TableGenerator, padded, create_range_df

NUM_ROWS = 40_000
TABLES = ("customers", "products", "orders", "order_items", "audit_log")


def assert_proportions(values: pd.Series, proportions: dict) -> None:
    counts = values.value_counts(dropna=False)
    assert set(counts.index) == set(proportions)
    for value, proportion in proportions.items():
        assert abs(counts[value] - NUM_ROWS * proportion) < 4 * math.sqrt(
            NUM_ROWS * proportion * (1 - proportion)
        )


def assert_uniform(values: pd.Series, low: float, high: float) -> None:
    values = values.astype(float)
    assert values.between(low, high).all()
    assert [values.min(), values.median(), values.max()] == pytest.approx(
        [low, (low + high) / 2, high], abs=(high - low) / 80
    )


def test_customers(spark):
    pdf = TableGenerator(spark).customers(NUM_ROWS).toArrow().to_pandas()
    assert list(pdf.iloc[6][:5]) == [
        7,
        "Customer 7",
        "customer7@example.com",
        "555-0007",
        "7 Main Street",
    ]
    assert list(pdf.iloc[6][-3:]) == ["USA", LOAD_TIME, LOAD_TIME]
    assert pdf.phone.is_unique and (pdf.zip_code.str.len() == 5).all()
    assert_uniform(pdf.zip_code, 0, 99_999)
    joint_proportions = {
        c + s: x * y for c, x in tables.CITIES.items() for s, y in tables.STATES.items()
    }
    assert_proportions(pdf.city + pdf.state, joint_proportions)


def test_products(spark):
    pdf = TableGenerator(spark).products(NUM_ROWS).toArrow().to_pandas()
    assert list(pdf.iloc[6][["product_name", "sku", "description"]]) == [
        "Product 7",
        "SKU-000007",
        None,
    ]
    assert_proportions(pdf.category, tables.CATEGORIES)
    assert_uniform(pdf.price, 10, 510)
    assert_uniform(pdf.stock_quantity, 0, 1_000)


def test_orders(spark):
    pdf = TableGenerator(spark).orders(NUM_ROWS, customers=500).toArrow().to_pandas()
    assert set(pdf.order_date) == set(
        pd.date_range(end=datetime(2025, 6, 15), periods=366)
    )
    assert_uniform(pdf.customer_id, 1, 500)
    assert_uniform(pdf.total_amount, 10, 1_010)
    assert_proportions(pdf.status, tables.STATUSES)
    assert_proportions(pdf.payment_method, tables.PAYMENT_METHODS)
    assert_proportions(pdf.shipping_method, tables.SHIPPING_METHODS)


def test_order_items(spark):
    pdf = (
        TableGenerator(spark)
        .order_items(NUM_ROWS, orders=2**40, products=200)
        .toArrow()
        .to_pandas()
    )
    assert set(pdf.discount) == {Decimal(0)}
    assert_uniform(pdf.order_id, 1, 2**40)
    assert_uniform(pdf.product_id, 1, 200)
    assert_proportions(pdf.quantity, {1: 0.1, 2: 0.2, 3: 0.2, 4: 0.2, 5: 0.2, 6: 0.1})


def test_audit_log(spark):
    pdf = TableGenerator(spark).audit_log(NUM_ROWS).toArrow().to_pandas()
    assert list(pdf.iloc[6][-4:]) == [
        "app_user",
        LOAD_TIME,
        '{"id":7}',
        '{"id":7,"modified":true}',
    ]
    assert_proportions(pdf.table_name, tables.AUDITED_TABLES)
    assert_proportions(pdf.operation, tables.OPERATIONS)


@pytest.mark.parametrize("name", TABLES)
def test_rows_depend_on_seed_but_not_on_partitioning(spark, monkeypatch, name):
    baseline_df = getattr(TableGenerator(spark), name)(200)
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 3)
    assert "Exchange" not in physical_plan(baseline_df)
    assert_same_rows(getattr(TableGenerator(spark), name)(200), baseline_df)
    assert collect_records(
        getattr(TableGenerator(spark, seed=1), name)(200)
    ) != collect_records(baseline_df)


@pytest.mark.parametrize("name", TABLES)
def test_synthetic_tables_match_source_types_and_row_count(spark, small_shop, name):
    original = run_duckdb_query(
        small_shop, f"FROM {name if name == 'audit_log' else 'shop_' + name}"
    )
    generated = getattr(jobs, f"generate_{name}")(spark, small_shop).toArrow()
    assert generated.schema.types == original.schema.types
    assert generated.column(0).to_pylist() == list(range(1, original.num_rows + 1))


def test_range_is_inclusive_and_padding_does_not_truncate(spark):
    assert tuples(create_range_df(spark, 99, 100).select(padded(col("id"), 2))) == [
        ("99",),
        ("100",),
    ]
    assert create_range_df(spark, 1, 0).isEmpty()
