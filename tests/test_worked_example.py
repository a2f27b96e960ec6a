"""Job tests on a fictional dataset small enough to compute the expected results by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, expected, tuples, write_tables
from tillbook.functions.sizes import format_size
from tillbook.registry import JOBS
from tillbook.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.scratch import create_local_df
from tillbook.sources.warehouse import read_table

TODAY = date(2024, 3, 31)
SHOP_TABLES = {
    CUSTOMERS: [(1, "Ada"), (2, "Ada"), (3, "Bo"), (4, "Cy"), (5, "Di")],
    PRODUCTS: [
        (1, "Rope", "Climbing"),
        (2, "Rope", "Climbing"),
        (3, "Tent", "Camping"),
    ],
    ORDERS: [
        (1, 1, datetime(2020, 2, 29), "completed", 100),
        (2, 1, datetime(2024, 1, 1), "completed", 200),
        (3, 1, datetime(2024, 3, 10), "completed", 300),
        (4, 1, datetime(2024, 3, 10), "completed", 200),
        (5, 1, datetime(2024, 3, 11), "cancelled", None),
        (6, 2, datetime(2024, 3, 1), "completed", 50),
        (7, 3, datetime(2020, 2, 29), "shipped", 10),
        (8, 3, datetime(2022, 2, 28), "completed", 30),
        (9, 5, datetime(2024, 3, 20), "completed", None),
        (10, 99, datetime(2024, 3, 15), "completed", 70),
        (11, 3, None, "completed", 20),
    ],
    ORDER_ITEMS: [
        (1, 3, 1, 2, 10, 0),
        (2, 4, 1, 3, 10, 10),
        (3, 4, 2, 1, Decimal("0.05"), 50),
        (4, 6, 1, 5, 10, None),
        (5, 10, 1, 1, 10, 0),
        (6, 77, 2, 4, 10, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    tables = {
        spec: [dict(zip(spec.columns, row)) for row in rows]
        for spec, rows in SHOP_TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("example"), tables)


def test_customer_report_groups_by_name_and_sorts_null_spend_first(spark, shop):
    assert tuples(JOBS["customer_report"](spark, shop, today=TODAY)) == [
        ("Di", 1, None, None, datetime(2024, 3, 20)),
        ("Ada", 3, 550, 550 / 3, datetime(2024, 3, 10)),
    ]


def test_repeat_customers_qualify_by_customer_id(spark, shop):
    assert tuples(JOBS["repeat_customers"](spark, shop, today=TODAY)) == [
        ("Ada", 5, 800)
    ]


def test_thresholds_are_configurable(spark, shop):
    frequent_customers_df = JOBS["frequent_high_value_customers"](
        spark, shop, amount_over=100, orders_over=2
    )
    assert tuples(frequent_customers_df) == [("Ada",)]
    assert tuples(JOBS["orders_per_customer"](spark, shop, limit=3)) == [
        ("Ada", 6),
        ("Bo", 3),
        ("Cy", 0),
    ]


def test_top_products_does_not_merge_products_with_same_name(spark, shop):
    top_products_df = JOBS["top_products"](spark, shop, today=TODAY)
    assert tuples(top_products_df) == [
        ("Rope", "Climbing", 2, 6),
        ("Rope", "Climbing", 1, 1),
    ]


def test_orders_above_average_excludes_orders_equal_to_average(spark, shop):
    assert_same_rows(
        JOBS["orders_above_customer_average"](spark, shop).select("order_id"),
        [(3,), (8,)],
    )


def test_previous_order_count_excludes_tied_and_null_dates(spark, shop):
    previous_order_counts = dict(
        tuples(
            JOBS["order_analysis"](spark, shop).select("order_id", "previous_orders")
        )
    )
    assert previous_order_counts == {
        1: 0,
        2: 1,
        3: 2,
        4: 2,
        6: 0,
        8: 1,
        9: 0,
        10: 0,
        11: 0,
    }


def test_lifetime_value_for_all_customers_or_single_id(spark, shop):
    lifetime_value_job = JOBS["customer_lifetime_value"]
    assert dict(tuples(lifetime_value_job(spark, shop))) == {
        1: 1300,
        2: 150,
        3: 180,
        4: 0,
        5: 0,
    }
    assert tuples(lifetime_value_job(spark, shop, customer_id=99)) == [(99, 210)]
    assert tuples(lifetime_value_job(spark, shop, customer_id=0)) == [(0, 0)]


def test_recompute_totals_rounds_after_summing_and_respects_max_id(spark, shop, target):
    JOBS["recompute_order_totals"](spark, shop, target, max_id=6)
    orders_df = read_table(spark, target, ORDERS)
    totals = dict(tuples(orders_df.select("order_id", "total_amount")))
    assert [totals[order_id] for order_id in range(1, 11)] == [
        0,
        0,
        20,
        Decimal("27.03"),
        0,
        0,
        10,
        30,
        None,
        70,
    ]
    assert_same_rows(
        orders_df.drop("total_amount"),
        read_table(spark, shop, ORDERS).drop("total_amount"),
    )


def test_format_size_switches_unit_at_10240(spark):
    expected_by_size = {
        None: None,
        10_239: "10239 bytes",
        10_240: "10 kB",
        -10_752: "-11 kB",
    }
    expected_by_size |= {
        10_485_247: "10239 kB",
        10_485_248: "10 MB",
        2**63 - 1: "8388608 TB",
    }
    df = create_local_df(spark, [(size,) for size in expected_by_size], "size bigint")
    assert dict(tuples(df.select("size", format_size("size")))) == expected_by_size


@pytest.mark.parametrize(
    "name", ["top_products", "table_bloat", "slowest_statements", "least_used_objects"]
)
def test_ranked_reports_are_sorted(spark, awkward, name):
    assert tuples(JOBS[name](spark, awkward)) == tuples(expected(name, awkward))
