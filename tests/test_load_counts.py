from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    physical_plan,
    rows_read,
    settings,
    tuples,
    write_tables,
)
from tillbook.maintenance.steps import PURGE_MARKER
from tillbook.operators.constraints import add_validation_outcome
from tillbook.plans.set_up import load_shop_database
from tillbook.sources.quarantine import quarantine_table_name
from tillbook.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillbook.sources.warehouse import Warehouse, read_table

SAMPLE_ORDER_ITEM = {
    "order_id": 1,
    "product_id": 1,
    "quantity": 2,
    "unit_price": Decimal("1.25"),
    "discount": 0,
}


def test_load_avoids_extra_scans_for_row_counts(spark, tmp_path, target):
    order_items = [SAMPLE_ORDER_ITEM | {"order_item_id": i} for i in range(1_000)]
    source = write_tables(
        tmp_path / "shop", dict.fromkeys(SHOP_TABLES, ()) | {ORDER_ITEMS: order_items}
    )
    num_rows_read = rows_read(
        spark, lambda: load_shop_database(spark, source, target).collect()
    )
    # One scan each for the key check, the totals and the write, plus two for column statistics.
    assert num_rows_read == 5 * len(order_items)


def test_validation_avoids_shuffle_with_few_duplicate_emails(spark, tmp_path):
    # Synthetic customer data.
    customers = [
        {"customer_id": i, "customer_name": "Ada", "email": f"{i % 4_998}@example.com"}
        for i in range(5_000)
    ]
    customers_df = read_table(
        spark, write_tables(tmp_path, {CUSTOMERS: customers}), CUSTOMERS
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        invalid_df = add_validation_outcome(customers_df, CUSTOMERS, ["email"]).dropna(
            subset="outcome"
        )
        assert "Exchange hashpartitioning" not in physical_plan(invalid_df)
        assert sorted(tuples(invalid_df.select("customer_id"))) == [(4_998,), (4_999,)]


@pytest.mark.parametrize("large", [False, True])
def test_load_counts_edge_case_rows_once_and_routes_them_correctly(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")

    def make_customer(
        customer_id: int | None, name: str | None, username: str | None
    ) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": name,
            "email": username and f"{username}@example.com",
        }

    # Synthetic shop data.
    tables = {
        CUSTOMERS: [
            make_customer(1, None, "a"),
            make_customer(2, "Ada_dup", "a"),
            make_customer(None, "Bo", "b"),
            make_customer(None, "Bo", "b"),
            make_customer(3, "Bo", "b"),
            make_customer(4, "Roundup", "B"),
            make_customer(8, "Cy", None),
            make_customer(9, "Cy", None),
        ],
        PRODUCTS: [
            {"product_id": key, "product_name": "", "price": 1} for key in (1, 2)
        ],
        ORDERS: [
            {"order_id": 1, "customer_id": 3},
            {"order_id": 2, "customer_id": 3, "notes": PURGE_MARKER},
            {"order_id": 5, "notes": PURGE_MARKER},
            {"order_id": None, "customer_id": 3},
        ],
        ORDER_ITEMS: [
            SAMPLE_ORDER_ITEM | {"order_item_id": 1},
            SAMPLE_ORDER_ITEM | {"order_item_id": 2, "order_id": 2},
            SAMPLE_ORDER_ITEM | {"order_item_id": 7, "product_id": None},
            SAMPLE_ORDER_ITEM,
        ],
    }
    source = write_tables(tmp_path / "shop", tables)
    target = str(tmp_path / "loaded")
    expected_rows = [
        ("customers", 8, 6, 1, 1, None),
        ("products", 2, 0, 0, 2, None),
        ("orders", 4, 2, 1, 1, Decimal("2.50")),
        ("order_items", 4, 2, 0, 2, None),
    ]
    assert_same_rows(load_shop_database(spark, source, target), expected_rows)

    warehouse = Warehouse(spark, target)
    assert [warehouse.next_id(spec) for spec in SHOP_TABLES] == [10, 3, 6, 8]
    assert [warehouse.read(spec).count() for spec in SHOP_TABLES] == [1, 2, 1, 2]
    assert [
        warehouse.read(quarantine_table_name(spec)).count() for spec in SHOP_TABLES
    ] == [6, 0, 2, 2]
    duplicate_email_df = warehouse.read(quarantine_table_name(CUSTOMERS)).filter(
        "outcome = 'email_taken'"
    )
    assert tuples(duplicate_email_df.select("customer_id")) == [(2,)]
