from decimal import Decimal

import pytest

from tests.support import rows_read, tuples, write_tables
from tillbook.maintenance.steps import BILLING_ADDRESS, PURGE_MARKER, SHIPPING_ADDRESS
from tillbook.plans.bulk_maintenance import run_bulk_maintenance, table_churn
from tillbook.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillbook.sources.warehouse import Warehouse


def test_table_churn_avoids_extra_scans_for_row_counts(spark, tmp_path, target):
    orders = [{"order_id": i, "customer_id": 1} for i in range(1_000)]
    source = write_tables(
        tmp_path / "shop", {ORDERS: orders, CUSTOMERS: [], ORDER_ITEMS: []}
    )

    def count_scans() -> int:
        return rows_read(
            spark, lambda: table_churn(spark, source, target).collect()
        ) // len(orders)

    assert count_scans() <= 16
    # The steps have already run, so a rerun only scans each of the five output directories once.
    assert count_scans() == 5


# Synthetic customer and order data.
EDGE_CASE_TABLES = {
    ORDERS: [
        {"order_id": 1, "total_amount": Decimal(5)},
        {"order_id": 1, "total_amount": Decimal(5)},
        {"order_id": None},
        {"order_id": 7, "total_amount": Decimal(0), "notes": PURGE_MARKER},
        {
            "order_id": 2,
            "shipping_address": SHIPPING_ADDRESS,
            "billing_address": BILLING_ADDRESS,
        },
    ],
    CUSTOMERS: [
        {"customer_id": -3, "customer_name": "Roundup", "email": "a@example.com"},
        {"customer_id": -4, "customer_name": None, "address": "1 Lane"},
        {"customer_id": None, "customer_name": "n" * 255, "email": "b@example.com"},
    ],
    ORDER_ITEMS: [],
}


@pytest.mark.parametrize(
    "tables, log, live_and_dead, next_ids",
    [
        (
            EDGE_CASE_TABLES,
            [(4, 7), (7, 14), (8, 6), (2, 5), (2, 3), (2, 3), (5, 6)],
            {"orders": (3, 12), "customers": (3, 4)},
            [15, 0],
        ),
        (
            dict.fromkeys(EDGE_CASE_TABLES, ()),
            [(0, 0)] * 7,
            {"orders": (0, 0), "customers": (0, 0)},
            [1, 1],
        ),
    ],
    ids=["nulls and repeated keys", "empty"],
)
def test_counts_are_correct_for_edge_case_tables(
    spark, tmp_path, target, tables, log, live_and_dead, next_ids
):
    source = write_tables(tmp_path / "shop", tables)
    assert {
        row[0]: row[2:4] for row in tuples(table_churn(spark, source, target))
    } == live_and_dead
    assert [
        row[3:] for row in tuples(run_bulk_maintenance(spark, source, target))
    ] == log
    assert [
        Warehouse(spark, target).next_id(spec) for spec in (ORDERS, CUSTOMERS)
    ] == next_ids
