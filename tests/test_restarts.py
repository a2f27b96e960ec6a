"""Test that restarted jobs are idempotent and produce the same result as a single run."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests import awkward_shop
from tests.support import assert_same_rows, expected, tuples, write_tables
from tillbook.ingest.order_changes import CHANGED_COLUMNS
from tillbook.registry import JOBS
from tillbook.sources.schema import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_CSV_LINES,
    ORDER_CHANGES,
    ORDER_INTAKE,
    ORDER_ITEMS,
    ORDERS,
)
from tillbook.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    "name",
    [
        "recompute_order_totals",
        "delete_marked_orders",
        "remove_duplicate_orders",
        "merge_duplicate_customers",
        "upsert_customers_by_email",
        "merge_order_changes",
        "audit_order_merge",
        "refresh_changed_months",
    ],
)
def test_job_is_idempotent(spark, awkward, target, name):
    JOBS[name](spark, awkward, target)
    first_run = Warehouse(spark, target)
    JOBS[name](spark, awkward, target)
    second_run = Warehouse(spark, target)
    assert first_run.table_names() == second_run.table_names()
    for table in first_run.table_names():
        assert_same_rows(second_run.read(table), first_run.read(table))


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [
        ("import_customers", CUSTOMER_INTAKE, CUSTOMERS),
        ("import_orders_json", ORDER_INTAKE, ORDERS),
        ("import_order_items_csv", ITEM_CSV_LINES, ORDER_ITEMS),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_incremental_load_matches_full_load(
    spark, awkward, tmp_path, target, name, feed, table
):
    tables = awkward_shop.tables()
    initial_rows = [row for row in tables[feed] if row[feed.key] < 25]
    source = write_tables(
        tmp_path / "source", {table: tables[table], feed: initial_rows}
    )
    JOBS[name](spark, source, target)
    write_tables(
        source, {feed: [row for row in tables[feed] if row not in initial_rows]}
    )
    outcomes_df = JOBS[name](spark, source, target)
    assert_same_rows(outcomes_df, JOBS[name](spark, awkward))

    warehouse = Warehouse(spark, target)
    was_inserted = col("outcome") == "inserted"
    inserted_df = outcomes_df.filter(was_inserted).drop(feed.key, "outcome")
    original_df = Warehouse(spark, source).read(table).select(inserted_df.columns)
    assert_same_rows(
        warehouse.read(table).select(inserted_df.columns),
        original_df.union(inserted_df),
    )
    assert warehouse.next_id(table) == max(tuples(inserted_df.select(table.key)))[0] + 1
    quarantine_df = warehouse.read(f"{feed.name}_quarantine").select(
        feed.key, "outcome"
    )
    assert_same_rows(
        quarantine_df, outcomes_df.filter(~was_inserted).select(feed.key, "outcome")
    )


def test_out_of_order_changes_do_not_overwrite_newer_changes(
    spark, awkward, tmp_path, target
):
    tables = awkward_shop.tables()
    changes = tables[ORDER_CHANGES]
    first_source = write_tables(
        tmp_path / "monday", tables | {ORDER_CHANGES: changes[::2]}
    )
    second_source = write_tables(tmp_path / "tuesday", {ORDER_CHANGES: changes[1::2]})
    JOBS["merge_order_changes"](spark, first_source, target)
    JOBS["audit_order_merge"](spark, second_source, target)
    # Compare only the columns set by the change feed: an order deleted by one feed and
    # reinserted by the next permanently loses its other column values.
    compared_columns = ["order_id", *CHANGED_COLUMNS, "updated_at"]
    expected_rows = expected("merge_order_changes", awkward).select(compared_columns)
    assert_same_rows(
        Warehouse(spark, target).read(ORDERS).select(compared_columns), expected_rows
    )


def test_new_run_id_reapplies_update(spark, awkward, target):
    for run_id in ("monday", "monday", "tuesday"):
        customers_df = JOBS["append_customer_address"](
            spark, awkward, target, run_id=run_id, suffix="!"
        )
    assert ("2 Oak Lane!!",) in tuples(customers_df.select("address"))


def test_deleted_row_ids_are_not_reused(spark, awkward, target):
    first_df = JOBS["clone_orders"](spark, awkward, target, max_id=0)
    JOBS["delete_marked_orders"](spark, awkward, target)
    second_df = JOBS["clone_orders"](spark, awkward, target, run_id="again")
    new_ids = [
        sorted(tuples(df.filter(col("order_id") > 2**33 + 9).select("order_id")))
        for df in (first_df, second_df)
    ]
    assert new_ids[0] == [(2**33 + 10,), (2**33 + 11,)]
    assert new_ids[1][0] == (2**33 + 12,)


def test_full_reload_resets_job_state(spark, awkward, target):
    def load_and_update() -> Warehouse:
        for name in (
            "load_shop_database",
            "update_totals_after_import",
            "append_customer_address",
        ):
            JOBS[name](spark, awkward, target)
        return Warehouse(spark, target)

    first_run = load_and_update()
    second_run = load_and_update()
    for table in (CUSTOMERS, ORDERS, ORDER_ITEMS):
        assert_same_rows(second_run.read(table), first_run.read(table))


def test_late_row_of_rejected_batch_is_quarantined(spark, tmp_path, target):
    def make_intake_row(intake_id: int, batch_id: int, name: str | None) -> dict:
        email = f"made.up.{intake_id}@example.com"
        return {
            "intake_id": intake_id,
            "batch_id": batch_id,
            "customer_name": name,
            "email": email,
        }

    initial_rows = [make_intake_row(1, 7, None), make_intake_row(2, 8, "Bo")]
    source = write_tables(
        tmp_path / "source", {CUSTOMERS: [], CUSTOMER_INTAKE: initial_rows}
    )
    JOBS["append_customer_batches"](spark, source, target)
    write_tables(
        source,
        {CUSTOMER_INTAKE: [make_intake_row(3, 7, "Cy"), make_intake_row(4, 8, "Di")]},
    )
    batches_df = JOBS["append_customer_batches"](spark, source, target)
    assert sorted(tuples(batches_df)) == [
        (7, 2, 1, False, None, None),
        (8, 2, 0, True, 1, 2),
    ]
    quarantine_df = Warehouse(spark, target).read("customer_intake_quarantine")
    assert dict(tuples(quarantine_df.select("intake_id", "outcome"))) == {
        1: "null_value",
        3: "batch_refused",
    }


def test_upsert_is_idempotent_across_run_dates(spark, awkward, target):
    first_df = JOBS["upsert_customers_by_email"](spark, awkward, target)
    second_df = JOBS["upsert_customers_by_email"](
        spark, awkward, target, now=datetime(2030, 1, 1)
    )
    assert_same_rows(second_df, first_df.withColumn("action", lit("kept")))


def test_customer_deduplication_reassigns_orders_and_keeps_distinct_customers(
    spark, tmp_path, target
):
    """All names and contact details in this test are synthetic."""
    contacts_by_id = {
        1: ("Zoë Lind", "z@example.com", "555 010 0001"),
        2: (" ZOË LIND", "other@example.com", "555-010-0001"),
        3: ("Z. Lind", "dup_Other@example.com ", None),
        4: ("Al Lind", "al@example.com", "555 010 0001"),
        5: ("Guest", "g5@example.com", "+999 000 000 0100"),
        6: ("Guest", "g6@example.com", "+999 000 000 0100"),
        7: ("Al Lind", "AL@example.com", None),
    }
    customers = [
        dict(zip(CUSTOMERS.columns, (key, *row))) for key, row in contacts_by_id.items()
    ]
    orders = [{"order_id": key, "customer_id": key} for key in (2, 3, 6, 9)]
    source = write_tables(tmp_path / "source", {CUSTOMERS: customers, ORDERS: orders})
    merged_df = JOBS["merge_duplicate_customers"](spark, source, target)
    canonical_ids = dict(tuples(merged_df.select("customer_id", "kept_customer_id")))
    assert canonical_ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 4}
    warehouse = Warehouse(spark, target)
    customer_id_by_order = dict(
        tuples(warehouse.read(ORDERS).select("order_id", "customer_id"))
    )
    assert customer_id_by_order == {2: 1, 3: 1, 6: 6, 9: 9}
    assert (warehouse.read(CUSTOMERS).count(), warehouse.next_id(CUSTOMERS)) == (4, 8)
