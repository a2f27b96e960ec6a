"""Test the multi-step jobs: setup, publishing, report batches, health checks and refreshes."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_shop
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    expected,
    physical_plan,
    collect_records,
    stopping_at_commit,
    tuples,
    write_tables,
)
from tillbook.generation.tables import TableGenerator
from tillbook.ingest.order_changes import CHANGED_COLUMNS
from tillbook.maintenance.monthly_orders import ORDERS_BY_MONTH
from tillbook.plans.report_batch import CONTROL_COLUMNS
from tillbook.plans.summary_refresh import MONTHLY_METRICS, SALES_BY_MONTH
from tillbook.registry import JOBS
from tillbook.sources import catalog
from tillbook.sources.schema import (
    AUDIT_LOG,
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_CSV_LINES,
    ORDER_CHANGES,
    ORDER_INTAKE,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLES,
)
from tillbook.sources.warehouse import Warehouse

JUNE = datetime(2025, 6, 1)


def compute_control_totals(report_name: str, source: str, column: str | None) -> tuple:
    rows = collect_records(expected(report_name, source))
    values = [
        Decimal(row[column]) for row in rows if column and row[column] is not None
    ]
    return len(rows), sum(values) if values else None


def test_build_shop_drops_existing_tables_and_dependents(spark, awkward, target):
    JOBS["publish_reporting_layer"](spark, awkward, target, database="rebuilt")
    with pytest.raises(catalog.DependentObjectsError):
        catalog.drop_table(Warehouse(spark, target), ORDERS)

    sizes = {"customers": 50, "products": 10, "orders": 200, "order_items": 500}
    summary = {
        row[0]: row[1:] for row in tuples(JOBS["build_shop"](spark, target, **sizes))
    }
    amount = summary["orders"][3]
    assert summary == {
        "customers": (50, 50, 101, None),
        "products": (10, 10, 11, None),
        "orders": (200, 200, 401, amount),
        "order_items": (500, 500, 501, amount),
    }
    first_build = Warehouse(spark, target)
    assert (
        not first_build.has("sales_summary")
        and first_build.has(AUDIT_LOG)
        and first_build.has("column_stats")
    )
    assert not spark.catalog.tableExists("rebuilt.order_analysis")
    with catalog.using(spark, "rebuilt"):
        assert_same_rows(
            spark.sql("SELECT * FROM customer_report()"),
            JOBS["customer_report"](spark, target),
        )

    JOBS["build_shop"](spark, target, **sizes)
    for spec in SHOP_TABLES:
        assert_same_rows(Warehouse(spark, target).read(spec), first_build.read(spec))


def test_init_shop_database_derives_table_sizes_from_source(spark, awkward):
    next_ids_df = JOBS["init_shop_database"](spark, awkward).select(
        "table_name", "next_id"
    )
    expected_next_ids = {
        "customers": 121,
        "products": 26,
        "orders": 801,
        "order_items": 1201,
    }
    assert dict(tuples(next_ids_df)) == expected_next_ids


def test_load_fails_on_duplicate_primary_key(spark, tmp_path, target):
    tables = awkward_shop.tables()
    source = write_tables(
        tmp_path / "source", tables | {ORDERS: tables[ORDERS] + tables[ORDERS][:1]}
    )
    with pytest.raises(ValueError, match=r"primary_key on order_id \(1\)"):
        JOBS["load_shop_database"](spark, source, target)
    assert Warehouse(spark, target).table_names() == []


def test_table_churn_matches_snapshot_diffs(spark, awkward, target):
    churn_by_table = {
        row["tablename"]: row
        for row in collect_records(JOBS["table_churn"](spark, awkward, target))
    }
    warehouse = Warehouse(spark, target)
    for spec in (ORDERS, CUSTOMERS):
        snapshots = map(warehouse.at_version, range(warehouse.version + 1))
        versions = [Counter(tuples(snapshot.read(spec))) for snapshot in snapshots]
        files = (Path(target) / spec.name).glob("*/*.parquet")
        assert churn_by_table[spec.name]["dead_tuples"] == sum(
            (before - after).total() for before, after in pairwise(versions)
        )
        assert churn_by_table[spec.name]["live_tuples"] == versions[-1].total()
        assert churn_by_table[spec.name]["size_bytes"] == sum(
            file.stat().st_size for file in files
        )


def test_resumed_batch_runs_only_missing_reports(spark, awkward, target):
    with stopping_at_commit(4):
        JOBS["run_report_batch"](spark, awkward, target)
    expected_rows = [
        (name, *compute_control_totals(name, awkward, column))
        for name, column in CONTROL_COLUMNS.items()
    ]
    assert_same_rows(JOBS["run_report_batch"](spark, awkward, target), expected_rows)
    assert Warehouse(spark, target).version == 6

    JOBS["delete_marked_orders"](spark, awkward, target)
    JOBS["run_report_batch"](spark, awkward, target)
    assert_same_rows(
        Warehouse(spark, target).read("table_counts"),
        JOBS["table_counts"](spark, target),
    )


def test_health_check_preserves_row_order_of_each_report(spark, tmp_path, target):
    tables = awkward_shop.tables()
    objects_spec = next(spec for spec in tables if spec.name == "stored_objects")
    indexes = [row for row in tables[objects_spec] if row["object_kind"] == "index"]
    source = write_tables(tmp_path / "all", tables)
    indexes_source = write_tables(
        tmp_path / "indexes", tables | {objects_spec: indexes}
    )
    sections = {
        "storage": [(None, *row) for row in tuples(expected("storage_size", source))],
        "tables": [
            (f"{r[0]}.{r[1]}", r[6], r[3])
            for r in tuples(expected("table_bloat", source))
        ],
        "statements": [
            (r[0], r[2], None) for r in tuples(expected("slowest_statements", source))
        ],
        "indexes": [
            (f"{r[1]}.{r[3]}", *r[4:])
            for r in tuples(expected("least_used_objects", indexes_source))
        ],
    }
    expected_rows = [
        (section, row_number, subject, Decimal(metric), size)
        for section, rows in sections.items()
        for row_number, (subject, metric, size) in enumerate(rows, start=1)
    ]
    JOBS["run_health_check"](spark, indexes_source, target)
    assert_same_rows(JOBS["run_health_check"](spark, source, target), expected_rows)


def test_refresh_rewrites_only_changed_month_partitions(spark, small_shop, target):
    changed_months = collect_records(
        JOBS["refresh_changed_months"](spark, small_shop, target)
    )
    warehouse = Warehouse(spark, target)
    new_folders = set(warehouse.folders(SALES_BY_MONTH)) - set(
        warehouse.at_version(1).folders(SALES_BY_MONTH)
    )
    assert (
        0
        < len(new_folders)
        == sum(month["action"] != "removed" for month in changed_months)
    )
    recomputed_df = JOBS["sales_summary"](spark, target).select(
        "month", *MONTHLY_METRICS
    )
    assert_same_rows(
        warehouse.read(SALES_BY_MONTH).select(recomputed_df.columns), recomputed_df
    )


def test_refresh_includes_changes_from_other_jobs(spark, awkward, target):
    for name in (
        "refresh_changed_months",
        "delete_marked_orders",
        "refresh_changed_months",
    ):
        JOBS[name](spark, awkward, target)
    recomputed_df = JOBS["sales_summary"](spark, target).select(
        "month", *MONTHLY_METRICS
    )
    assert_same_rows(
        Warehouse(spark, target).read(SALES_BY_MONTH).select(recomputed_df.columns),
        recomputed_df,
    )


def test_orders_by_month_preserves_rows_and_enables_partition_pruning(
    spark, awkward, target
):
    JOBS["write_orders_by_month"](spark, awkward, target)
    JOBS["write_orders_by_month"](spark, awkward, target, month=date(2025, 3, 9))
    warehouse = Warehouse(spark, target)
    previous_folders = warehouse.at_version(1).folders(ORDERS_BY_MONTH)
    assert len(set(warehouse.folders(ORDERS_BY_MONTH)) - set(previous_folders)) == 1
    assert_same_rows(
        warehouse.read(ORDERS_BY_MONTH).drop("order_month"), warehouse.read(ORDERS)
    )

    for name in ("recent_monthly_revenue", "customer_report", "top_products"):
        report_df = JOBS[name](spark, target)
        assert "PartitionFilters: [isnotnull(order_month" in physical_plan(report_df)
        assert_same_rows(report_df, expected(name, awkward))

    JOBS["delete_marked_orders"](spark, awkward, target)
    assert "order_month" not in physical_plan(JOBS["customer_report"](spark, target))


def test_merge_audits_exactly_the_changed_rows(spark, awkward, target):
    def index_by_order_id(orders: list[dict]) -> dict:
        return {
            row["order_id"]: [row[column] for column in CHANGED_COLUMNS]
            for row in orders
        }

    def parse_total_amount(payload: str | None):
        return payload and json.loads(payload, parse_float=Decimal)["total_amount"]

    before = index_by_order_id(awkward_shop.tables()[ORDERS])
    after = index_by_order_id(collect_records(expected("merge_order_changes", awkward)))
    changed_ids = sorted(
        key for key in before | after if before.get(key) != after.get(key)
    )
    entries = sorted(tuples(JOBS["audit_order_merge"](spark, awkward, target)))
    assert [entry[:2] for entry in entries] == [
        (key, 2**33 + 10 + n) for n, key in enumerate(changed_ids)
    ]
    for key, _, operation, columns, old_data, new_data in entries:
        old, new = before.get(key), after.get(key)
        assert operation == ("UPDATE" if old and new else "DELETE" if old else "INSERT")
        assert columns == (
            old
            and new
            and ",".join(c for c, a, b in zip(CHANGED_COLUMNS, old, new) if a != b)
        )
        assert (parse_total_amount(old_data), parse_total_amount(new_data)) == (
            old and old[3],
            new and new[3],
        )
    assert Warehouse(spark, target).read(AUDIT_LOG).count() == 400 + len(changed_ids)


def test_detects_source_change_with_same_file_size(spark, tmp_path, target):
    tables = awkward_shop.tables()
    source = write_tables(tmp_path / "source", tables | {ORDERS: [], ORDER_CHANGES: []})
    orders_file = Path(source) / ORDERS.file_name / "part-0.parquet"
    file_sizes = set()
    order = {"order_id": 1, "customer_id": 5, "order_date": JUNE, "status": "completed"}
    for amount in (Decimal("10.00"), Decimal("99.00")):
        pq.write_table(
            create_arrow_table(ORDERS, [order | {"total_amount": amount}]), orders_file
        )
        if not file_sizes:
            JOBS["write_orders_by_month"](spark, source, target)
        file_sizes.add(orders_file.stat().st_size)
        control_totals = tuples(JOBS["run_report_batch"](spark, source, target))
        assert ("recent_monthly_revenue", 1, amount) in control_totals
        assert tuples(JOBS["recent_monthly_revenue"](spark, target)) == [
            (JUNE, 1, amount)
        ]
        JOBS["refresh_changed_months"](spark, source, target)
        assert (
            Warehouse(spark, target).read(SALES_BY_MONTH).first()["total_sales"]
            == amount
        )
    assert len(file_sizes) == 1


def test_objects_published_to_another_warehouse_track_source_changes(
    spark, awkward, tmp_path, target
):
    def count_rows(relation: str) -> int:
        with catalog.using(spark, "elsewhere"):
            return spark.sql(f"SELECT * FROM {relation}").count()

    shop_path = str(tmp_path / "shop")
    JOBS["append_customer_address"](spark, awkward, shop_path)
    JOBS["publish_reporting_layer"](spark, shop_path, target, database="elsewhere")
    JOBS["publish_shop_tables"](spark, shop_path, target)
    assert Warehouse(spark, shop_path).version == 1
    assert (
        count_rows("orders"),
        count_rows("products"),
        count_rows("customer_summary"),
    ) == (400, 25, 60)

    stale_rows = tuples(spark.table("elsewhere.sales_summary"))
    JOBS["clone_orders"](spark, shop_path, shop_path)
    assert count_rows("orders") == 800
    JOBS["delete_customers_like"](spark, shop_path, shop_path, pattern="%")
    JOBS["merge_order_changes"](spark, shop_path, shop_path)
    assert count_rows("customer_summary") == count_rows("customer_report()") == 0
    assert_same_rows(
        spark.table("elsewhere.order_analysis"),
        JOBS["order_analysis"](spark, shop_path),
    )

    assert_same_rows(spark.table("elsewhere.sales_summary"), stale_rows)
    JOBS["refresh_stored_summary"](spark, shop_path, target)
    assert_same_rows(
        spark.table("elsewhere.sales_summary"), JOBS["sales_summary"](spark, shop_path)
    )


def test_refresh_without_new_changes_does_not_rewrite_orders(spark, awkward, target):
    JOBS["refresh_changed_months"](spark, awkward, target)
    existing_paths = list((Path(target) / ORDERS.name).iterdir())
    assert JOBS["refresh_changed_months"](spark, awkward, target).isEmpty()
    assert list((Path(target) / ORDERS.name).iterdir()) == existing_paths


def test_weekly_load_chains_steps_and_resumes_after_interruptions(
    spark, tmp_path, target
):
    """All customers and messages in this test are synthetic."""
    order = {
        "customer_id": 1,
        "order_date": JUNE,
        "status": "completed",
        "total_amount": Decimal(7),
    }
    change = order | {"changed_at": JUNE, "operation": "UPDATE"}
    order_item = {
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": Decimal(3),
        "discount": 0,
    }
    tables = {
        CUSTOMERS: [
            {"customer_id": 1, "customer_name": "Ada", "email": "a@example.com"}
        ],
        ORDERS: [order | {"order_id": 1}, order | {"order_id": 2}],
        ORDER_ITEMS: [order_item | {"order_item_id": 5}],
        AUDIT_LOG: [{"audit_id": 40}],
        CUSTOMER_INTAKE: [
            {
                "intake_id": key,
                "batch_id": 1,
                "customer_name": "Bo",
                "email": f"{name}@example.com",
            }
            for key, name in [(1, "a"), (1, "a"), (2, "b")]
        ],
        ORDER_CHANGES: [
            change | {"change_id": 1, "order_id": 2, "operation": "DELETE"},
            change | {"change_id": 2, "order_id": 10, "total_amount": Decimal(20)},
            change | {"change_id": 3, "order_id": 99, "customer_id": None},
        ],
        ORDER_INTAKE: [
            {"message_id": 1, "payload": '{"customer_id": 2, "total_amount": 1}'},
            {"message_id": 2, "payload": "{"},
        ],
        ITEM_CSV_LINES: [
            {"line_id": key, "line_text": text}
            for key, text in enumerate(["1,1,2,4.00,50", "100,1,5,10.00", "no line"])
        ],
    }
    source = write_tables(tmp_path / "source", tables)
    for commit_number, committed in [(3, True), (6, True), (3, False)]:
        with stopping_at_commit(commit_number, committed):
            JOBS["load_weekly_feeds"](spark, source, target)
    expected_rows = [
        ("customers", 2, 2, 1, None),
        ("orders", 3, 100, 2, Decimal(7 + 20 + 50)),
        ("order_items", 3, 7, 1, Decimal(3 + 8 + 50)),
        ("audit_log", 3, 42, 0, None),
        ("sales_summary", 1, None, 0, Decimal(7 + 20)),
    ]
    assert_same_rows(JOBS["load_weekly_feeds"](spark, source, target), expected_rows)
    version = Warehouse(spark, target).version
    assert_same_rows(JOBS["load_weekly_feeds"](spark, source, target), expected_rows)
    assert Warehouse(spark, target).version == version


def test_load_quarantines_duplicate_email_with_higher_customer_id(
    spark, tmp_path, target
):
    customers = [
        {"customer_id": key, "customer_name": "Ada", "email": "a@example.com"}
        for key in (4, 2)
    ]
    source = write_tables(
        tmp_path / "source", dict.fromkeys(SHOP_TABLES, []) | {CUSTOMERS: customers}
    )
    assert ("customers", 2, 1, 0, 1, None) in tuples(
        JOBS["load_shop_database"](spark, source, target)
    )
    quarantine_df = Warehouse(spark, target).read("customers_quarantine")
    assert tuples(quarantine_df.select("customer_id", "outcome")) == [
        (4, "email_taken")
    ]


def test_build_shop_validates_constraints_before_writing(spark, target, monkeypatch):
    generate_customers = TableGenerator.customers
    monkeypatch.setattr(
        TableGenerator,
        "customers",
        lambda *args: generate_customers(*args).union(generate_customers(*args)),
    )
    with pytest.raises(ValueError, match="unique on email"):
        JOBS["build_shop"](spark, target, customers=5, orders=5, order_items=5)
    assert not list(Path(target).glob("*/write=*"))
