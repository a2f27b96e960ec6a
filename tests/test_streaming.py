"""Test that streams match batch results across arrival orders, micro-batch splits and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import (
    assert_same_rows,
    expected,
    tuples,
    write_tables,
)
from tillbook.registry import JOBS
from tillbook.sources import schema
from tillbook.sources.schema import ORDER_CHANGES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.scratch import create_local_df
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import tables
from tillbook.streaming.orders import PENDING_LINES_TABLE
from tillbook.streaming.runner import TriggerConfig

STREAMS = {
    "stream_order_upserts": [ORDER_CHANGES],
    "stream_sales_summary": [ORDER_CHANGES],
    "stream_lifetime_value": [ORDERS],
    "stream_product_sales": [ORDERS, ORDER_ITEMS],
    "stream_audit_ingest": [schema.AUDIT_LOG],
    "stream_statement_stats": [schema.STATEMENT_LOG],
    "stream_object_usage": [schema.OBJECT_SCANS],
}
MAY = datetime(2025, 5, 1)


def test_pending_order_item_joins_late_order_from_backdated_file(
    spark, tmp_path, target
):
    order_item = {"order_item_id": 1, "order_id": 8, "product_id": 3, "quantity": 2}
    products = [{"product_id": 3, "product_name": "Rope"}]
    source = write_tables(
        tmp_path / "source", {PRODUCTS: products, ORDERS: [], ORDER_ITEMS: [order_item]}
    )
    assert JOBS["stream_product_sales"](spark, source, target).isEmpty()
    assert JOBS["stored_table"](spark, target, PENDING_LINES_TABLE).count() == 1

    write_tables(
        source, {ORDERS: [{"order_id": 8, "customer_id": 1, "order_date": MAY}]}
    )
    os.utime(Path(source) / ORDERS.file_name / "part-1.parquet", (1e9, 1e9))
    assert tuples(JOBS["stream_product_sales"](spark, source, target)) == [
        (3, MAY, "Rope", 2, 1)
    ]
    assert JOBS["stored_table"](spark, target, PENDING_LINES_TABLE).isEmpty()


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, target):
    orders = awkward_shop.tables()[ORDERS]
    source = write_tables(tmp_path / "source", {ORDERS: orders[:200]})
    staging_dir = (
        Path(write_tables(tmp_path / "later", {ORDERS: orders[200:]}))
        / ORDERS.file_name
    )
    job = JOBS["stream_lifetime_value"]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, source, target, pace=TriggerConfig(poll_seconds=1)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (staging_dir / "part-0.parquet").rename(
                Path(source) / ORDERS.file_name / "part-1.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), expected("stream_lifetime_value", source))


def test_patches_are_compacted_into_base_table(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AFTER_PATCHES", 3)
    warehouse = Warehouse(spark, target)
    expected_state = {}
    table = tables.KeyedTable(warehouse, "stock", ["key"])
    for key, value in [(1, 1), (2, 2), (1, None), (2, 3), (1, 4)]:
        with warehouse.transaction():
            table.start_empty("key int, value int")
            update_df = create_local_df(spark, [(key, value)], "key int, value int")
            table.upsert(update_df, deleted=update_df["value"].isNull())
        expected_state[key] = value
        assert_same_rows(
            table.read(), [item for item in expected_state.items() if item[1]]
        )
    assert len(warehouse.folders("stock_patches")) == 1


def test_audit_entry_is_not_lost_when_id_conflicts_with_merge_entry(
    spark, tmp_path, target
):
    def make_entry(audit_id: int) -> dict:
        return {"audit_id": audit_id, "table_name": "customers", "operation": "SELECT"}

    change = {
        "change_id": 1,
        "changed_at": MAY,
        "operation": "INSERT",
        "order_id": 1,
        "customer_id": 1,
    }
    source_tables = {
        ORDERS: [],
        ORDER_CHANGES: [change],
        schema.AUDIT_LOG: [make_entry(1)],
    }
    source = write_tables(tmp_path / "source", source_tables)
    JOBS["stream_audit_ingest"](spark, source, target)
    JOBS["audit_order_merge"](spark, source, target)
    write_tables(
        source, {schema.AUDIT_LOG: [make_entry(1), make_entry(2), make_entry(3)]}
    )
    outcomes_df = JOBS["stream_audit_ingest"](spark, source, target).filter(
        "operation = 'SELECT'"
    )
    assert sorted(row[:2] for row in tuples(outcomes_df)) == [
        (1, "stored"),
        (2, "id_taken"),
        (3, "stored"),
    ]
    audit_log_df = (
        Warehouse(spark, target).read(schema.AUDIT_LOG).select("audit_id", "operation")
    )
    assert sorted(tuples(audit_log_df)) == [(1, "SELECT"), (2, "INSERT"), (3, "SELECT")]
