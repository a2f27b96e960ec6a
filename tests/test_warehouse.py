"""Tests for table versioning, transactions and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import SimulatedClusterFailure, assert_same_rows, tuples
from tillbook.ingest.jobs import load_external_orders
from tillbook.maintenance.housekeeping import superseded_folders
from tillbook.sources import scratch
from tillbook.sources import warehouse as warehouse_module
from tillbook.sources.columns import SourceSchemaError
from tillbook.sources.schema import CUSTOMERS, ORDERS
from tillbook.sources.warehouse import ConcurrentWriteError, Warehouse


def test_failed_transaction_rolls_back_all_changes(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.store("numbers", spark.range(3))
    with pytest.raises(SimulatedClusterFailure), warehouse.transaction():
        warehouse.replace("numbers", spark.range(5))
        warehouse.append("others", spark.range(1))
        warehouse.notes["done"] = True
        raise SimulatedClusterFailure
    for instance in (warehouse, Warehouse(spark, target)):
        assert (
            instance.table_names(),
            instance.read("numbers").count(),
            instance.notes,
        ) == (["numbers"], 3, {})


def test_snapshots_remain_readable_after_overwrite_and_drop(spark, target):
    warehouse = Warehouse(spark, target)
    snapshot_df = warehouse.store("numbers", spark.range(3))
    warehouse.store("numbers", snapshot_df.filter("id > 0"))
    with warehouse.transaction():
        warehouse.drop("numbers")
    assert (snapshot_df.count(), warehouse.at_version(2).read("numbers").count()) == (
        3,
        2,
    )
    with pytest.raises(LookupError):
        warehouse.read("numbers")


def test_write_outside_transaction_raises(spark, target):
    with pytest.raises(RuntimeError, match="in a transaction"):
        Warehouse(spark, target).create(ORDERS)


def test_concurrent_write_is_rejected(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.store("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.store("numbers", spark.range(2))
    assert Warehouse(spark, target).read("numbers").count() == 1


def test_unwritten_tables_fall_back_to_saved_source_path(spark, awkward, tmp_path):
    target = str(tmp_path / "with space and é")
    warehouse = Warehouse(spark, target, awkward)
    warehouse.store(ORDERS, warehouse.read(ORDERS).filter("order_id < 0"))
    reopened = Warehouse(spark, target)
    assert (reopened.read(ORDERS).count(), reopened.read(CUSTOMERS).count()) == (1, 60)


def test_appends_are_compacted_without_data_loss(spark, target, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDED_FOLDERS", 3)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction():
        for i in range(6):
            warehouse.append("numbers", spark.range(i, i + 1, numPartitions=1))
    assert len(warehouse.folders("numbers")) <= 3
    assert_same_rows(warehouse.read("numbers"), spark.range(6))


def test_replace_partitions_overwrites_or_clears_only_affected_partitions(
    spark, target
):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction():
        for rows, months_to_clear in [
            ([(1, january), (2, february), (3, None)], None),
            ([(4, None)], [february]),
        ]:
            batch_df = scratch.create_local_df(spark, rows, "value int, month date")
            warehouse.replace_partitions("months", batch_df, "month", months_to_clear)
    assert_same_rows(Warehouse(spark, target).read("months"), [(1, january), (4, None)])


def test_superseded_folders_lists_only_expired_versions(spark, target):
    warehouse = Warehouse(spark, target)
    for _ in range(3):
        warehouse.store("numbers", spark.range(1))
    superseded_df = superseded_folders(spark, target, keep_versions=2).select("folder")
    assert tuples(superseded_df) == [tuple(warehouse.at_version(1).folders("numbers"))]


def test_schema_error_reports_missing_and_mistyped_columns(spark, target):
    columns = "CAST(id AS INT) AS o_orderkey", "CAST(id AS STRING) AS o_custkey"
    spark.range(1).selectExpr(*columns).write.parquet(f"{target}/orders.parquet")
    with pytest.raises(
        SourceSchemaError, match=", o_custkey is string.*o_orderstatus is missing"
    ):
        load_external_orders(spark, target)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.stage(spark.range(1))
    with scratch.scratch_scope():
        inner_files = scratch.stage(spark.range(2)).inputFiles()
    assert scratch.shared_root(spark).removeprefix("file:") in inner_files[0]
    assert not any(Path(file.removeprefix("file://")).exists() for file in inner_files)
    assert tuples(outer_df) == [(0,)]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))
