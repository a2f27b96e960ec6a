"""Utilities for inspecting a warehouse's tables and storage."""

from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import storage
from tillbook.sources.scratch import create_local_df
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.tables import KeyedTable


def stored_table(
    spark: SparkSession, target: str, name: str, *, version: int | None = None
) -> DataFrame:
    """Read any table written by a job or stream, at the latest version or as of ``version``."""
    warehouse = Warehouse(spark, target, version=version)
    keyed_table = KeyedTable.find(warehouse, name)
    return keyed_table.read() if keyed_table else warehouse.read(name)


def superseded_folders(
    spark: SparkSession, target: str, *, keep_versions: int = 10
) -> DataFrame:
    """List the data folders not referenced by the last ``keep_versions`` versions, with sizes.

    Nothing is deleted. Run this while no job is writing, as uncommitted folders are listed too.
    A downstream target that uses this warehouse as its source may still reference some of them.
    """
    warehouse = Warehouse(spark, target)
    snapshots = map(
        warehouse.at_version, range(warehouse.version, 0, -1)[: max(keep_versions, 1)]
    )
    referenced_paths = {
        path
        for snapshot in snapshots
        for name in snapshot.table_names()
        for path in snapshot.folders(name)
    }
    referenced_paths |= set(map(dirname, referenced_paths))
    unreferenced_paths = (
        set(storage.glob_paths(spark, f"{warehouse.path}/*/write=*")) - referenced_paths
    )
    folder_sizes = [
        (path, storage.size_bytes(spark, path)) for path in sorted(unreferenced_paths)
    ]
    return create_local_df(spark, folder_sizes, "folder string, size_bytes bigint")
