"""Versioned tables on plain Parquet.

Parquet files are immutable, and overwriting a table loses data if the job fails midway. Each write
therefore goes to a new directory, and a small JSON manifest lists the directories that make up
each table::

    <target>/orders/write=<uuid>/part-....parquet
    <target>/_versions/0000000007.json

A write is invisible until its manifest is committed, which makes a job step atomic across tables.
Nothing is overwritten or deleted. A target supports one writer at a time and any number of readers.
"""

import copy
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import cached_property
from posixpath import basename
from typing import NotRequired, TypedDict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillbook.sources import scratch, storage, views
from tillbook.sources.schema import PUBLISHABLE_TABLES, TableSpec

Table = TableSpec | str

# When an append takes a table above this many directories, the smaller half are compacted into one.
MAX_APPENDED_FOLDERS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANAGED_FOLDER_PATTERN = re.compile(r"/write=[0-9a-f-]{36}(/|$)")


class _TableEntry(TypedDict):
    """A table's entry in a version manifest. Only partitioned tables have a ``base`` path."""

    schema: str
    folders: list[str]
    base: NotRequired[str]
    next_id: NotRequired[int]


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same target first, so this transaction was not applied."""


def name_of(table: Table) -> str:
    return table if isinstance(table, str) else table.name


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


class Warehouse:
    """A snapshot of the tables in a directory, at the latest version by default.

    Reads of a declared table that was never written here fall back to ``source`` (another
    warehouse or a directory of ``<table>.parquet`` files), then to the source of the first commit.
    ``notes`` holds job metadata, such as completed steps, and is committed atomically with the
    tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        version = self._latest_version() if version is None else version
        manifest = (
            json.loads(storage.read_text(spark, self._record_path(version)))
            if version
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, _TableEntry | None] = manifest.get("tables", {})

        source_path = storage.qualify_path(spark, source) if source else self.path
        self._source_path = (
            manifest.get("source") if source_path == self.path else source_path
        )
        self._first_source = manifest.get("source") or self._source_path
        # Tables modified by the active transaction; None when no transaction is active.
        self._touched: set[str] | None = None

    def at_version(self, version: int) -> "Warehouse":
        """Return the snapshot at an earlier version. Version 0 precedes the first commit."""
        return Warehouse(self.spark, self.path, self._source_path, version)

    def table_names(self) -> list[str]:
        """Return the names of the tables stored in this warehouse, excluding its sources."""
        return sorted(name for name, entry in self._tables.items() if entry)

    def has(self, table: Table) -> bool:
        """Return whether the table is stored in this warehouse, ignoring its sources."""
        return self._tables.get(name_of(table)) is not None

    def folders(self, table: Table) -> list[str]:
        """Return the Parquet directories that make up a table."""
        return list(self._entry(table)["folders"])

    def size_bytes(self, table: Table) -> int:
        return sum(
            storage.size_bytes(self.spark, folder) for folder in self.folders(table)
        )

    def stamp(self, table: Table) -> str:
        """Return a fingerprint that changes with the table, so jobs can detect stale results.

        Directories written by a warehouse are immutable, so hashing their paths is enough. External
        files can be overwritten in place, so their sizes and modification times are included.
        """
        folders = self.folders(table)
        external_paths = [
            folder for folder in folders if not _MANAGED_FOLDER_PATTERN.search(folder)
        ]
        state = [
            folders,
            external_paths and storage.hash_file_listing(self.spark, external_paths),
        ]
        return hashlib.sha256(json.dumps(state).encode()).hexdigest()

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema or the schema it was written with."""
        return self._scan(self._entry(table))

    def next_id(self, spec: TableSpec) -> int:
        """Return the ID to assign to the next inserted row."""
        stored_next_id = self._entry(spec).get("next_id")
        if stored_next_id is not None:
            return stored_next_id
        return (self.read(spec).agg(F.max(spec.key)).first()[0] or 0) + 1

    def notes_on(self, table: Table) -> dict:
        """Return a table's processing metadata, which is removed when the table is dropped."""
        return self.notes.setdefault(f"on {name_of(table)}", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block as one new version, or roll back if the block fails.

        After the commit, catalog views over the modified tables are updated to the new version.
        """
        if self._touched is not None:
            raise RuntimeError("Transactions cannot be nested.")
        original_tables, original_notes = copy.deepcopy((self._tables, self.notes))
        modified_tables = self._touched = set()
        try:
            yield
            if (original_tables, original_notes) != (self._tables, self.notes):
                self._commit()
        except BaseException:
            self._tables, self.notes = original_tables, original_notes
            raise
        finally:
            self._touched = None
        if modified_tables:
            self._update_views(modified_tables)

    def create(self, table: Table, ddl: str | None = None) -> None:
        """Create an empty table if not in this warehouse. Undeclared tables require ``ddl``."""
        if not self.has(table):
            self._put(table, {"schema": ddl or table.ddl, "folders": []})

    def drop(self, table: Table) -> None:
        """Drop a table from subsequent versions. Its files are retained for earlier versions."""
        self._put(table, None)
        self.notes.pop(f"on {name_of(table)}", None)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        new_entry = self._write(table, df)
        self._update(table, **new_entry)
        return self._scan(new_entry)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """``replace`` in a transaction of its own."""
        with self.transaction():
            return self.replace(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` without a full table rewrite and return the newly written rows."""
        new_entry = self._write(table, df)
        folders = (self._find(table) or {}).get("folders", []) + new_entry["folders"]
        if len(folders) > MAX_APPENDED_FOLDERS:
            folders.sort(key=lambda folder: storage.size_bytes(self.spark, folder))
            half = len(folders) // 2
            compacted = self._write(
                table, self._scan({**new_entry, "folders": folders[:half]})
            )
            folders = folders[half:] + compacted["folders"]
        self._update(table, schema=new_entry["schema"], folders=folders)
        return self._scan(new_entry)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        cleared: Iterable[date | None] | None = None,
    ) -> None:
        """Overwrite partitions of a table that is partitioned by a date column.

        Partitions present in ``df`` are replaced, and those listed in ``cleared`` but absent from
        ``df`` are dropped. All others are unchanged. If ``cleared`` is None, the whole table is
        replaced.
        """
        new_entry = self._write(name, df, partition_col)
        folders = storage.glob_paths(
            self.spark, f"{new_entry['folders'][0]}/{partition_col}=*"
        )
        if cleared is not None and self.has(name):
            stale_partitions = {
                f"{partition_col}={value or _NULL_PARTITION}" for value in cleared
            }
            stale_partitions |= set(map(basename, folders))
            folders += [
                folder
                for folder in self.folders(name)
                if basename(folder) not in stale_partitions
            ]
        self._update(
            name,
            schema=new_entry["schema"],
            folders=folders,
            base=f"{self.path}/{name}",
        )

    def keep_next_id(self, spec: TableSpec, next_id: int | None = None) -> None:
        """Persist the next ID, by default its current value, so that deleted IDs are not reused."""
        self._update(spec, next_id=self.next_id(spec) if next_id is None else next_id)

    def reserve_ids(self, spec: TableSpec, df: DataFrame) -> None:
        """Advance the ID sequence past the explicitly assigned keys in ``df``."""
        next_id_expr = greatest(F.max(spec.key) + 1, lit(self.next_id(spec)))
        self.keep_next_id(spec, df.agg(next_id_expr).first()[0])

    def show_in(self, database: str, tables: Iterable[Table]) -> None:
        """Publish tables as catalog views that track commits to this warehouse and its sources."""
        entries = {name_of(table): self._entry(table) for table in tables}
        for name, entry in entries.items():
            views.point(
                self.spark, f"{database}.{name}", entry["schema"], entry["folders"]
            )
        names = set(entries)
        existing = views.get_publications(self.spark).get(database)
        if existing and existing.target == self.path:
            names.update(existing.tables)
        publication = views.Publication(
            self.path, self._source_path, self._lineage(), sorted(names)
        )
        views.record(self.spark, database, publication)

    @cached_property
    def _sources(self) -> list["Warehouse"]:
        paths = dict.fromkeys([self._source_path, self._first_source])
        return [Warehouse(self.spark, path) for path in paths if path]

    def _lineage(self) -> list[str]:
        return [
            self.path,
            *(path for source in self._sources for path in source._lineage()),
        ]

    def _update_views(self, modified_tables: set[str]) -> None:
        for database, publication in views.get_publications(self.spark).items():
            if self.path not in publication.follows:
                continue
            publisher = Warehouse(self.spark, publication.target, publication.source)
            for name in modified_tables.intersection(publication.tables):
                view = f"{database}.{name}"
                entry = publisher._find(PUBLISHABLE_TABLES.get(name, name))
                if entry is None:
                    self.spark.sql(f"DROP VIEW IF EXISTS {view}")
                elif self.spark.catalog.tableExists(view):
                    views.point(self.spark, view, entry["schema"], entry["folders"])

    def _find(self, table: Table) -> _TableEntry | None:
        if isinstance(table, str) or table.name in self._tables:
            return self._tables.get(name_of(table))
        if external_paths := storage.glob_paths(
            self.spark, f"{self.path}/{table.file_name}"
        ):
            return {"schema": table.ddl, "folders": external_paths}
        return next(
            filter(None, (source._find(table) for source in self._sources)), None
        )

    def _entry(self, table: Table) -> _TableEntry:
        entry = self._find(table)
        if entry is None:
            searched_paths = " or ".join(filter(None, [self.path, self._source_path]))
            raise LookupError(
                f"There is no table {name_of(table)} in {searched_paths}."
            )
        return entry

    def _update(self, table: Table, **changes) -> None:
        self._put(table, (self._find(table) or {}) | changes)

    def _put(self, table: Table, entry: _TableEntry | None) -> None:
        if self._touched is None:
            raise RuntimeError(
                f"Table {name_of(table)} can only be changed in a transaction."
            )
        self._tables[name_of(table)] = entry
        self._touched.add(name_of(table))

    def _scan(self, entry: _TableEntry) -> DataFrame:
        if not entry["folders"]:
            return scratch.create_local_df(self.spark, [], entry["schema"])
        reader = self.spark.read.schema(entry["schema"])
        if "base" in entry:
            return (
                reader.option("basePath", entry["base"])
                .parquet(*entry["folders"])
                .drop("write")
            )
        return reader.parquet(*entry["folders"])

    def _write(self, table: Table, df: DataFrame, *partition_by: str) -> _TableEntry:
        if isinstance(table, TableSpec):
            df = df.select(
                *(col(field.name).cast(field.type) for field in table.fields)
            )
        folder = f"{self.path}/{name_of(table)}/write={uuid4()}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return {"schema": get_schema_ddl(df), "folders": [folder]}

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version using exponential search.

        Versions are contiguous, so this takes few lookups even after many streaming commits.
        """

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _commit(self) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "source": self._first_source,
            "tables": self._tables,
            "notes": self.notes,
        }
        try:
            storage.write_text_atomic(
                self.spark, self._record_path(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has a version {version} already."
            ) from error
        self.version = version


def open_target(
    spark: SparkSession, source: str | None, target: str | None
) -> Warehouse:
    """Open a job's output warehouse. Without a target, use a scratch directory as a dry run."""
    return Warehouse(spark, target or scratch.new_scratch_path(spark), source)


def read_tables(spark: SparkSession, source: str, *specs: TableSpec) -> list[DataFrame]:
    """Read several tables from the same snapshot of a source directory or warehouse."""
    warehouse = Warehouse(spark, source)
    return [warehouse.read(spec) for spec in specs]


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read one table from a source directory or warehouse."""
    return Warehouse(spark, source).read(table)
