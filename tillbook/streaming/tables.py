"""Tables that a micro-batch can read and update without a full scan or rewrite.

Data is sorted by a few columns on write, so a batch can skip Parquet pages outside its key ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.ranges import build_range_filter
from tillbook.operators.joins import matching
from tillbook.operators.ordered import get_latest_per_key
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Table, Warehouse

# Compact once both the patch count and the patch-to-base size ratio reach these thresholds.
FOLD_AFTER_PATCHES = 8
COMPACTION_THRESHOLD_RATIO = 0.1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as ``<name>_base`` and ``<name>_patches``.

    ``sorted_by`` lists integer or date columns. Those that are also keys enable data skipping on lookups.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    sorted_by: Sequence[str] = ()

    @classmethod
    def find(cls, warehouse: Warehouse, name: str) -> "KeyedTable | None":
        """Return the keyed table with the given name, or None if it does not exist."""
        keys = warehouse.notes_on(f"{name}_base").get("keys")
        return cls(warehouse, name, keys) if keys else None

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _patches(self) -> str:
        return f"{self.name}_patches"

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist."""
        self.warehouse.notes_on(self._base)["keys"] = list(self.keys)
        if not self.warehouse.has(self._base):
            self.warehouse.replace(self._base, self._sorted(df))

    def start_empty(self, ddl: str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self.warehouse.notes_on(self._base)["keys"] = list(self.keys)
        self.warehouse.create(self._base, ddl)

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns."""
        base_df = self.warehouse.read(self._base).filter(key_filter)
        if not self.warehouse.has(self._patches):
            return base_df
        patches_df = self.warehouse.read(self._patches).filter(key_filter)
        if len(self.warehouse.folders(self._patches)) > 1:
            patches_df = get_latest_per_key(patches_df, self.keys, ["_version"])
        unchanged_df = base_df.join(patches_df, list(self.keys), "left_anti")
        return (
            patches_df.filter("NOT _deleted")
            .select(base_df.columns)
            .unionByName(unchanged_df)
        )

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match a row of ``df`` on the given key columns (semi join)."""
        if not self.warehouse.folders(self._base):
            return self.read()
        return matching(
            self.read(build_range_filter(df, *(k for k in self.sorted_by if k in on))),
            df,
            on,
        )

    def upsert(self, df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert rows by key, deleting those where ``deleted`` is true. Call at most once per commit."""
        metadata_columns = {
            "_deleted": lit(False) if deleted is None else deleted,
            "_version": lit(self.warehouse.version + 1).cast("bigint"),
        }
        base_dtypes = self.warehouse.read(self._base).dtypes
        patch_df = df.withColumns(metadata_columns).select(
            *(col(name).cast(dtype) for name, dtype in base_dtypes), *metadata_columns
        )
        patch_df = self._sorted(patch_df)
        if not self.warehouse.folders(self._base):
            self.warehouse.replace(
                self._base, patch_df.filter("NOT _deleted").drop(*metadata_columns)
            )
            return
        self.warehouse.append(self._patches, patch_df)
        if len(self.warehouse.folders(self._patches)) >= FOLD_AFTER_PATCHES:
            patch_bytes, base_bytes = map(
                self.warehouse.size_bytes, (self._patches, self._base)
            )
            if patch_bytes >= COMPACTION_THRESHOLD_RATIO * base_bytes:
                self.fold()

    def accumulate(
        self, df: DataFrame, aggregations: Mapping[str, Callable[[str], Column]]
    ) -> None:
        """Merge one new row per key into the stored row using per-column aggregates such as ``F.sum``."""
        df = stage(df)
        grouped = self.matching(df, self.keys).unionByName(df).groupBy(*self.keys)
        self.upsert(
            grouped.agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
        )

    def fold(self) -> None:
        """Compact the table by merging its patches into the base."""
        self.warehouse.replace(self._base, self._sorted(self.read()))
        self.warehouse.drop(self._patches)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.sorted_by) if self.sorted_by else df


def read_key_range(
    warehouse: Warehouse, table: Table, keys_df: DataFrame, *columns: str
) -> DataFrame:
    """Read a table sorted by ``columns``, pruned to the ranges that cover the values in ``keys_df``."""
    table_df = warehouse.read(table)
    return (
        table_df.filter(build_range_filter(keys_df, *columns))
        if warehouse.folders(table)
        else table_df
    )
