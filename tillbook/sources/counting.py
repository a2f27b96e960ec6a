"""Row counts and maximum keys, collected during writes to avoid rescanning the table."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from tillbook.sources.schema import TableSpec
from tillbook.sources.warehouse import Table, Warehouse


class _TableStats(NamedTuple):
    rows: int
    last_id: int | None


_EMPTY_STATS = _TableStats(0, None)


class CountingWarehouse(Warehouse):
    """A drop-in replacement for a ``Warehouse`` that collects stats on writes to declared tables.

    A table with no cached stats, such as after a restart, is scanned once on demand.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark, warehouse.path, warehouse._source_path, warehouse.version
        )
        # Keyed by the table's directories, so cached stats are never used for the wrong version.
        self._extents: dict[tuple[str, ...], _TableStats] = {}

    def row_count(self, spec: TableSpec) -> int:
        return self._extent(spec).rows

    def next_id(self, spec: TableSpec) -> int:
        if "next_id" in self._entry(spec):
            return super().next_id(spec)
        return (self._extent(spec).last_id or 0) + 1

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        if isinstance(table, str):
            return super().replace(table, df)
        with self.counting(table, df) as observed_df:
            return super().replace(table, observed_df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        if isinstance(table, str) or not self._find(table):
            return super().append(table, df)
        with self.counting(table, df, self._extent(table)) as observed_df:
            return super().append(table, observed_df)

    @contextmanager
    def counting(
        self, spec: TableSpec, df: DataFrame, prior_stats: _TableStats = _EMPTY_STATS
    ) -> Iterator[DataFrame]:
        """Yield ``df`` with an observation attached, then cache the resulting table stats.

        After the block, the table must contain exactly ``df`` plus the rows in ``prior_stats``.
        The block must write the yielded DataFrame exactly once, with no shuffle in between: Spark
        avoids double-counting retried tasks only in a job's final stage.
        """
        observation = Observation()
        yield df.observe(observation, *_build_stats_aggregates(spec, prior_stats))
        self._extents[tuple(self.folders(spec))] = _TableStats(**observation.get)

    def _extent(self, spec: TableSpec) -> _TableStats:
        folders = tuple(self.folders(spec))
        if folders not in self._extents:
            self._extents[folders] = _TableStats(
                *self.read(spec)
                .agg(*_build_stats_aggregates(spec, _EMPTY_STATS))
                .first()
            )
        return self._extents[folders]


def _build_stats_aggregates(spec: TableSpec, prior_stats: _TableStats) -> list[Column]:
    return [
        (count("*") + prior_stats.rows).alias("rows"),
        greatest(F.max(spec.key), lit(prior_stats.last_id)).alias("last_id"),
    ]
