"""Tables held as lazy query plans, so that chained updates need only one final write."""

from pyspark.sql import DataFrame

from tillbook.sources.schema import TableSpec
from tillbook.sources.warehouse import Table, name_of


class DraftWarehouse:
    """A ``Warehouse`` substitute for bulk updates that keeps results as lazy DataFrames."""

    def __init__(self):
        self._tables: dict[str, DataFrame] = {}
        self._next_ids: dict[TableSpec, int] = {}

    def has(self, table: Table) -> bool:
        return name_of(table) in self._tables

    def read(self, table: Table) -> DataFrame:
        return self._tables[name_of(table)]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self._tables[name_of(table)] = df
        return df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        self.replace(table, self.read(table).unionByName(df) if self.has(table) else df)
        return df

    def next_id(self, spec: TableSpec) -> int:
        return self._next_ids[spec]

    def keep_next_id(self, spec: TableSpec, next_id: int | None = None) -> None:
        self._next_ids[spec] = self.next_id(spec) if next_id is None else next_id
