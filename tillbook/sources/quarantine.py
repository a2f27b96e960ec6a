"""Quarantine tables that store rejected rows with a reason, so they can be fixed and replayed."""

from pyspark.sql import DataFrame

from tillbook.sources.warehouse import Table, Warehouse, name_of


def quarantine_table_name(source_table: Table) -> str:
    """Return the name of the quarantine table for a feed or table."""
    return f"{name_of(source_table)}_quarantine"


def quarantine_rows(
    warehouse: Warehouse, source_table: Table, df: DataFrame, key: str
) -> None:
    """Append rows to the quarantine table, skipping keys that are already quarantined.

    ``df`` must be unique on ``key``. Must be called inside a transaction.
    """
    name = quarantine_table_name(source_table)
    if warehouse.has(name):
        df = df.join(warehouse.read(name), key, "left_anti").select(df.columns)
    warehouse.append(name, df)
