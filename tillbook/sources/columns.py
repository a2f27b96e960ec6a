"""Schema validation for external source files.

Spark silently reads a declared column that is missing from the files as all nulls, which could be
mistaken for real data.
"""

from tillbook.sources.schema import TableSpec
from tillbook.sources.warehouse import Warehouse

# Lossless (file type, declared type) conversions. Timestamps with a time zone are read as UTC.
SAFE_TYPE_WIDENINGS = {
    ("int", "bigint"),
    ("date", "timestamp_ntz"),
    ("timestamp", "timestamp_ntz"),
}


class SourceSchemaError(ValueError):
    """A source column is missing or has an incompatible type."""


def require_columns(warehouse: Warehouse, spec: TableSpec) -> None:
    """Validate a table's file schema, raising ``SourceSchemaError`` with every mismatch."""
    actual_types = dict(warehouse.spark.read.parquet(*warehouse.folders(spec)).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.type}"
        for field in spec.fields
        if (actual_types.get(field.name), field.type)
        not in {(field.type, field.type), *SAFE_TYPE_WIDENINGS}
    ]
    if mismatches:
        raise SourceSchemaError(f"In {spec.file_name}, {'; '.join(mismatches)}.")
