"""INSERT helpers: apply column defaults, assign surrogate keys and append to a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import timestamp_literal
from tillbook.operators.constraints import require_valid
from tillbook.operators.ordered import add_row_numbers
from tillbook.sources.schema import Default, Field, TableSpec
from tillbook.sources.warehouse import Warehouse


def default_value(field: Field, now: datetime) -> Column:
    """Return the value to store when an insert omits the column."""
    return (
        timestamp_literal(now)
        if field.default is Default.NOW
        else lit(field.default).cast(field.type)
    )


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Conform the DataFrame to the table's column order and types, keeping extra columns last.

    Defaults apply only to missing columns. Explicit nulls are preserved.
    """
    input_columns = df.columns
    schema_columns = [
        (col(field.name) if field.name in input_columns else default_value(field, now))
        .cast(field.type)
        .alias(field.name)
        for field in spec.fields
    ]
    return df.select(
        *schema_columns,
        *(column for column in input_columns if column not in spec.columns),
    )


def assign_ids(
    df: DataFrame, spec: TableSpec, order_by: Sequence[str], start: int
) -> DataFrame:
    """Assign consecutive surrogate keys from ``start``. ``order_by`` must not produce ties."""
    return add_row_numbers(df, spec.key, order_by=order_by, start=start)


def append_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    *,
    order_by: Sequence[str],
    now: datetime,
    screened: bool = False,
) -> DataFrame:
    """Insert rows with defaults and new IDs, and return them as stored.

    Must run inside a transaction. Set ``screened`` if the rows are already validated. Otherwise the
    existing and new rows are validated together before writing, and any violation rejects the
    whole batch.
    """
    start_id = warehouse.next_id(spec)
    row_count = df.count()
    numbered_df = add_row_numbers(
        df, spec.key, order_by=order_by, start=start_id, row_count=row_count
    )
    conformed_df = apply_defaults(numbered_df, spec, now).select(spec.columns)
    if not screened:
        require_valid(warehouse.read(spec).unionByName(conformed_df), spec)
    inserted_df = warehouse.append(spec, conformed_df)
    warehouse.keep_next_id(spec, start_id + row_count)
    return inserted_df
