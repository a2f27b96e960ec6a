"""Aggregations that return one row per column for a set of named tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    shiftright,
    stack,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField, TimestampNTZType

from tillbook.functions.dates import epoch_micros
from tillbook.operators.joins import union_all

COLUMN_KEY = ["table_name", "column_name"]


def aggregate_per_column(
    tables: Mapping[str, DataFrame], agg_fn: Callable[[StructField], Column]
) -> DataFrame:
    """Return one row per column, with the fields of the aggregate struct built by ``agg_fn``."""
    return union_all(
        unpivot(
            table_name,
            df.agg(*(agg_fn(field).alias(field.name) for field in df.schema)),
        )
        for table_name, df in tables.items()
    )


def unpivot(table_name: str, wide_df: DataFrame) -> DataFrame:
    """Unpivot same-typed struct columns into rows of table name, column name and struct fields."""
    long_df = wide_df.unpivot([], wide_df.columns, "column_name", "figures")
    return long_df.select(
        lit(table_name).alias("table_name"), "column_name", "figures.*"
    )


def count_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``distinct_count`` of each column with at least one non-null value.

    All columns share a single pre-aggregated shuffle of narrow rows. Numbers are packed into
    bitmaps of 64 consecutive values, which greatly reduces the shuffle size for keys and amounts,
    the highest-cardinality columns.
    """
    keys = [
        (table_name, name) for table_name, df in tables.items() for name in df.columns
    ]

    def stack_columns(table_name: str, df: DataFrame) -> DataFrame:
        exprs = []
        for field in df.schema:
            exprs += [
                lit(keys.index((table_name, field.name))),
                *_encode_as_number_or_text(field),
            ]
        return df.select(
            stack(lit(len(df.columns)), *exprs).alias("at", "number", "text")
        )

    bit_position = coalesce("number", lit(0)).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    key_columns = (
        get(lit(list(values)), "at").alias(name)
        for name, values in zip(COLUMN_KEY, zip(*keys))
    )
    return (
        union_all(stack_columns(table_name, df) for table_name, df in tables.items())
        .filter(isnotnull("number") | isnotnull("text"))
        .groupBy("at", shiftright("number", 6), "text")
        .agg(bit_or(bit_mask).alias("bits"))
        .groupBy("at")
        .agg(F.sum(bit_count("bits")).alias("distinct_count"))
        .select(*key_columns, "distinct_count")
    )


def _encode_as_number_or_text(field: StructField) -> tuple[Column, Column]:
    """Encode a column as ``(bigint, null)`` if that is lossless, else as ``(null, string)``."""
    data_type = field.dataType
    value = col(field.name)
    if isinstance(data_type, TimestampNTZType):
        value = epoch_micros(field.name)
    elif isinstance(data_type, DecimalType) and data_type.precision <= 18:
        value = value * 10**data_type.scale
    elif not isinstance(data_type, IntegralType):
        return lit(None).cast("bigint"), value.cast("string")
    return value.cast("bigint"), lit(None).cast("string")
