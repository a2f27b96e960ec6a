"""Exact column statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.types import StructField, TimestampNTZType

from tillbook.functions.dates import format_timestamp
from tillbook.functions.money import coalesce_zero
from tillbook.operators.per_column import (
    COLUMN_KEY,
    count_distinct,
    aggregate_per_column,
)


def column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, min and max for each column of the given tables.

    Min and max are computed in the column's native type before being converted to strings.
    """

    def build_stats(field: StructField) -> Column:
        def to_string(value: Column) -> Column:
            is_timestamp = isinstance(field.dataType, TimestampNTZType)
            return format_timestamp(value) if is_timestamp else value.cast("string")

        return struct(
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            to_string(F.min(field.name)).alias("min_value"),
            to_string(F.max(field.name)).alias("max_value"),
        )

    profile = aggregate_per_column(tables, build_stats).join(
        count_distinct(tables), COLUMN_KEY, "left"
    )
    distinct_count = coalesce_zero("distinct_count").alias("distinct_count")
    return profile.select(
        *COLUMN_KEY, "row_count", "null_count", distinct_count, "min_value", "max_value"
    )
