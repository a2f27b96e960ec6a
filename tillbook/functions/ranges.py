"""Multi-range column filters that support predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, shiftright, unix_date

# Approximate limit on ranges per column. Ranges widen to fit, so matching rows are never dropped.
MAX_RANGES = 64


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def build_range_filter(df: DataFrame, *columns: str) -> Column:
    """Build a predicate covering the non-null values of the given integer or date columns in ``df``.

    Each column's values are covered by up to about ``MAX_RANGES`` ranges, kept as narrow as that
    limit allows. In files sorted by these columns, the scan can skip pages outside the ranges.
    """
    condition = lit(True)
    for column in columns:
        is_date = dict(df.dtypes)[column] == "date"
        numeric_value = (
            unix_date(column).cast("bigint") if is_date else col(column).cast("bigint")
        )
        bucket_exprs = [shiftright(numeric_value, shift) for shift in range(0, 64, 4)]
        bucket_counts = df.agg(
            *(approx_count_distinct(expr, 0.2) for expr in bucket_exprs)
        ).first()
        bucket_expr = next(
            expr
            for expr, count in zip(bucket_exprs, bucket_counts)
            if count <= MAX_RANGES
        )
        ranges_df = (
            df.dropna(subset=column)
            .groupBy(bucket_expr)
            .agg(F.min(column), F.max(column))
        )
        condition &= any_of(
            [col(column).between(*bounds) for _, *bounds in ranges_df.collect()]
        )
    return condition
