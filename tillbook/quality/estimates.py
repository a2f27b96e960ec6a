"""Approximate column statistics from sketches, for tables too large to profile exactly.

Each function scans each table once and shuffles only small sketches.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tillbook.operators.per_column import COLUMN_KEY, aggregate_per_column

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2_000
# The error in frequent-item counts is at most 3.5/4096 of the row count, under 0.1%.
TRACKED_VALUES = 4_096
# Each scan task sends a sketch to the final merge, so this bounds the merge for any table size.
MAX_SCAN_TASKS = 8_192


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact non-null ``value_count`` and its ``distinct_estimate``."""

    def distinct_count_agg(field: StructField) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch skips.
        hashed = when(isnotnull(field.name), xxhash64(field.name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_PRECISION))
        return struct(
            count(field.name).alias("value_count"),
            least(estimate, count(field.name)).alias("distinct_estimate"),
        )

    return _aggregate_sketches(tables, distinct_count_agg)


def estimate_histograms(
    tables: Mapping[str, DataFrame], buckets: int = 100
) -> DataFrame:
    """Estimate equi-depth histogram bounds for each numeric column. The min and max are exact."""
    quantiles = lit([i / buckets for i in range(1, buckets)])

    def histogram_agg(field: StructField) -> Column:
        inner_bounds = percentile_approx(field.name, quantiles, QUANTILE_ACCURACY)
        bounds = concat(
            array(F.min(field.name)), inner_bounds, array(F.max(field.name))
        )
        return struct(bounds.cast("array<decimal(20,2)>").alias("bounds"))

    exploded_bounds = posexplode("bounds").alias("bound_number", "bound_value")
    return _aggregate_sketches(tables, histogram_agg).select(
        *COLUMN_KEY, exploded_bounds
    )


def estimate_frequent_values(
    tables: Mapping[str, DataFrame], min_share: float = 0.0075
) -> DataFrame:
    """Return each column's non-null values estimated to occur in at least ``min_share`` of rows."""
    top_k_args = lit(int(2 / min_share)), lit(TRACKED_VALUES)

    def top_k_agg(field: StructField) -> Column:
        top_k = call_function("approx_top_k", field.name, *top_k_args)
        top_k_strings = top_k.cast(
            "array<struct<common_value: string, row_estimate: bigint>>"
        )
        return struct(count("*").alias("rows"), top_k_strings.alias("leaders"))

    return (
        _aggregate_sketches(tables, top_k_agg)
        .select(*COLUMN_KEY, "rows", inline("leaders"))
        .filter(
            isnotnull("common_value") & (col("row_estimate") >= min_share * col("rows"))
        )
        .drop("rows")
    )


def _aggregate_sketches(
    tables: Mapping[str, DataFrame], agg_fn: Callable[[StructField], Column]
) -> DataFrame:
    coalesced = {name: df.coalesce(MAX_SCAN_TASKS) for name, df in tables.items()}
    return aggregate_per_column(coalesced, agg_fn)
