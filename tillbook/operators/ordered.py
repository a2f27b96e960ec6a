"""Row numbers, running aggregates and lead values over groups too large for a single task.

A window function processes each group in one task, and an unpartitioned window processes the whole
table in one. These operators range-partition large groups into slices at sampled quantiles. The
window runs per slice, and one summary row per slice propagates the aggregates across slice
boundaries. The rows are shuffled once.

The boundaries are literals in the query plan, so a retried task assigns the same slices, and the
result does not depend on where the boundaries fall. The input is scanned more than once, reading
only the required columns; stage it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillbook.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
# Caps the sample, the boundary list and the broadcast slice summaries regardless of table size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

_PRECISE_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
}


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding the current row; null if there are none."""

    kind: Literal["sum", "min", "max"]
    value: Column


def add_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    following: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, and lead values for ``following``.

    The sort order is ascending with nulls first and must have no ties within a group. Pass
    ``row_count``, if known, to avoid an extra count.
    """
    following = following or {}
    sliced_df = _assign_range_slices(df, group_by, order_by, row_count)
    window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    local_exprs = {
        name: _AGGREGATE_FUNCTIONS[kind](value).over(preceding_window)
        for name, (kind, value) in aggregates.items()
    }
    if not following:
        return _combine_slice_aggregates(
            sliced_df, local_exprs, aggregates, group_by
        ).select(*df.columns, *aggregates)

    lead_values = struct(*(value.alias(name) for name, value in following.items()))
    combined_df = _combine_slice_aggregates(
        sliced_df,
        {**local_exprs, "_next": lead(lead_values).over(window)},
        aggregates,
        group_by,
        lead_values,
    )
    next_row = coalesce("_next", "_next_slice")
    return combined_df.select(
        *df.columns, *aggregates, *(next_row[name].alias(name) for name in following)
    )


def add_strictly_preceding_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    position: Column,
    group_by: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Add aggregates over the rows in each group with a strictly lower integer ``position``.

    Tied rows exclude each other. Rows with a null position have no preceding rows and contribute to
    no aggregate. A heavily skewed position will be sampled as a boundary and so get its own slice.
    Its rows are independent of each other, so they are distributed across tasks by ``spread_by``.
    """
    sliced_df = _assign_range_slices(df, group_by, [position])
    masked_aggregates = {
        name: RunningAggregate(kind, when(position.isNotNull(), value))
        for name, (kind, value) in aggregates.items()
    }
    on_boundary = col("_slice").bitwiseAND(1) == 1
    preceding_window = (
        Window.partitionBy(*group_by, "_slice", when(on_boundary, col(spread_by)))
        .orderBy(position)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    local_exprs = {
        name: _AGGREGATE_FUNCTIONS[kind](value).over(preceding_window)
        for name, (kind, value) in masked_aggregates.items()
    }
    return _combine_slice_aggregates(
        sliced_df, local_exprs, masked_aggregates, group_by
    ).select(*df.columns, *aggregates)


def add_row_numbers(
    df: DataFrame,
    name: str,
    *,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add a column of consecutive 64-bit row numbers within each group, beginning at ``start``."""
    aggregates = {"_before": RunningAggregate("sum", lit(1))}
    counted_df = add_running_aggregates(
        df, aggregates, order_by=order_by, group_by=group_by, row_count=row_count
    )
    return counted_df.withColumn(name, coalesce("_before", lit(0)) + start).drop(
        "_before"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls first. Supports streaming input.

    Unlike a window function, this uses partial aggregation, so each task shuffles one row per key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def filter_newer_rows(
    df: DataFrame, previous_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the rows that sort after every ``previous_df`` row with the same key.

    ``df`` must be unique on ``key``.
    """
    sort_key = struct(*order_by)
    joined_df = df.join(
        previous_df.groupBy(key).agg(F.max(sort_key).alias("_reached")), key, "left"
    )
    return joined_df.filter(isnull("_reached") | (sort_key > col("_reached"))).drop(
        "_reached"
    )


def _assign_range_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    row_count: int | None = None,
) -> DataFrame:
    """Add each row's sort key as ``_place``, and its ``_slice`` number if its group is split.

    Slice 2n lies strictly between boundaries n - 1 and n; slice 2n + 1 holds the rows equal to
    boundary n.
    """
    sort_columns = [
        col(column) if isinstance(column, str) else column
        for column in (*group_by, *order_by)
    ]
    sort_key = struct(
        *(column.alias(f"p{index}") for index, column in enumerate(sort_columns))
    )
    group_hash = xxhash64(lit(0), *group_by)
    keyed_df = df.withColumn("_place", sort_key)
    boundaries, num_boundaries, large_groups = _sample_slice_boundaries(
        keyed_df, group_hash, row_count or df.count()
    )

    def advance_search(index: Column, step: Column) -> Column:
        is_past_boundary = get(boundaries, index + step - 1) < col("_place")
        return when(is_past_boundary, index + step).otherwise(index)

    def to_slice_number(index: Column) -> Column:
        return 2 * index + get(boundaries, index).eqNullSafe(col("_place")).cast("int")

    step_sizes = lit([1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)])
    binary_search = aggregate(step_sizes, lit(0), advance_search, to_slice_number)
    is_large_group = group_hash.isin(large_groups)
    return keyed_df.withColumns(
        {"_is_cut": is_large_group, "_slice": when(is_large_group, binary_search)}
    )


def _sample_slice_boundaries(
    keyed_df: DataFrame, group_hash: Column, row_count: int
) -> tuple[Column, int, list[int]]:
    """Return quantile boundaries as a sorted array literal, their count, and large group hashes.

    A group is large if it contains at least two boundaries. Other groups fit in a single task.
    """
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(keyed_df.sparkSession), MAX_SLICES
    )
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
    sample_point = struct("_place", group_hash.alias("group"))
    boundaries = F.filter(
        sort_array(collect_list(sample_point)),
        lambda _, index: index % SAMPLES_PER_SLICE == 0,
    )
    same_group_boundaries = F.filter(
        "cuts",
        lambda boundary, index: get("cuts", index + 1)["group"] == boundary["group"],
    )
    large_groups = array_distinct(same_group_boundaries["group"])
    boundaries_json, num_boundaries, group_hashes = (
        keyed_df.sample(fraction, seed=0)
        .agg(boundaries.alias("cuts"))
        .select(
            to_json("cuts._place", _PRECISE_TIMESTAMP_OPTIONS),
            size("cuts"),
            large_groups,
        )
        .first()
    )
    boundaries_schema = ArrayType(keyed_df.schema["_place"].dataType)
    return (
        sort_array(
            from_json(
                lit(boundaries_json), boundaries_schema, _PRECISE_TIMESTAMP_OPTIONS
            )
        ),
        num_boundaries,
        group_hashes,
    )


def _combine_slice_aggregates(
    sliced_df: DataFrame,
    local_exprs: Mapping[str, Column],
    aggregates: Mapping[str, RunningAggregate],
    group_by: Sequence[str],
    lead_values: Column | None = None,
) -> DataFrame:
    """Evaluate the per-slice windows in ``local_exprs`` and merge in values from other slices."""
    sliced_df = sliced_df.withColumn("_group", struct("_is_cut", *group_by))
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    summary_exprs, carry_exprs = [], []
    for name, (kind, value) in aggregates.items():
        summary_exprs.append(_AGGREGATE_FUNCTIONS[kind](value).alias(name))
        carry_exprs.append(
            _AGGREGATE_FUNCTIONS[kind](name)
            .over(preceding_window)
            .alias(f"_carried_{name}")
        )
    if lead_values is not None:
        summary_exprs.append(min_by(lead_values, "_place").alias("_first"))
        carry_exprs.append(lead("_first").over(window).alias("_next_slice"))

    # Each boundary adds at most three rows here, so MAX_SLICES caps this window and the broadcast.
    # Without group_by, Spark warns about a single-partition window; it covers only these rows.
    summary_df = (
        sliced_df.filter("_is_cut").groupBy("_group", "_slice").agg(*summary_exprs)
    )
    carry_df = broadcast(summary_df.select("_group", "_slice", *carry_exprs))
    joined_df = sliced_df.withColumns(dict(local_exprs)).join(
        carry_df, ["_group", "_slice"], "left"
    )
    return joined_df.withColumns(
        {
            name: _COMBINE_FUNCTIONS[kind](col(name), col(f"_carried_{name}"))
            for name, (kind, _) in aggregates.items()
        }
    )
