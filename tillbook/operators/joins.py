"""Skew-resistant joins that use salting to distribute hot keys across tasks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.session import get_shuffle_partitions

# Hot keys are split into salt buckets sized so that SALTS_PER_PARTITION of them fill a partition,
# with a minimum of roughly ROWS_PER_SALT rows each. This keeps the replicated rows under 1% of the
# rows they join to, at any cluster size.
SALTS_PER_PARTITION = 4
ROWS_PER_SALT = 200
SAMPLE_FRACTION = 0.01


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per join key.

    Uses a plain join if either side is within the session's broadcast threshold. Otherwise hot
    keys are detected by sampling. Their fact rows are salted by a hash of ``spread_by``, which
    should distinguish rows that share a key, and only their dimension rows are replicated to each
    salt. Sampling affects partitioning only, never the join result.

    Pass ``keys_like`` to sample it instead of ``facts`` when those are expensive to recompute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied dimension rows.")
    keys = _to_column_list(on)
    if _is_broadcastable(dimension) or _is_broadcastable(facts):
        return facts.join(dimension, keys, how)
    hot_keys = _compute_hot_key_salts(facts if keys_like is None else keys_like, keys)
    return _salted_join(
        _JoinSide(facts, hot_keys, spread_by), _JoinSide(dimension), keys, how
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join like ``lookup_join``, but handle hot keys on either side.

    ``spread_by`` names the columns to salt by, as (left column, right column).
    """
    if _is_broadcastable(left) or _is_broadcastable(right):
        return left.join(right, on)
    hot_left = _compute_hot_key_salts(left, [on])
    hot_right = {
        key: n
        for key, n in _compute_hot_key_salts(right, [on]).items()
        if key not in hot_left
    }
    sides = _JoinSide(left, hot_left, spread_by[0]), _JoinSide(
        right, hot_right, spread_by[1]
    )
    return _salted_join(*sides, [on], "inner")


def matching(df: DataFrame, wanted: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi-join ``df``, which must be unique on ``on``, to the keys in ``wanted``.

    Pre-filtering a large table this way before an outer or anti join lets Spark broadcast a small
    set of keys instead of shuffling the whole table.
    """
    keys = _to_column_list(on)
    return df.join(wanted.select(keys).distinct(), keys, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


class _JoinSide(NamedTuple):
    rows: DataFrame
    hot: Mapping[int, int] = {}
    spread_by: str | Sequence[str] = ()


def _salted_join(
    left: _JoinSide, right: _JoinSide, keys: list[str], how: str
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the other side's rows per salt."""
    if not (left.hot or right.hot):
        return left.rows.join(right.rows, keys, how)
    if left.rows.select(keys).dtypes != right.rows.select(keys).dtypes:
        raise TypeError(f"The join keys {keys} must have the same types on both sides.")
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"

    def get_salt_count(hot_keys: Mapping[int, int]) -> Column:
        salt_count = lit(1)
        for num_salts in set(hot_keys.values()):
            # A SQL string passes tens of thousands of literals to the JVM in a single call.
            hash_literals = ", ".join(
                f"{key}L" for key in hot_keys if hot_keys[key] == num_salts
            )
            salt_count = when(
                expr(f"{key_hash} IN ({hash_literals})"), num_salts
            ).otherwise(salt_count)
        return salt_count.cast("bigint")

    def add_salt(side: _JoinSide, other: _JoinSide) -> DataFrame:
        salt = pmod(
            xxhash64(lit(0), *_to_column_list(side.spread_by)), get_salt_count(side.hot)
        )
        exploded_salts = explode(sequence(salt, salt + get_salt_count(other.hot) - 1))
        return side.rows.withColumn("_salt", exploded_salts if other.hot else salt)

    return (
        add_salt(left, right)
        .join(add_salt(right, left), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return _is_within(df, "spark.sql.autoBroadcastJoinThreshold")


def _is_within(df: DataFrame, config_key: str) -> bool:
    spark = df.sparkSession
    limit = spark.conf.get(config_key)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return not limit.startswith("-") and estimated_bytes <= parse_bytes(limit)


def _compute_hot_key_salts(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salts.

    A key is hot if it holds more than half an average partition's rows. There are therefore at most
    twice as many hot keys as partitions, and no other key can overload a partition. Returns an
    empty dict if the whole DataFrame fits in one partition.
    """
    if _is_within(df, "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        return {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(SAMPLE_FRACTION, seed=0).select(xxhash64(*keys).alias("hash"))
    counts = (
        sample_df.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    key_sizes = {key: count / SAMPLE_FRACTION for key, count in counts}
    bucket_size = max(
        ROWS_PER_SALT, key_sizes.pop(None, 0) / num_partitions / SALTS_PER_PARTITION
    )
    # Round up to powers of two to keep the CASE expression for the salt count short.
    return {
        key: 2 ** ceil(log2(size / bucket_size))
        for key, size in key_sizes.items()
        if size > 2 * bucket_size
    }
