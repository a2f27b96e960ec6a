"""Storage usage and table bloat metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    isnull,
    lit,
    shiftright,
    xxhash64,
)

from tillbook.functions.money import coalesce_zero
from tillbook.functions.sizes import dead_percentage, format_size
from tillbook.operators.joins import union_all

TABLE_KEY = ("schemaname", "tablename")


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List ``path`` and ``size_bytes`` of the data files under ``paths`` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.select("path", col("length").alias("size_bytes"))


def storage_size(inventory: DataFrame) -> DataFrame:
    """Return one row with an inventory's total ``size_bytes`` and a human-readable ``size``."""
    total = inventory.agg(coalesce_zero(F.sum("size_bytes")).alias("size_bytes"))
    return total.withColumn("size", format_size("size_bytes"))


def compute_table_sizes(objects: DataFrame) -> DataFrame:
    """Return each table's size and live and dead tuple counts, including partitions and indexes."""
    return (
        objects.filter(col("tablename").isNotNull())
        .groupBy(*TABLE_KEY)
        .agg(
            coalesce_zero(F.sum("size_bytes")).alias("size_bytes"),
            coalesce_zero(F.sum("live_rows")).alias("live_tuples"),
            coalesce_zero(F.sum("dead_rows")).alias("dead_tuples"),
        )
        .select(
            *TABLE_KEY,
            "size_bytes",
            format_size("size_bytes").alias("size"),
            "live_tuples",
            "dead_tuples",
            dead_percentage().alias("dead_percentage"),
        )
    )


def count_live_and_dead_tuples(versions: Sequence[DataFrame], key: str) -> DataFrame:
    """Return one row with the latest version's ``live_tuples`` and cumulative ``dead_tuples``.

    A row is dead if the next version deletes it or changes any column. Each row is reduced to its
    key and a 128-bit digest, and one aggregation builds a bitmask of the versions containing it,
    so all consecutive versions are compared in a single shuffle of compact rows.
    """
    if len(versions) > 63:
        raise ValueError("At most 63 versions can be compared at once.")
    columns = versions[0].columns
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *map(isnull, columns)]
    digest = [
        xxhash64(lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in range(2)
    ]
    hashed_rows = union_all(
        df.select(key, *digest, lit(1 << index).cast("bigint").alias("bit"))
        for index, df in enumerate(versions)
    )
    bitmasks = hashed_rows.groupBy(key, "digest_0", "digest_1").agg(
        bit_or("bit").alias("bits")
    )
    last_seen_bits = col("bits").bitwiseAND(bitwise_not(shiftright("bits", 1)))
    is_live = shiftright("bits", len(versions) - 1)
    counts = bitmasks.agg(
        coalesce_zero(F.sum(is_live)).alias("live_tuples"),
        coalesce_zero(F.sum(bit_count(last_seen_bits) - is_live)).alias("dead_tuples"),
    )
    return counts.withColumn("dead_percentage", dead_percentage())
