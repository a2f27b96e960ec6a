"""Exact co-occurrence counts for item pairs that share at least two baskets, at any basket size.

Generating every pair in a basket is quadratic in its size, and most of those pairs never recur. A
prefix filter (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006)
avoids this by excluding each item from its largest basket. Two items that share two baskets are
still paired in the smaller one, and at most one shared basket is missed, which a lookup adds back.
The largest basket therefore yields no candidates, and other baskets yield them only among items
that also appear in a larger basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import stage

BLOCK_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find frequent pairs ``item_a`` < ``item_b`` in deduplicated (``basket``, ``item``) rows.

    ``together`` counts the baskets containing both items, ``baskets_a`` and ``baskets_b`` count
    those containing each item, and ``baskets`` is the total number of baskets.
    """
    basket_items = stage(basket_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    sized_df = stage(
        lookup_join(basket_items, basket_sizes, "basket", spread_by="item")
    )
    basket_sort_key = struct("size", "basket")
    item_stats = stage(
        sized_df.groupBy("item").agg(
            count("*").alias("baskets"), F.max(basket_sort_key).alias("largest")
        )
    )

    prefix_df = lookup_join(sized_df, item_stats, "item", spread_by="basket").filter(
        basket_sort_key < col("largest")
    )
    blocks = stage(_split_baskets_into_blocks(prefix_df, block_size))
    candidates = _generate_intra_block_pairs(blocks).unionByName(
        _generate_cross_block_pairs(blocks)
    )
    pairs = candidates.groupBy("item_a", "item_b").agg(F.sum("count").alias("count"))
    for side, other in (("a", "b"), ("b", "a")):
        side_stats = item_stats.toDF(
            *(f"{column}_{side}" for column in item_stats.columns)
        )
        proxy_keys = basket_items.select(col("item").alias(f"item_{side}"))
        pairs = lookup_join(
            pairs,
            side_stats,
            f"item_{side}",
            spread_by=f"item_{other}",
            keys_like=proxy_keys,
        )

    # Only the smaller of the two excluded baskets can contain both items.
    is_a_basket_smaller = col("largest_a") < col("largest_b")
    probe_df = pairs.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": when(is_a_basket_smaller, col("item_b")).otherwise(col("item_a")),
        }
    )
    excluded_baskets = item_stats.select("largest.basket").distinct()
    excluded_basket_items = lookup_join(
        basket_items, excluded_baskets, "basket", "left_semi", spread_by="item"
    )
    joined_df = probe_df.join(
        excluded_basket_items.withColumn("missed", lit(1)), ["basket", "item"], "left"
    )
    return joined_df.select(
        "item_a",
        "item_b",
        (col("count") + coalesce("missed", lit(0))).alias("together"),
        "baskets_a",
        "baskets_b",
        basket_sizes.agg(count("*")).scalar().alias("baskets"),
    ).filter("together >= 2")


def _split_baskets_into_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each basket into ``blocks`` sorted ``items`` arrays to limit row size."""
    block_count = ceil(col("size") / block_size)
    block_id = pmod(xxhash64("item"), block_count)
    return basket_items.groupBy(
        "basket", block_count.alias("blocks"), block_id.alias("block")
    ).agg(sort_array(collect_list("item")).alias("items"))


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    """Generate candidate pairs within each block.

    Identical blocks are expanded once and weighted by their ``count``.
    """
    distinct_blocks = blocks.filter(size("items") > 1).groupBy("items").count()
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    exploded_df = distinct_blocks.select(
        "*", posexplode("items").alias("index", "item_a")
    )
    return exploded_df.select(
        "item_a", explode(remaining_items).alias("item_b"), "count"
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    """Generate candidate pairs across the blocks of a large basket, one tile per pair of blocks."""
    low_blocks = blocks.filter(col("block") < col("blocks") - 1).select(
        "basket",
        col("block").alias("low"),
        explode(sequence(col("block") + 1, col("blocks") - 1)).alias("high"),
        col("items").alias("x"),
    )
    high_blocks = blocks.filter("block > 0").select(
        "basket",
        explode(sequence(lit(0), col("block") - 1)).alias("low"),
        col("block").alias("high"),
        col("items").alias("y"),
    )
    return (
        low_blocks.join(high_blocks.hint("merge"), ["basket", "low", "high"])
        # A fixed partition count stops AQE from coalescing tiles, which are small but CPU-heavy.
        .repartition(get_shuffle_partitions(blocks.sparkSession), "x", "y")
        .groupBy("x", "y")
        .count()
        .withColumn("x", explode("x"))
        .withColumn("y", explode("y"))
        .select(
            least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"), "count"
        )
    )
