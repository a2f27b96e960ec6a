"""Hamming radius search over 64-bit fingerprints, using only built-in Spark functions.

The bits are split into more blocks than the radius, so two fingerprints within the radius match
exactly on some blocks. Each combination of such blocks gets a table that permutes them to the
front, and only fingerprints with the same prefix are compared (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). The layout affects cost but not results.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise, starmap
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, expr, struct

from tillbook.sources.scratch import stage

FINGERPRINT_BITS = 64
# The table index and prefix are packed into a single long so that Spark can use radix sort.
_PREFIX_BITS = 44


def hamming_distance(first: Column, second: Column) -> Column:
    return bit_count(first.bitwiseXOR(second))


@dataclass(frozen=True)
class BlockTables:
    """Permuted block tables for a Hamming radius. Inputs must have a ``fingerprint`` column.

    Fingerprints should be mostly deduplicated, so that a group of copies costs as much as one text.
    """

    radius: int
    blocks: int

    @classmethod
    def sized_for(cls, num_fingerprints: int, radius: int) -> "BlockTables":
        """Choose the layout that minimizes table rows plus expected false-positive comparisons."""
        if not 0 <= radius <= FINGERPRINT_BITS // 4:
            raise ValueError(
                f"The radius must be between 0 and {FINGERPRINT_BITS // 4} bits."
            )

        def estimate_cost(blocks: int) -> float:
            prefix_bits = FINGERPRINT_BITS * (blocks - radius) / blocks
            return comb(blocks, radius) * (1 + num_fingerprints / 2**prefix_bits)

        # Real fingerprints cluster, so a single-block prefix is too short at any input size.
        return cls(
            radius, min(range(radius + 2, FINGERPRINT_BITS // 2), key=estimate_cost)
        )

    def near_pairs(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Return each pair of rows within the radius once, as structs ``a`` and ``b``.

        ``condition`` filters the pairs and also determines the order within a pair. By default
        ``a`` has the lower fingerprint.
        """
        if condition is None:
            condition = col("a.fingerprint") < col("b.fingerprint")
        table_cases = " ".join(
            f"WHEN ((a.fingerprint ^ b.fingerprint) & {_block_mask_sql(leading)}) = 0 THEN {table}"
            for table, leading in enumerate(self._leading_blocks())
        )
        is_first_match = expr(
            f"shiftright(a.bucket, {_PREFIX_BITS}) = CASE {table_cases} END"
        )
        pairs = self._probe(df, condition & is_first_match, "inner")
        sides = (struct(*(f"{side}.{name}" for name in df.columns)) for side in "ab")
        return pairs.select(*sides).toDF("a", "b")

    def spanning_pairs(self, fingerprints: DataFrame) -> DataFrame:
        """Return a subset of near pairs (``node``, ``other``) with the same connected components.

        Large groups of near-duplicates form dense clusters in which most pairs are within the
        radius. An edge is pruned if either endpoint has a neighbour one bit closer to the other
        endpoint, since the path through that neighbour consists of shorter edges.
        """
        first = col("a.fingerprint")
        second = col("b.fingerprint")
        diff_bits = first.bitwiseXOR(second)
        adjacent = hamming_distance(first, second) == 1
        matched = self._probe(
            fingerprints.select("fingerprint"), first != second, "left_semi"
        )
        nodes = stage(matched.select("fingerprint").distinct())

        steps = self.near_pairs(nodes, hamming_distance(first, second) <= 1)
        steps = steps.groupBy(first.alias("fingerprint")).agg(
            bit_or(diff_bits).alias("steps")
        )
        path_bits = diff_bits.bitwiseAND(col("a.steps").bitwiseOR(col("b.steps")))
        pairs = self.near_pairs(steps, (first < second) & (adjacent | (path_bits == 0)))
        return pairs.select(first.alias("node"), second.alias("other"))

    def _leading_blocks(self) -> list[tuple[tuple[int, int], ...]]:
        """Return the bit ranges that each table's permutation moves to the front."""
        bounds = [
            FINGERPRINT_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        return list(combinations(pairwise(bounds), self.blocks - self.radius))

    def _probe(self, df: DataFrame, condition: Column, how: str) -> DataFrame:
        """Self-join all tables on their prefix, with the sides aliased as ``a`` and ``b``."""
        buckets = ", ".join(starmap(_bucket_key_sql, enumerate(self._leading_blocks())))
        tables = df.selectExpr("*", f"explode(array({buckets})) AS bucket")
        same_bucket = col("a.bucket") == col("b.bucket")
        near = (
            hamming_distance(col("a.fingerprint"), col("b.fingerprint")) <= self.radius
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it could broadcast.
        return tables.alias("a").join(
            tables.hint("merge").alias("b"), same_bucket & near & condition, how
        )


def _block_mask_sql(blocks: tuple[tuple[int, int], ...]) -> str:
    mask = sum((1 << high) - (1 << low) for low, high in blocks)
    return f"{int.from_bytes(mask.to_bytes(8), signed=True)}L"


def _bucket_key_sql(table: int, blocks: tuple[tuple[int, int], ...]) -> str:
    """Build the SQL for a bucket key: the table index and the permuted fingerprint's prefix."""
    prefix = "0L"
    for low, high in blocks:
        block = f"(shiftright(fingerprint, {low}) & {(1 << high - low) - 1}L)"
        prefix = f"(shiftleft({prefix}, {high - low}) | {block})"
    return f"{table << _PREFIX_BITS}L | ({prefix} & {(1 << _PREFIX_BITS) - 1}L)"
