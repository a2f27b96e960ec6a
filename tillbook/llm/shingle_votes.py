"""SimHash over equally weighted features, such as word shingles, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    greatest,
    lit,
    shiftright,
    transform,
    xxhash64,
)

from tillbook.llm.expressions import let

# Bit votes use counters packed into longs (SWAR): sixteen 4-bit counters per group of 15 hashes,
# then two 32-bit counters for the row totals, which no text has enough words to overflow.
_VOTE_GROUP_SIZE = 15
_SIXTEEN_ONES = 0x1111_1111_1111_1111
_TWO_ONES = 0x0000_0001_0000_0001
_CARRY_BIT = 30
_MIN_LONG_SQL = "shiftleft(1L, 63)"


def shingle_hashes(words: Column, size: int) -> Column:
    """Hash each space-joined shingle of ``size`` words with XXH64 (seed 42).

    An input with fewer than ``size`` words forms a single shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(F.size(tokens) - size + 1, lit(1)))
        return transform(
            start_tokens,
            lambda _, index: xxhash64(concat_ws(" ", F.slice(tokens, index + 1, size))),
        )

    return let(words, hash_shingles)


def compute_simhash(df: DataFrame) -> DataFrame:
    """Replace the ``hashes`` array with a ``fingerprint`` of the bits set in over half the hashes.

    The other columns must uniquely determine the hashes; rows are deduplicated on those columns.

    The hashes are exploded and summed in a single codegen loop, so only one row per input row is
    shuffled. This is several times faster than folding over the array, which Spark interprets.
    """
    keys = [name for name in df.columns if name != "hashes"]
    starts_sql = f"explode_outer(sequence(0, greatest(array_size(hashes) - 1, 0), {_VOTE_GROUP_SIZE})) AS start"
    hash_exprs = [
        f"coalesce(get(hashes, start + {i}), 0L) AS hash{i}"
        for i in range(_VOTE_GROUP_SIZE)
    ]

    def sum_4bit_counters(bit: int) -> str:
        votes = [
            f"(shiftright(hash{i}, {bit}) & {_SIXTEEN_ONES})"
            for i in range(_VOTE_GROUP_SIZE)
        ]
        # Offsetting by the minimum long lets the top counter use the sign bit without overflowing.
        return f"(({votes[0]} ^ {_MIN_LONG_SQL}) + {' + '.join(votes[1:])}) ^ {_MIN_LONG_SQL} AS narrow{bit}"

    def sum_32bit_counters(bit: int) -> Column:
        counter_pair = (
            f"shiftright(narrow{bit % 4}, {bit - bit % 4}) & {0xF * _TWO_ONES}"
        )
        return expr(f"sum({counter_pair}) AS wide{bit}")

    def extract_majority_bits(bit: int) -> str:
        return f"shiftleft(shiftright(wide{bit} + bias, {_CARRY_BIT}) & {_TWO_ONES}, {bit})"

    # Adding this bias sets a counter's carry bit if and only if it holds over half the votes.
    bias = (2**_CARRY_BIT - 1 - shiftright(F.sum("votes"), 1)) * _TWO_ONES
    return (
        df.selectExpr(*keys, "hashes", starts_sql)
        .selectExpr(
            *keys,
            f"least(array_size(hashes) - start, {_VOTE_GROUP_SIZE}) AS votes",
            *hash_exprs,
        )
        .selectExpr(*keys, "votes", *map(sum_4bit_counters, range(4)))
        .groupBy(*keys)
        .agg(bias.alias("bias"), *map(sum_32bit_counters, range(32)))
        .selectExpr(
            *keys, f"{' | '.join(map(extract_majority_bits, range(32)))} AS fingerprint"
        )
    )
