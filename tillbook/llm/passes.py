"""Split a step whose intermediate data exceeds the corpus size into passes to limit disk usage."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Below this size, the overhead of extra jobs outweighs the savings.
MIN_PASS_BYTES = 128 << 20


def get_shuffle_budget(text_length: int) -> int:
    """Return the per-pass shuffle budget in bytes for a corpus of ``text_length`` characters."""
    return max(text_length // 3, MIN_PASS_BYTES)


def build_pass_filters(
    df: DataFrame, row_bytes: Column, room: int, key: str
) -> list[Column]:
    """Return filters that hash-partition rows by ``key`` into passes averaging at most ``room`` bytes."""
    num_passes = ceil((df.agg(F.sum(row_bytes)).first()[0] or 0) / room)
    if num_passes <= 1:
        return [lit(True)]
    return [
        pmod(xxhash64(key), lit(num_passes)) == pass_idx
        for pass_idx in range(num_passes)
    ]
