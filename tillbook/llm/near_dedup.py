"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within the radius if and only if some value is within half the radius of both.
Each fingerprint therefore emits all its variants up to half the radius, the variants are shuffled,
and fingerprints that collide on a variant are linked.

A radius of 4 yields 2,081 variants per fingerprint, which would be more data than the texts. The
variants are therefore shuffled in packed form: rows are partitioned by variant prefix, and one row
represents all variants of a fingerprint with that prefix. The receiving task expands them.

Larger corpora need longer prefixes, and one row per two-bit flip would grow quadratically with the
prefix length. The ball is thus split into a few parts, each prefixed by bits that it rarely flips.
"""

from collections.abc import Sequence
from itertools import combinations
from math import ceil, comb, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

from tillbook.llm.batches import is_run_start
from tillbook.llm.block_tables import FINGERPRINT_BITS
from tillbook.llm.documents import (
    JOIN_KEY,
    restore_doc_id,
    select_with_key,
    pack_rows,
    unpack_rows,
)
from tillbook.llm.expressions import words
from tillbook.llm.fingerprints import deduplicate_fingerprints, assign_component_ids
from tillbook.llm.shingle_votes import compute_simhash, shingle_hashes
from tillbook.operators.joins import lookup_join, union_all
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import stage

# Maximum number of variants a task expands at once. Larger buckets are split on additional bits.
MAX_BUCKET_VARIANTS = 1 << 21
MAX_RADIUS = 6

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Each block adds one row per fingerprint. Two suffice, but three give far fewer random collisions.
_NUM_BLOCKS = 3
_BUCKET_KEY = ["part", "prefix"]


class _BallPartition(NamedTuple):
    """Variants that flip at most ``lead_flips`` of the first ``lead_bits`` bits in ``order``."""

    order: list[int]
    lead_bits: int
    lead_flips: int

    def flip_masks(self, start: int, stop: int, flips: int) -> np.ndarray:
        """Return the XOR masks over ``order[start:stop]`` that stay within this part."""
        masks = _generate_flip_masks(self.order[start:stop], flips)
        lead_mask = _build_bitmask(self.order[: self.lead_bits])
        return masks[np.bitwise_count(masks & lead_mask) <= self.lead_flips]


_FULL_HAMMING_BALL = _BallPartition(list(reversed(range(FINGERPRINT_BITS))), 0, 0)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    The fingerprint is the SimHash of the text's word shingles after ASCII lowercasing. Documents
    are linked if their fingerprints differ in at most ``radius`` bits. Each connected component is
    identified by its smallest doc_id, or by null if all its ids are null.

    Texts that are null or have no words get fingerprint 0 and are linked like any other. Rows with
    the same id and text are deduplicated.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", restore_doc_id("component_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id.

    Null ids sort last, and a hash of the text breaks ties between rows with the same id.
    """
    min_id_df = _assign_duplicate_groups(docs, shingle_words, radius).filter(
        col("id") == col("component_id")
    )
    keys_df = min_id_df.groupBy("id", "component").agg(F.min("tag").alias("tag"))
    return unpack_rows(
        pack_rows(docs).join(keys_df, JOIN_KEY, "left_semi").dropDuplicates(JOIN_KEY)
    )


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (``node``, ``other``) that group distinct fingerprints into components.

    Two fingerprints are connected if and only if there is a path between them in which each step
    has a Hamming distance of at most ``radius``.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS} bits.")
    flips = ceil(radius / 2)
    row_count = fingerprints.count()
    parts = _partition_hamming_ball(row_count, flips)
    bit_orders = [part.order for part in parts]

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        # Connected components converge fastest when edges point to the smallest fingerprint.
        bucket = bucket.sort_by("fingerprint")
        members = bucket["fingerprint"].to_numpy().view(np.uint64)
        flipped = bucket["flipped"].to_numpy().view(np.uint64)
        free_bits = bit_orders[bucket["part"][0].as_py()][
            FINGERPRINT_BITS - bucket["open_bits"][0].as_py() :
        ]
        collisions = _find_variant_collisions(
            members ^ flipped, flips - np.bitwise_count(flipped), free_bits
        )
        src, dst = _pair_with_nearest(members, *collisions)
        within_radius = np.bitwise_count(members[src] ^ members[dst]) <= radius
        roots = _find_component_roots(
            len(members), src[within_radius], dst[within_radius]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        signed_members = members.view(np.int64)
        return pa.table(
            {
                "node": signed_members[non_roots],
                "other": signed_members[roots[non_roots]],
            }
        )

    # Packed rows are small but expensive to process, so Spark must not coalesce partitions by size.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    variants_df = _packed_variants(fingerprints, flips, parts, row_count).selectExpr(
        "fingerprint", "stem ^ fingerprint AS flipped", *_BUCKET_KEY, "open_bits"
    )
    buckets = variants_df.repartition(num_partitions, *_BUCKET_KEY).groupBy(
        *_BUCKET_KEY
    )
    return buckets.applyInArrow(find_bucket_edges, "node bigint, other bigint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    hashes = shingle_hashes(words(_ascii_lower(col("text"))), shingle_words)
    fingerprinted_df = stage(
        compute_simhash(select_with_key(docs, "doc_id", hashes.alias("hashes")))
    )
    distinct_df = deduplicate_fingerprints(
        fingerprinted_df.withColumn("doc_id", col("id"))
    )
    components_df = assign_component_ids(
        distinct_df, find_hamming_edges(distinct_df, radius)
    )
    return lookup_join(fingerprinted_df, components_df, "fingerprint", spread_by="id")


def _ascii_lower(text: Column) -> Column:
    # translate() is many times slower than lower(), so use it only for non-ASCII text.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


def _partition_hamming_ball(fingerprints: int, flips: int) -> list[_BallPartition]:
    """Split the ball so that any two fingerprints with overlapping balls collide in some part.

    The first part flips fewer than ``flips`` prefix bits. Any pair it misses differs in so many
    prefix bits that at most one of the remaining bits can differ. Those bits are assigned to blocks
    round-robin. Each additional part flips only the prefix and one block, so it packs into one row.
    """
    if not flips:
        return [_FULL_HAMMING_BALL]
    prefix_len = _num_split_bits(
        fingerprints * _hamming_ball_size(FINGERPRINT_BITS, flips)
    )
    prefix = _FULL_HAMMING_BALL.order[:prefix_len]
    suffix = _FULL_HAMMING_BALL.order[prefix_len:]
    parts = [_BallPartition(prefix + suffix, prefix_len, flips - 1)]
    for block_idx in range(_NUM_BLOCKS):
        block = suffix[block_idx::_NUM_BLOCKS]
        fixed_bits = [bit for bit in suffix if bit not in block]
        parts.append(_BallPartition(fixed_bits + block + prefix, len(fixed_bits), 0))
    return parts


def _packed_variants(
    fingerprints: DataFrame,
    flips: int,
    parts: Sequence[_BallPartition] = (_FULL_HAMMING_BALL,),
    row_count: int | None = None,
) -> DataFrame:
    """Pack each part's variants within ``flips`` bits into buckets of up to ``MAX_BUCKET_VARIANTS``.

    A row represents its ``stem`` with up to ``spare`` more flips among the last ``open_bits`` bits
    in the bit order of its ``part``. The leading bits in that order form the bucket's ``prefix``.
    """
    df = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS stem", f"{flips} AS spare"
    )
    df = df.withColumn("part", explode(lit(list(range(len(parts))))))
    flip_budgets = range(flips + 1)
    lookup_idx = col("part") * (flips + 1) + col("spare")
    prefix_len, max_bucket_size = 0, (
        row_count or fingerprints.count()
    ) * _hamming_ball_size(FINGERPRINT_BITS, flips)
    completed_dfs = []
    while True:
        start, prefix_len = prefix_len, min(
            FINGERPRINT_BITS, prefix_len + _num_split_bits(max_bucket_size)
        )
        masks = [
            part.flip_masks(start, prefix_len, budget)
            for part in parts
            for budget in flip_budgets
        ]
        prefix_masks = np.array(
            [_build_bitmask(part.order[:prefix_len]) for part in parts]
        )
        free_bit_counts = [
            FINGERPRINT_BITS - max(prefix_len, part.lead_bits) for part in parts
        ]
        row_masks = get(
            array(*(lit(mask.view(np.int64)) for mask in masks)), lookup_idx
        )
        stem = col("stem").bitwiseXOR(col("flip"))
        df = df.withColumn("flip", explode(row_masks)).select(
            "fingerprint",
            "part",
            stem.alias("stem"),
            (col("spare") - bit_count("flip")).alias("spare"),
            stem.bitwiseAND(get(lit(prefix_masks.view(np.int64)), "part")).alias(
                "prefix"
            ),
            get(lit(free_bit_counts), "part").alias("open_bits"),
        )
        ball_sizes = lit(
            [
                _hamming_ball_size(bits, budget)
                for bits in free_bit_counts
                for budget in flip_budgets
            ]
        )
        bucket_sizes_df = df.groupBy(*_BUCKET_KEY).agg(
            F.sum(get(ball_sizes, lookup_idx)).alias("variants")
        )
        oversized_df = stage(
            bucket_sizes_df.filter(col("variants") > MAX_BUCKET_VARIANTS)
        )
        max_bucket_size = oversized_df.agg(F.max("variants")).first()[0]
        if max_bucket_size is None or prefix_len == FINGERPRINT_BITS:
            return union_all([*completed_dfs, df])
        completed_dfs.append(
            lookup_join(
                df, oversized_df, _BUCKET_KEY, "left_anti", spread_by="fingerprint"
            )
        )
        df = stage(
            lookup_join(
                df, oversized_df, _BUCKET_KEY, "left_semi", spread_by="fingerprint"
            )
        )


def _num_split_bits(num_variants: int) -> int:
    # Target a quarter of the limit so that only real clusters need another split.
    return ceil(log2(max(2, 4 * num_variants / MAX_BUCKET_VARIANTS)))


def _hamming_ball_size(num_bits: int, flips: int) -> int:
    return sum(comb(num_bits, k) for k in range(flips + 1))


def _build_bitmask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _generate_flip_masks(bits: Sequence[int], flips: int) -> np.ndarray:
    """Return every mask with at most ``flips`` of the given bits set."""
    bit_masks = [1 << bit for bit in bits]
    subsets = (
        subset for k in range(flips + 1) for subset in combinations(bit_masks, k)
    )
    return np.fromiter(map(sum, subsets), np.uint64)


def _find_variant_collisions(
    stems: np.ndarray, flip_budgets: np.ndarray, free_bits: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Expand a bucket's variants and return the colliding ones, sorted, with their row indices."""
    # Two rows can only collide if they match on every bit outside free_bits.
    _, group_ids, group_sizes = np.unique(
        stems & ~_build_bitmask(free_bits), return_inverse=True, return_counts=True
    )
    is_candidate = group_sizes[group_ids] > 1
    variants, rows = [], []
    for flips in np.unique(flip_budgets):
        masks = _generate_flip_masks(free_bits, flips)
        candidates = np.flatnonzero(is_candidate & (flip_budgets == flips))
        variants.append((stems[candidates, None] ^ masks).ravel())
        rows.append(np.repeat(candidates.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    rows = np.concatenate(rows)
    order = np.argsort(variants)
    is_start = is_run_start(variants[order])
    collision_idx = order[~(is_start & np.roll(is_start, -1))]
    return variants[collision_idx], rows[collision_idx].astype(np.int64)


def _pair_with_nearest(
    members: np.ndarray, variants: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each colliding row with the row nearest to the variant, and deduplicate the pairs.

    If the variant lies on a path no longer than the radius between two rows, both are within the
    radius of the nearest row. These pairs therefore give the same connectivity as all pairs would.
    """
    rows = rows[
        np.lexsort(
            (members[rows], np.bitwise_count(members[rows] ^ variants), variants)
        )
    ]
    is_start = is_run_start(variants)
    pair_keys = np.sort(rows * len(members) + rows[is_start][np.cumsum(is_start) - 1])
    return np.divmod(pair_keys[is_run_start(pair_keys)], len(members))


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's component, so a bucket emits at most one edge per row."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
