"""Weighted SimHash document fingerprints, and near-duplicate search using block tables.

Each distinct term in a text adds its weight to the bits that are set in its hash and subtracts it
from the others. Texts that share most terms get fingerprints that share most bits (Charikar,
"Similarity estimation techniques from rounding algorithms", 2002).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lower, lpad

from tillbook.llm.batches import combine, map_texts, is_run_start, hash_words
from tillbook.llm.block_tables import FINGERPRINT_BITS, BlockTables, hamming_distance
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

# Weights are scaled by this factor and rounded to integers, so sums are exact in any order.
_WEIGHT_STEPS = 1_000


def simhash(text: Column | str) -> Column:
    """Compute the 64-bit SimHash of the full text as a long. It depends only on the text.

    Terms are lower-cased word bigrams, plus the last word alone; unigrams would make all texts in
    a language look similar. A term that occurs n times has weight 1 + ln n, so a repeated phrase
    cannot dominate. Text that is null or has no words hashes to 0.
    """
    return map_texts(_compute_simhashes, "bigint", text)


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(first, second) / FINGERPRINT_BITS


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hex digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def find_near_duplicate_pairs(fingerprinted: DataFrame, radius: int = 3) -> DataFrame:
    """Find all pairs of distinct fingerprints within the radius in (doc_id, fingerprint) rows.

    Returns ``doc_id``, ``other_id`` and ``distance``. Documents with equal fingerprints are
    represented by their smallest id, and null fingerprints never match.
    """
    deduplicated = deduplicate_fingerprints(fingerprinted)
    pairs = BlockTables.sized_for(deduplicated.count(), radius).near_pairs(deduplicated)
    return pairs.select(
        least("a.first_id", "b.first_id").alias("doc_id"),
        greatest("a.first_id", "b.first_id").alias("other_id"),
        hamming_distance(col("a.fingerprint"), col("b.fingerprint")).alias("distance"),
    )


def cluster_fingerprints(fingerprinted: DataFrame, radius: int = 3) -> DataFrame:
    """Assign a ``component_id`` to each non-null fingerprint in (doc_id, fingerprint) rows.

    It is the smallest doc_id in the connected component, where edges join fingerprints within the
    radius of each other.
    """
    deduplicated = deduplicate_fingerprints(fingerprinted)
    edges = BlockTables.sized_for(deduplicated.count(), radius).spanning_pairs(
        deduplicated
    )
    return assign_component_ids(deduplicated, edges).select(
        "fingerprint", "component_id"
    )


def deduplicate_fingerprints(fingerprinted: DataFrame) -> DataFrame:
    """Stage one row per non-null ``fingerprint``, with its smallest doc_id as ``first_id``."""
    non_null = fingerprinted.filter(col("fingerprint").isNotNull())
    return stage(non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))


def assign_component_ids(deduplicated: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each deduplicated fingerprint with its connected component under ``edges``.

    ``component`` is the component's smallest fingerprint, and ``component_id`` is its smallest
    ``first_id``.
    """
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    members = stage(deduplicated.join(components, "fingerprint"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labelled = lookup_join(members, min_ids, "component", spread_by="fingerprint")
    return deduplicated.join(labelled.drop("first_id"), "fingerprint", "left").select(
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("least_id", "first_id").alias("component_id"),
    )


def _compute_simhashes(texts: pa.Array) -> pa.Array:
    rows, hashes = hash_words(pc.utf8_lower(texts))
    next_hashes = np.roll(np.where(is_run_start(rows), np.uint64(0), hashes), -1)
    terms = combine(hashes, next_hashes)

    row_term_keys = combine(rows.astype(np.uint64), terms)
    order = np.argsort(row_term_keys)
    run_starts = np.flatnonzero(is_run_start(row_term_keys[order]))
    weights = np.rint(
        _WEIGHT_STEPS * (1 + np.log(np.diff(run_starts, append=len(order))))
    )
    rows, terms = rows[order[run_starts]], terms[order[run_starts]]

    # Sum the weights per byte value, then multiply by its bit signs to score eight bits at once.
    byte_values = np.arange(256, dtype=np.uint8)[:, None]
    signs = 2.0 * np.unpackbits(byte_values, axis=1, bitorder="little") - 1
    bit_scores = [
        np.bincount(rows * 256 + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ signs
        for byte in terms.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_scores) > 0, bitorder="little").view("<i8")
    )
