import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    hamming_distance,
    clustered_fingerprints,
    documents,
    replace_random_words,
    reference_connected_components,
    random_text,
    signed,
    with_conflicting_columns,
)
from tests.support import tuples
from tillbook.llm.batches import combine
from tillbook.llm.block_tables import BlockTables
from tillbook.llm.fingerprints import (
    cluster_fingerprints,
    hamming_similarity,
    find_near_duplicate_pairs,
    simhash,
)
from tillbook.llm.jobs import document_fingerprints
from tillbook.sources.scratch import create_local_df

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def one_vote_at_a_time(text: str) -> int:
    word_hashes = [
        xxhash.xxh3_64_intdigest(word.encode()) for word in text.lower().split()
    ]
    bigram_hashes = combine(
        np.array(word_hashes, np.uint64), np.array([*word_hashes, 0][1:], np.uint64)
    ).tolist()
    bit_weights = [0] * 64
    for bigram_hash, count in Counter(bigram_hashes).items():
        for bit in range(64):
            bit_weights[bit] += round(1000 * (1 + math.log(count))) * (
                1 if bigram_hash >> bit & 1 else -1
            )
    return signed(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def compute_fingerprints(spark, texts) -> list[int]:
    return [
        row[1]
        for row in sorted(
            tuples(documents(spark, texts).select("doc_id", simhash("text")))
        )
    ]


def test_simhash_matches_weighted_reference_on_full_text(spark):
    rng = random.Random(1)
    texts = [random_text(rng, num_words, "de") for num_words in (1, 2, 3, 50, 400)] + [
        "again " * 300_000 + "end"
    ]
    assert compute_fingerprints(spark, texts) == list(map(one_vote_at_a_time, texts))


def test_simhash_is_deterministic_and_zero_for_blank_text(spark):
    fingerprints = compute_fingerprints(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    assert fingerprints == fingerprints[::-1]
    assert fingerprints[:3] == [0, 0, 0] and 0 not in fingerprints[3:-3]


def test_similarity_decreases_as_more_words_change(spark):
    rng = random.Random(2)
    text = random_text(rng, 1_000)
    original, *variants = compute_fingerprints(
        spark,
        [text, text, *(replace_random_words(rng, text, n) for n in (5, 200, 9_000))],
    )
    scores = (
        spark.range(1)
        .select(
            *(hamming_similarity(lit(original), lit(variant)) for variant in variants)
        )
        .first()
    )
    assert scores[0] == 1 and scores[1] > 0.85 > scores[2] > 0.65 > scores[3]


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_block_tables_find_exactly_the_pairs_within_radius(spark, radius):
    rows = list(enumerate(clustered_fingerprints(radius, radius)))
    all_pairs = [
        (a, b, hamming_distance(x, y)) for (a, x), (b, y) in combinations(rows, 2)
    ]
    result_df = find_near_duplicate_pairs(
        create_local_df(spark, rows, FINGERPRINT_SCHEMA), radius
    )
    assert sorted(tuples(result_df)) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]


def test_larger_corpus_uses_longer_keys_and_finds_same_pairs(spark):
    df = create_local_df(
        spark, list(enumerate(clustered_fingerprints(5, 3))), FINGERPRINT_SCHEMA
    )
    small_tables, large_tables = (
        BlockTables.sized_for(count, 3) for count in (1_000, 10**11)
    )
    assert (small_tables.blocks, large_tables.blocks) == (5, 8)
    assert sorted(small_tables.near_pairs(df).collect()) == sorted(
        large_tables.near_pairs(df).collect()
    )


def test_clustering_is_transitive_and_handles_nulls_and_duplicates(spark, as_if_large):
    values = clustered_fingerprints(7, 3)
    rows = [
        *enumerate(values),
        *enumerate([values[9]] * 200, 1_000),
        (None, values[4]),
        (5_000, None),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, rows + rows[:5], "doc_id bigint, value bigint")
    )
    component_ids = reference_connected_components(
        range(len(values)), lambda a, b: hamming_distance(values[a], values[b]) <= 3
    )
    result_df = cluster_fingerprints(df.withColumn("fingerprint", col("value")))
    assert sorted(tuples(result_df)) == [
        (value, component_ids[index]) for index, value in enumerate(values)
    ]


def test_document_fingerprints_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_fingerprints(spark, str(tmp_path)).isEmpty()
