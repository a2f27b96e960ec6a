import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    hamming_distance,
    clustered_fingerprints,
    documents,
    replace_random_words,
    reference_connected_components,
    reference_simhash,
    random_text,
    signed,
    with_conflicting_columns,
)
from tests.support import collect_records, tuples
from tillbook.llm import near_dedup
from tillbook.llm.jobs import near_duplicates
from tillbook.llm.near_dedup import find_hamming_edges, drop_near_duplicates
from tillbook.sources.scratch import create_local_df


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    return reference_simhash(
        [" ".join(words[start : start + 4]) for start in shingle_starts]
    )


def test_clusters_match_brute_force_pairwise_comparison(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    frequent_text = random_text(rng, 400, "de")
    long_text = random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 20),
        frequent_text.upper(),
        *[frequent_text] * 40,
    ]
    texts += [
        replace_random_words(rng, frequent_text, rng.randint(1, 6)) for _ in range(40)
    ]
    texts += [random_text(rng, num_words) for num_words in range(1, 30)]
    rng.shuffle(texts)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = list(map(fingerprint, texts))
    cluster_ids = reference_connected_components(
        range(len(texts)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    assert len(set(cluster_ids.values())) < len(set(fingerprints))
    expected = [
        (index, f"{value:016x}", cluster_ids[index])
        for index, value in enumerate(fingerprints)
    ]
    assert sorted(tuples(near_duplicates(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize(
    "radius, limit", [(0, 64), (1, 2_000), (3, 1 << 21), (4, 8_000), (5, 1 << 21)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, radius, limit
):
    monkeypatch.setattr(near_dedup, "MAX_BUCKET_VARIANTS", limit)
    fingerprints = clustered_fingerprints(radius, radius)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(map(frozenset, tuples(find_hamming_edges(fingerprints_df, radius))))
    assert reference_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == reference_connected_components(
        fingerprints, lambda *pair: hamming_distance(*pair) <= radius
    )


def test_dense_cluster_is_split_into_bounded_buckets_without_losing_variants(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_BUCKET_VARIANTS", 50_000)
    variants_df = near_dedup._packed_variants(
        spark.range(300).toDF("fingerprint"), flips=2
    )
    variant_count_sql = "CASE spare WHEN 0 THEN 1 WHEN 1 THEN 1 + open_bits ELSE 1 + open_bits * (open_bits + 1) / 2 END"
    bucket_sizes_df = variants_df.groupBy("prefix", "open_bits").agg(
        F.sum(expr(variant_count_sql)).alias("variants")
    )
    total_variants, max_bucket_size = bucket_sizes_df.agg(
        F.sum("variants"), F.max("variants")
    ).first()
    assert total_variants == 300 * 2_081 and max_bucket_size <= 50_000


@pytest.mark.parametrize(
    "radius, limit", [(1, 256), (2, 256), (3, 8_000), (4, 8_000), (6, 1 << 20)]
)
def test_pairs_within_radius_match_for_any_number_of_differing_leading_bits(
    spark, monkeypatch, radius, limit
):
    monkeypatch.setattr(near_dedup, "MAX_BUCKET_VARIANTS", limit)
    rng, pairs = random.Random(radius), []
    for num_leading_bits in range(radius + 1):
        for bit in range(58):
            lower_bits = [
                bit,
                *rng.sample([other for other in range(58) if other != bit], radius),
            ]
            differing_bits = rng.sample(range(58, 64), num_leading_bits) + lower_bits
            for distance in (radius, radius + 1):
                value = rng.getrandbits(64)
                flipped = value ^ sum(
                    1 << position for position in differing_bits[:distance]
                )
                pairs.append((signed(value), signed(flipped)))
    fingerprints_df = create_local_df(
        spark, [(value,) for pair in pairs for value in pair], "fingerprint bigint"
    )
    expected = {frozenset(pair) for pair in pairs if hamming_distance(*pair) <= radius}
    assert (
        set(map(frozenset, tuples(find_hamming_edges(fingerprints_df, radius))))
        == expected
    )


def test_doubling_bucket_count_adds_one_shuffled_row_per_fingerprint(
    spark, monkeypatch
):
    original_packed_variants = near_dedup._packed_variants
    shuffled_row_counts = []

    def spy_packed_variants(*args):
        variants_df = original_packed_variants(*args)
        shuffled_row_counts.append(variants_df.count())
        return variants_df

    monkeypatch.setattr(near_dedup, "_packed_variants", spy_packed_variants)
    fingerprints_df = spark.range(100_000).select(xxhash64("id").alias("fingerprint"))
    for limit in (1 << 21, 1 << 20):
        monkeypatch.setattr(near_dedup, "MAX_BUCKET_VARIANTS", limit)
        find_hamming_edges(fingerprints_df, 4)
    assert shuffled_row_counts == [13 * 100_000, 14 * 100_000]


def test_dense_cluster_buckets_are_bounded_in_every_hamming_ball_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_BUCKET_VARIANTS", 50_000)
    parts = near_dedup._partition_hamming_ball(300, flips=2)
    variants_df = near_dedup._packed_variants(
        spark.range(300).toDF("fingerprint"), 2, parts
    )
    bucket_sizes = {}
    for row in collect_records(variants_df):
        variant_count = sum(
            comb(row["open_bits"], flips) for flips in range(row["spare"] + 1)
        )
        bucket_sizes[row["part"], row["prefix"]] = (
            bucket_sizes.get((row["part"], row["prefix"]), 0) + variant_count
        )
    assert {part for part, _ in bucket_sizes} == set(range(len(parts))) and max(
        bucket_sizes.values()
    ) <= 50_000


def test_keeps_exactly_one_row_per_cluster(spark):
    first, second, third, fourth = (
        random_text(random.Random(seed), 60) for seed in range(4)
    )
    rows = [
        (7, first),
        (3, first),
        (3, first),
        (None, first),
        (5, None),
        (9, ""),
        (3, second),
    ]
    rows += [(None, third), (None, third.upper()), (None, fourth)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    records = collect_records(deduplicated_df)
    assert deduplicated_df.dtypes == docs.dtypes and {row["id"] for row in records} == {
        "mine"
    }
    expected = [(3, first), (5, None), (3, second), (None, third), (None, fourth)]
    actual = [(row["doc_id"], row["text"] and row["text"].lower()) for row in records]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
