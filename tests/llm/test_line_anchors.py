import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.llm.corpus import replace_random_words, random_text
from tests.support import rows_read, tuples
from tillbook.llm import line_anchors
from tillbook.llm.line_anchors import ANCHORS_PER_LINE, find_anchor_candidates
from tillbook.llm.passes import MIN_PASS_BYTES
from tillbook.sources.scratch import create_local_df, stage

pytestmark = pytest.mark.usefixtures("built_ins_only")


def create_line_forms_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    return stage(create_local_df(spark, rows, "node bigint, text string, length int"))


def test_singleton_anchors_are_not_materialized(spark):
    rng, candidates = random.Random(1), []
    lines = [random_text(rng, 80) for _ in range(300)]
    forms_df = create_line_forms_df(
        spark, [*lines, replace_random_words(rng, lines[0])]
    )
    num_rows_read = rows_read(
        spark,
        lambda: candidates.extend(
            tuples(find_anchor_candidates(forms_df, 0.8, MIN_PASS_BYTES)[0])
        ),
    )
    assert (300, 0) in {(node, other) for node, _, other in candidates}
    assert num_rows_read < ANCHORS_PER_LINE * len(lines) / 2


def test_split_tiers_and_salted_buckets_give_same_pairs_and_large_buckets(
    spark, monkeypatch
):
    rng = random.Random(2)
    originals = [
        random_text(rng, count) for count in (8, 20, 40, 120) for _ in range(4)
    ]
    forms_df = create_line_forms_df(
        spark,
        originals
        + [
            replace_random_words(rng, line)
            for line in originals + [originals[0], originals[12]] * 20
        ],
    )
    expected_pairs, expected_large_buckets = map(
        tuples, find_anchor_candidates(forms_df, 0.8, MIN_PASS_BYTES)
    )
    assert expected_pairs and expected_large_buckets

    passes = line_anchors._passes(forms_df, 0.8, room=5_000)
    assert any(
        lower_bound > 0 for tier_slices in passes for *_, lower_bound, _ in tier_slices
    )
    monkeypatch.setattr(line_anchors, "_passes", lambda *_: passes)
    monkeypatch.setattr(line_anchors, "SAMPLE_FRACTION", 1.0)
    pairs, large_buckets = map(
        tuples, find_anchor_candidates(forms_df, 0.8, MIN_PASS_BYTES)
    )
    assert set(pairs) == set(expected_pairs)
    assert sorted(large_buckets) == sorted(expected_large_buckets)


def test_each_pass_scans_lines_once(spark):
    rng, budget_bytes = random.Random(3), 15_000
    lines = [random_text(rng, 80) for _ in range(300)]
    forms_df = create_line_forms_df(spark, lines)
    num_passes = len(line_anchors._passes(forms_df, 0.8, budget_bytes))
    assert num_passes >= 5
    assert rows_read(
        spark, lambda: find_anchor_candidates(forms_df, 0.8, budget_bytes)
    ) < (num_passes + 3) * len(lines)


def test_anchors_pack_into_four_columns_and_round_trip(spark):
    rows = [
        (bucket, node, length, length - 1, 64)
        for bucket in (-(2**63), -1, 0, 7, 2**63 - 1)
        for node, length in ((0, 1), (1, 70_000), (2**62, 2**31 - 1))
    ]
    anchors_df = create_local_df(
        spark, rows, "bucket bigint, node bigint, length int, at int, gap int"
    )
    is_hot_bucket = col("bucket").isin(-1, 7)
    packed_df = stage(line_anchors._pack_anchors(anchors_df, is_hot_bucket))
    assert len(packed_df.columns) == 4
    assert packed_df.select("spot").distinct().count() == 3 + 2 * 3
    assert (
        sorted(
            tuples(
                line_anchors._unpack_anchors(packed_df, is_hot_bucket).select(
                    anchors_df.columns
                )
            )
        )
        == rows
    )
