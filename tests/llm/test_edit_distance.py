import random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, length, raise_error, when

from tests.llm.corpus import replace_random_words, random_text
from tests.llm.test_line_dedup import similar
from tests.support import tuples
from tillbook.llm.edit_distance import comparison_prefix, is_similar, may_be_similar
from tillbook.sources.scratch import create_local_df, stage


@pytest.fixture
def short_distances_only(monkeypatch):
    """Fail if an edit distance is computed on a string longer than 500 characters."""
    original_call = call_function

    def checked_call(name: str, text: Column, *args: Column) -> Column:
        guarded_text = when(
            length(text) > 500, raise_error("a long distance")
        ).otherwise(text)
        return original_call(name, guarded_text, *args)

    monkeypatch.setattr(F, "call_function", checked_call)


def test_suffix_check_rejects_lines_sharing_only_a_passage(spark, short_distances_only):
    rng = random.Random(1)
    passage = random_text(rng, 200)[:500]
    lines = [
        f"{random_text(rng, 5)} {passage} {random_text(rng, 300)}"[:1_200]
        for _ in range(12)
    ]
    df = stage(
        create_local_df(spark, list(zip(lines, lines[1:])), "a string, b string")
    )
    assert tuples(df.select(is_similar(col("a"), col("b"), 0.8))) == [(False,)] * 11


def test_matching_prefixes_pass_without_computing_edit_distance(
    spark, short_distances_only
):
    line = random_text(random.Random(2), 1_000)
    df = stage(create_local_df(spark, [(line, f"{line} more")], "a string, b string"))
    prefixes = (comparison_prefix(col(name), length(name), 0.8) for name in "ab")
    assert tuples(df.select(may_be_similar(*prefixes, 0.8))) == [(True,)]


def test_similarity_is_exact_for_suffix_edits(spark):
    rng = random.Random(3)
    lines = [random_text(rng, rng.randint(20, 60), "fr") for _ in range(5)]
    # Synthetic pairs with edit counts near the threshold and all edits in the suffix.
    pairs = [
        (line, line[: len(line) - trim * num_edits] + suffix * num_edits)
        for line in lines
        for num_edits in (
            len(line) // divisor + extra for divisor in (4, 5) for extra in (0, 1)
        )
        for suffix, trim in (("😀", 1), ("", 1), ("#", 0))
    ]
    expected = [(a, b, similar(*pair)) for pair in pairs for a, b in (pair, pair[::-1])]
    assert {is_match for *_, is_match in expected} == {True, False}
    df = stage(create_local_df(spark, expected, "a string, b string"))
    result_df = df.withColumn("similar", is_similar(col("a"), col("b"), 0.8))
    assert sorted(tuples(result_df)) == sorted(expected)


def test_shifted_lines_match_without_full_edit_distance(spark, short_distances_only):
    rng = random.Random(4)
    lines = [random_text(rng, 600, "fr") for _ in range(6)]
    shifted = [
        f"{random_text(rng, 30)} {replace_random_words(rng, line, 10)[:-100]}"
        for line in lines
    ]
    pairs = [*zip(lines, shifted), *zip(shifted, lines)]
    df = stage(create_local_df(spark, pairs, "a string, b string"))
    assert tuples(df.select(is_similar(col("a"), col("b"), 0.8))) == [(True,)] * 12


def test_similarity_is_exact_for_shifted_and_repetitive_lines_near_threshold(spark):
    rng, pairs = random.Random(5), []
    for vocab_size in [2, 5, 200] * 30:
        words = rng.choices(
            random_text(rng, vocab_size, "de").split(), k=rng.randint(1, 50)
        )
        # Synthetic noise: randomly drop, duplicate or replace words.
        noisy = [
            rng.choice(["", f"{word} {word}", "😀"]) if rng.random() < 0.25 else word
            for word in words
        ]
        pairs.append((" ".join(words), " ".join(filter(None, noisy))))
    expected = [(a, b, similar(*pair)) for pair in pairs for a, b in (pair, pair[::-1])]
    assert {is_match for *_, is_match in expected} == {True, False}
    df = stage(create_local_df(spark, expected, "a string, b string"))
    result_df = df.withColumn("similar", is_similar(col("a"), col("b"), 0.8))
    assert sorted(tuples(result_df)) == sorted(expected)


def test_short_lines_with_different_suffixes_skip_piecewise_comparison(
    spark, monkeypatch
):
    def fail_if_evaluated(text: Column, *_: Column) -> Column:
        return when(length(text) > 0, raise_error("cut into pieces")).otherwise(False)

    monkeypatch.setattr(
        "tillbook.llm.edit_distance._piecewise_within", fail_if_evaluated
    )
    rng = random.Random(6)
    passage = random_text(rng, 200)[:400]
    lines = [
        f"{random_text(rng, count)} {passage} {random_text(rng, 300, 'de')}"[:1_000]
        for count in range(12)
    ]
    df = stage(
        create_local_df(spark, list(zip(lines, lines[1:])), "a string, b string")
    )
    assert tuples(df.select(is_similar(col("a"), col("b"), 0.8))) == [(False,)] * 11
