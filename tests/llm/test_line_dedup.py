import random
from functools import cache

import numpy as np
import pytest
import regex
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, length

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_records, tuples
from tillbook.llm import passes
from tillbook.llm.edit_distance import comparison_prefix, is_similar, may_be_similar
from tillbook.llm.line_dedup import dedup_lines
from tillbook.sources.scratch import create_local_df, stage

pytestmark = pytest.mark.usefixtures("built_ins_only")


@cache
def similar(first: str, second: str) -> bool:
    distances = offsets = np.arange(len(second) + 1)
    for index, char in enumerate(first, 1):
        substitution_costs = distances[:-1] + np.array(
            [char != other for other in second], int
        )
        distances = np.append(index, np.minimum(distances[1:] + 1, substitution_costs))
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return bool(5 * distances[-1] <= max(len(first), len(second)))


def reference_line_dedup(texts: list[str | None]) -> list[str | None]:
    words_by_line = {
        (doc_id, line_number): regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
    }
    normalised = {key: " ".join(words) for key, words in words_by_line.items() if words}

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        min_length, max_length = sorted((len(normalised[a]), len(normalised[b])))
        return 5 * (max_length - min_length) <= max_length and similar(
            normalised[a], normalised[b]
        )

    duplicate_keys = {
        key
        for key, first_key in reference_connected_components(
            normalised, is_near_duplicate
        ).items()
        if key != first_key
    }
    return [
        text
        and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in duplicate_keys
        )
        for doc_id, text in enumerate(texts)
    ]


def test_matches_brute_force_reference(spark, as_if_large):
    rng = random.Random(1)
    frequent_line = random_text(rng, 60, "de")
    words = random_text(rng, 20).split()
    lines = [
        replace_random_words(rng, frequent_line, rng.randint(0, 2)) for _ in range(60)
    ] + ["Accept cookies"] * 90
    lines += [
        "spam " * count for count in (1, 2, 3, 4, 5, 6, 9, 20, 24, 29, 30, 50, 61)
    ]
    # Permutations of the same words share a fingerprint, but few meet the similarity threshold.
    for shuffled in (rng.sample(words, 20) for _ in range(5)):
        lines += [
            " ".join(shuffled),
            " ".join([shuffled[1], shuffled[0], *shuffled[2:]]),
        ]
    lines += [random_text(rng, rng.randint(1, 30)) for _ in range(80)] + [
        "",
        "---",
        "",
    ] * 5
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
    ]
    deduped_df = dedup_lines(documents(spark, texts))
    assert not uses_python_udf(deduped_df)
    assert sorted(tuples(deduped_df.select("doc_id", "text"))) == list(
        enumerate(reference_line_dedup(texts))
    )


def test_removes_lines_within_edit_distance_threshold(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(4)

    def add_typos(line: str) -> str:
        return "".join(
            rng.choice(["", "x", char * 2]) if rng.random() < 0.06 else char
            for char in line
        )

    lines = [
        random_text(rng, count, "de")
        for count in (4, 8, 12, 20, 40, 90)
        for _ in range(10)
    ]
    pairs = [
        (line, replace_random_words(rng, line, 1 + line.count(" ") // 8))
        for line in lines[::2]
    ]
    pairs += [(line, " ".join(add_typos(line).split())) for line in lines[1::2]]
    cjk_line = "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(70))
    pairs += [
        (cjk_line, add_typos(cjk_line)),
        ("abcde", "abde"),
        ("0123456789", "012x456x89"),
    ]
    expected = [count for pair in pairs for count in (0, int(similar(*pair)))]
    assert sum(expected) > 50
    deduped_df = dedup_lines(
        documents(spark, [line for pair in pairs for line in pair])
    )
    assert [
        row["n_removed_lines"] for row in collect_records(deduped_df.orderBy("doc_id"))
    ] == expected


def test_removes_large_near_duplicate_cluster_and_keeps_lines_sharing_only_a_phrase(
    spark,
):
    rng = random.Random(5)
    phrase = random_text(rng, 8)
    originals = [
        f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}" for _ in range(30)
    ]
    near_duplicates = [replace_random_words(rng, originals[0], 3) for _ in range(40)]
    assert all(similar(originals[0], line) for line in near_duplicates)
    deduped_df = dedup_lines(documents(spark, originals + near_duplicates)).orderBy(
        "doc_id"
    )
    assert [row["text"] for row in collect_records(deduped_df)] == originals + [""] * 40


def test_small_passes_give_complete_result_and_clean_up_intermediate_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(passes, "MIN_PASS_BYTES", 25_000)
    rng = random.Random(6)
    originals = [random_text(rng, count) for count in (8, 20, 40, 90) for _ in range(4)]
    near_duplicates = [
        (line, replace_random_words(rng, line))
        for line in originals + [originals[0], originals[8]] * 15
    ]
    near_duplicates = [
        variant for line, variant in near_duplicates if similar(line, variant)
    ]
    assert len(near_duplicates) > 35
    monkeypatch.setattr("tillbook.sources.scratch.shared_root", lambda _: str(tmp_path))
    deduped_df = dedup_lines(documents(spark, originals + near_duplicates)).orderBy(
        "doc_id"
    )
    assert [row["text"] for row in collect_records(deduped_df)] == originals + [
        ""
    ] * len(near_duplicates)
    assert len(list(tmp_path.iterdir())) == 1


def test_keeps_first_occurrence_with_edge_case_rows(spark):
    rng = random.Random(2)
    long_line = random_text(rng, 30_000)
    rows = [
        (None, "Subscribe now\nno id"),
        (9, "SUBSCRIBE,  now!\r\n\nown line\nown line"),
        (4, "subscribe now"),
        (4, "subscribe now"),
        (5, long_line),
        (5, "other text\nsubscribe now"),
        (6, replace_random_words(rng, long_line, 3)),
        (7, None),
    ]
    records = collect_records(
        dedup_lines(with_conflicting_columns(documents(spark, rows)))
    )
    expected = [
        (None, "no id", 1),
        (9, "\nown line", 2),
        *[(4, "subscribe now", 0)] * 2,
    ]
    expected += [(5, long_line, 0), (5, "other text", 1), (6, "", 1), (7, None, 0)]
    actual = [(row["doc_id"], row["text"], row["n_removed_lines"]) for row in records]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {row["removed"] for row in records} == {"mine"}


def test_normalises_separators_in_any_script(spark):
    words = ["größe", "déjà", "слово", "日本語", "e\u0301", "x²", "٣", "𝒜𝒷"] * 20_000
    lines = [
        separator.join(words)
        for separator in (" ", ", ", "\r", "😀", "×", "\u2028", "_")
    ]
    lines.append("".join(words))
    deduped_df = dedup_lines(documents(spark, lines)).orderBy("doc_id")
    assert [row[0] for row in tuples(deduped_df.select("n_removed_lines"))] == [
        0,
        *[1] * 6,
        0,
    ]


def test_normalises_corpus_only_once(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    docs = stage(documents(spark, ["Read more", " -- read   (MORE) ,", "read\tless"]))
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    deduped_df = dedup_lines(docs).orderBy("doc_id")
    assert [row["text"] for row in collect_records(deduped_df)] == [
        "Read more",
        "",
        "read\tless",
    ]
    assert sum(plan.count("lower(") for plan in plans) == 1


def test_duplicate_rows_do_not_double_count_removed_lines(spark):
    rows = [(1, "subscribe now"), *[(2, "own line\nSubscribe now!\nown line")] * 2]
    deduped_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert sorted(tuples(deduped_df)) == [
        (1, "subscribe now", 0),
        *[(2, "own line", 2)] * 2,
    ]


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_is_similar_matches_reference_levenshtein(spark):
    rng = random.Random(3)
    pairs = [
        ("", ""),
        ("", "a"),
        ("abcde", "abcd"),
        ("abcd", "abc"),
        ("aaaaa", "aaaaaa"),
    ]
    for _ in range(150):
        chars = rng.choices("ab😀é", k=rng.randint(1, 150))
        noisy = [
            rng.choice(["", "a", "éb"]) if rng.random() < 0.25 else char
            for char in chars
        ]
        pairs.append(("".join(chars), "".join(noisy)))
    df = stage(create_local_df(spark, pairs, "a string, b string"))
    actual = tuples(df.withColumn("similar", is_similar(col("a"), col("b"), 0.8)))
    assert sorted(actual) == sorted((*pair, similar(*pair)) for pair in pairs)


def test_prefix_filter_rejects_unrelated_lines_without_false_negatives(spark):
    rng = random.Random(7)
    lines = [random_text(rng, rng.randint(20, 80), "fr") for _ in range(40)]
    # Synthetic pairs that spend the entire edit budget in the prefix.
    similar_pairs = [
        (line, prefix * (len(line) // 5) + line[trim * (len(line) // 5) :])
        for line in [*lines, "abcde", "a"]
        for prefix, trim in (("😀", 1), ("", 1), ("x", 0))
    ]
    expected = [(a, b, True) for pair in similar_pairs for a, b in (pair, pair[::-1])]
    expected += [(line, random_text(rng, 300)[: len(line)], False) for line in lines]
    df = stage(create_local_df(spark, expected, "a string, b string"))
    prefixes = (comparison_prefix(col(name), length(name), 0.8) for name in "ab")
    assert sorted(
        tuples(df.withColumn("may", may_be_similar(*prefixes, 0.8)))
    ) == sorted(expected)
