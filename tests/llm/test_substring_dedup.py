import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import run_duckdb_query, collect_records, tuples
from tests.support import settings as spark_settings
from tillbook.llm import substring_dedup
from tillbook.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from tillbook.llm.jobs import repeated_substrings
from tillbook.llm.substring_dedup import remove_repeated_substrings


def reference_substring_dedup(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed spans and remaining bytes of each text, computed by brute force."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [
            data[offset : offset + min_length]
            for offset in range(len(data) - min_length + 1)
        ]
        for data in encoded_texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for data, windows in zip(encoded_texts, windows_by_doc):
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if counts[window] > 1:
                removal_mask[offset : offset + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_reference(docs, min_length: int) -> list[dict]:
    rows = collect_records(remove_repeated_substrings(docs, min_length))
    assert len(rows) == docs.count()
    for row, (spans, kept_bytes) in zip(
        rows, reference_substring_dedup([row["text"] for row in rows], min_length)
    ):
        assert [(span["start"], span["stop"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == kept_bytes
        assert row["n_bytes"] - row["n_removed"] == len(kept_bytes)
    return rows


def test_sample_corpus_deduplication_matches_reference(spark, small_shop):
    doc_ids, texts = zip(
        *tuples(
            run_duckdb_query(
                small_shop, "SELECT doc_id, text FROM documents ORDER BY 1"
            )
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, reference_substring_dedup(texts, 400)
        )
        for n_bytes in [len(text.encode())]
    ]
    assert sorted(tuples(repeated_substrings(spark, small_shop))) == expected


def test_handles_boundary_lengths_overlaps_long_texts_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, self_repeated = (
        random_text(rng, 200)[:size] for size in (400, 399, 600, 450)
    )
    long_text = random_text(rng, 25_000, "fr")
    rows = [
        *EDGE_CASE_TEXTS,
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{below_threshold}5",
        f"6{below_threshold}7",
        below_threshold,
    ]
    rows += [
        split_text[:300],
        split_text[300:],
        split_text,
        f"{self_repeated}|{self_repeated}",
        "z" * 400,
        "y" * 401,
        "ab" * 900,
    ]
    rows += [
        long_text,
        "é" + long_text[50_000:60_000] + "è",
        replace_random_words(rng, long_text[:9_000], 20),
    ]
    rows += [
        (None, random_text(rng, 150)),
        (None, at_threshold),
        (900, random_text(rng, 150)),
        (900, at_threshold + "!"),
    ]
    rows += [(901, random_text(rng, 150))] * 2
    actual = assert_matches_reference(
        with_conflicting_columns(documents(spark, rows)), 400
    )
    assert {row["spans"] for row in actual} == {"mine"}


@pytest.mark.parametrize("size", [1, 7, 60])
def test_frequent_passage_is_split_across_shards(spark, monkeypatch, as_if_large, size):
    monkeypatch.setattr(substring_dedup, "MAX_ANCHOR_BYTES", 600)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2_000)
    rng = random.Random(size)
    passages = [random_text(rng, 40)[:length] for length in (size - 1, size + 30)]
    texts = [
        random_text(rng, 12) + rng.choice(passages) + random_text(rng, 12)
        for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(10)]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_reference(documents(spark, texts), size)


def test_empty_input_returns_empty_output(spark):
    assert assert_matches_reference(documents(spark, []), 400) == []


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=6),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_brute_force(strings, max_lcp):
    symbols = np.array(
        [symbol for string in strings for symbol in [*string, 0]], np.uint16
    )
    symbol_ranks = [int(symbol) or i - len(symbols) for i, symbol in enumerate(symbols)]
    suffix_array = sorted(range(len(symbol_ranks)), key=lambda i: symbol_ranks[i:])
    lcp_lengths = [
        len(commonprefix([symbol_ranks[a:], symbol_ranks[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(symbols).tolist() == suffix_array
    actual_lcp = build_lcp_array(symbols, np.array(suffix_array), max_lcp)
    assert actual_lcp.tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
        0,
    ]
