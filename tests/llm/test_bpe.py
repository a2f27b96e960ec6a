import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import run_duckdb_query, collect_records, tuples
from tillbook.llm import bpe
from tillbook.llm.jobs import token_digests
from tillbook.llm.rank_queue import RankQueue
from tillbook.sources.scratch import create_local_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.read_vocabulary(spark)


@pytest.fixture(scope="module")
def library_encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def reference_bpe_encode(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in pre_token]
    while pairs := [
        (ranks[left + right], index)
        for index, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


def test_sample_corpus_encoding_matches_tiktoken(spark, sample_corpus, library_encode):
    def expected_digests(doc_id: int, text: str) -> tuple:
        token_ids = library_encode(text)
        hashes = (
            hashlib.sha256(value.encode())
            for value in (" ".join(map(str, token_ids)), text)
        )
        return doc_id, len(token_ids), *(digest.hexdigest() for digest in hashes)

    rows = tuples(
        run_duckdb_query(sample_corpus, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    assert sorted(tuples(token_digests(spark, sample_corpus))) == [
        expected_digests(*row) for row in rows
    ]


def test_edge_cases_and_long_pre_tokens_round_trip(spark, vocabulary, library_encode):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        "a" * 50_001,
        " " * 20_000 + "x",
        "<|endoftext|>",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (None, "same"), (None, "same")])
    )
    rows = collect_records(bpe.tokenize(docs, vocabulary))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["token_ids"] == library_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        assert (row["n_tokens"], row["both"]) == (len(row["token_ids"]), "mine")


@given(st.lists(st.text(max_size=40), min_size=1, max_size=6))
@settings(deadline=None, derandomize=True)
def test_arbitrary_unicode_encoding_matches_tiktoken(vocabulary, library_encode, texts):
    assert bpe._Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(library_encode, texts)
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
)
@settings(deadline=None, max_examples=400)
def test_merges_lowest_rank_then_leftmost_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 3 * index for index, token in enumerate(tokens)
    }
    actual = bpe._Encoder(bpe.Vocabulary(ranks))(pa.array(texts)).to_pylist()
    assert actual == [reference_bpe_encode(text.encode(), ranks) for text in texts]


def test_pre_token_caching_and_eviction_preserve_token_ids(
    vocabulary, library_encode, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 2_000)
    encoder = bpe._Encoder(vocabulary)
    rng = random.Random(2)
    for text in (random_text(rng, 80) for _ in range(10)):
        assert encoder(pa.array([text])).to_pylist() == [library_encode(text)]


def test_rank_queue_pops_whole_buckets_in_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4_096, 64]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [1, 4])
    queue.push(np.array([0]), np.array([9]))
    assert [queue.pop()[0] for _ in range(3)] == [0, 4_096, 299_999] and not queue


def test_encode_and_decode_work_standalone(spark, vocabulary):
    round_trip = bpe.decode(bpe.encode("text", vocabulary), vocabulary)
    assert tuples(documents(spark, ["héllo"]).select(round_trip)) == [
        ("héllo".encode(),)
    ]
    ids_df = create_local_df(
        spark, [([],), (None,), ([5, None],), ([-1],), ([99_999],)], "ids array<int>"
    )
    assert tuples(ids_df.select(bpe.decode("ids", vocabulary))) == [
        (b"",),
        *[(None,)] * 4,
    ]


def test_tokenize_handles_empty_input(spark, vocabulary):
    assert collect_records(bpe.tokenize(documents(spark, []), vocabulary)) == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
