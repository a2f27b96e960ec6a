"""Byte-level BPE encoding and decoding, based on a merge rank file.

The bytes of a pre-token form a linked list. Each adjacent pair is pushed onto a priority queue,
keyed by the rank of the token it would merge into, and the lowest rank is merged first. Entries
invalidated by a neighbouring merge stay in the queue and are skipped when popped. Pre-tokens are
never rescanned, so a million-byte pre-token costs no more per byte than a single word.

Many distinct pre-tokens share one list and one queue, and each rank bucket is merged in a single
vectorized step. No shuffle is required.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Mapping
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, struct

from tillbook.llm.batches import (
    byte_lengths,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    is_run_start,
    iter_batch_slices,
)
from tillbook.llm.documents import unpack_rows
from tillbook.llm.rank_queue import RankQueue
from tillbook.sources.storage import read_text

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_SLICE_BYTES = 5 << 20
# A task clears its pre-token cache once the cached ids exceed this size (about 500,000 words).
_REMEMBERED_BYTES = 10 << 20
# Number of bytes merged, or ids decoded, per chunk.
_WORKING_SIZE = 1 << 20
_NO_MERGE = -1


class Vocabulary:
    """BPE tokens indexed by rank (also the token id), with a lookup table of pair merges."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        # The id after the last is a sentinel for pre-token boundaries and slots freed by a merge.
        self.byte_ids = np.array(
            [*(ranks[bytes([n])] for n in range(256)), self.size], np.int32
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(self.size)), pa.binary())
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()
        self.byte_merges = self.merged(self.byte_ids[:, None], self.byte_ids).astype(
            np.int32
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the rank of each pair's concatenation, or -1 if it is not in the vocabulary."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)


def read_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file with one base64 token and its rank per line. Executors do not need the file.

    ``path`` defaults to ``DEFAULT_RANK_FILE`` in the local directory given by ``TOKENIZER_DIR``.
    """
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
    )
    lines = filter(None, map(str.split, read_text(spark, path).splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text to token ids, without special tokens. Null or empty text gives []."""
    return map_texts(_Encoder(vocabulary), "array<int>", text, _SLICE_BYTES)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null for a null array or any null or unknown id."""

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary)

    return decode_batch(token_ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the round-tripped ``decoded`` bytes in a single pass.

    Rows are encoded independently, so null ids and duplicate rows do not affect the result. Null
    or empty text has no tokens and decodes to empty bytes.
    """
    encoder = _Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary)], ["ids", "decoded"]
        )

    result = map_texts(
        round_trip, "struct<ids: array<int>, decoded: binary>", "text", _SLICE_BYTES
    )
    outputs = {
        "token_ids": col("both.ids"),
        "n_tokens": size("both.ids").cast("bigint"),
        "decoded": col("both.decoded"),
    }
    return unpack_rows(
        docs.select(struct("*").alias("row"), result.alias("both")), outputs
    )


class _Encoder:
    """Encodes batches of texts, caching the token ids of each distinct pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._numbers: dict[str, int] | None = None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._numbers is None or self._ids.nbytes > _REMEMBERED_BYTES:
            self._numbers = defaultdict(count().__next__)
            self._ids = pa.array([], pa.list_(pa.int32()))
        split = regex.compile(self._vocabulary.pattern).findall
        get_index = self._numbers.__getitem__
        indices = [
            np.fromiter(map(get_index, split(text.as_py())), np.int32) for text in texts
        ]

        uncached = pa.array(islice(self._numbers, len(self._ids), None), pa.string())
        chunks = iter_batch_slices(byte_lengths(uncached), _WORKING_SIZE)
        merged = (_merge_pieces(uncached[chunk], self._vocabulary) for chunk in chunks)
        self._ids = pa.concat_arrays([self._ids, *merged])

        ids = self._ids.take(np.concatenate(indices))
        offsets = ids.offsets.take(sizes_to_offsets(list(map(len, indices))))
        return pa.ListArray.from_arrays(offsets, ids.values)


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    chunks = iter_batch_slices(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(), _WORKING_SIZE
    )
    return pa.concat_arrays(
        [_join_tokens(id_lists[chunk], vocabulary) for chunk in chunks]
    )


def _join_tokens(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, vocabulary.size))
    tokens = vocabulary.tokens.take(pc.if_else(in_range, ids, None))
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _merge_pieces(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each pre-token's ids, merging the lowest-ranked pair first (leftmost on ties)."""
    sentinel = vocabulary.size
    offsets = sizes_to_offsets(byte_lengths(pre_tokens))
    content = np.insert(flatten_bytes(pre_tokens).astype(np.int16), offsets, 256)
    tokens = vocabulary.byte_ids[content]
    slots = np.arange(len(content), dtype=np.int32)
    preceding, following = slots - 1, slots + 1
    pair_ranks = vocabulary.byte_merges[content, np.roll(content, -1)]
    queue = RankQueue(vocabulary.size)
    queue.push(pair_ranks, slots)

    while queue:
        rank, bucket = queue.pop()
        valid = np.sort(bucket[pair_ranks[bucket] == rank])
        if not len(valid):
            continue
        left = _drop_overlapping_pairs(valid[is_run_start(valid)], following)
        if len(left) > 1:
            neighbours = tokens[preceding[left]], tokens[following[following[left]]]
            if (num_safe := _count_safe_merges(vocabulary, rank, *neighbours)) < len(
                left
            ):
                left = left[:num_safe]
                queue.push(pair_ranks[valid], valid)
        right = following[left]
        tokens[left], tokens[right], pair_ranks[right] = rank, sentinel, _NO_MERGE
        following[left] = following[right]
        preceding[following[left]] = left
        changed = np.concatenate([preceding[left], left])
        pair_ranks[changed] = vocabulary.merged(
            tokens[changed], tokens[following[changed]]
        )
        queue.push(pair_ranks[changed], changed)

    is_token = tokens != sentinel
    id_offsets = np.cumsum(is_token)[offsets + np.arange(len(offsets))]
    return pa.ListArray.from_arrays(id_offsets, tokens[is_token].astype(np.int32))


def _drop_overlapping_pairs(left: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of sorted overlapping pairs ("aaaaa")."""
    overlaps = following[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    index = np.arange(len(left))
    run_starts = np.maximum.accumulate(
        np.where(np.insert(overlaps, 0, False), 0, index)
    )
    return left[(index - run_starts) % 2 == 0]


def _count_safe_merges(
    vocabulary: Vocabulary, rank: int, before: np.ndarray, after: np.ndarray
) -> int:
    """Count a bucket's merges up to and including the first that enables a lower-ranked merge.

    All merges are safe if the ranks are in training order, but rank files do not guarantee that.
    """
    new_ranks = np.stack(
        [vocabulary.merged(before, rank), vocabulary.merged(rank, after)]
    )
    has_lower_rank = ((new_ranks != _NO_MERGE) & (new_ranks < rank)).any(axis=0)
    if _NO_MERGE < vocabulary.merged(rank, rank) < rank:
        return 1
    return (
        int(has_lower_rank.argmax()) + 1
        if has_lower_rank.any()
        else len(has_lower_rank)
    )
