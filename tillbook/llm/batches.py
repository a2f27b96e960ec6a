"""Array helpers for operators that process Arrow batches on the executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillbook.llm.expressions import coalesce_empty
from tillbook.session import apply_default_settings

# Each batch is copied several times off-heap, so the 64 MB default strains small executors.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Characters hashed per chunk. Keeps the working arrays in the CPU cache regardless of text length.
_STRIDE = 1 << 16


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    max_bytes: int = 1 << 20,
    max_rows: int = 4096,
) -> Column:
    """Apply ``func`` to whole texts as an Arrow UDF, in slices bounded by bytes and row count.

    Nulls are passed as empty strings, and invalid UTF-8 as the replacement character. Each task has
    its own copy of ``func``. Also sets the session's Arrow batch size if it is not configured.
    """
    apply_default_settings(SparkSession.active(), _SMALL_BATCH_CONF)

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(
                byte_lengths(texts), max_bytes, max_rows
            ):
                yield func(texts[row_slice])

    return map_batches(make_valid_utf8(coalesce_empty(text)))


def iter_batch_slices(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(rows_within_limit, max_rows or rows_within_limit))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings in the array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    hashes = first * np.uint64(0x9E3779B97F4A7C15)
    hashes += second
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every whitespace-delimited word, in order."""
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    word_ids = encoded.indices.to_numpy()
    is_nonempty = (byte_lengths(vocabulary) > 0)[word_ids]
    return (
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
        hashes[word_ids[is_nonempty]],
    )


def hash_char_ngrams(
    texts: pa.Array, ngram_sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and 32-bit hash of every character n-gram, in chunks.

    Each text is padded with a space at both ends, so that its first and last words produce the same
    n-grams as they would elsewhere in the text.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )
    for start in range(0, len(code_points), _STRIDE):
        chunk_slice = slice(start, start + _STRIDE + ngram_sizes[-1] - 1)
        chunk = code_points[chunk_slice]
        chunk_rows = row_indices[chunk_slice]
        hashes = np.full(min(len(chunk), _STRIDE), 0x811C9DC5, np.uint32)
        for size in range(1, ngram_sizes[-1] + 1):
            last_chars = chunk[size - 1 :][:_STRIDE]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            if size in ngram_sizes:
                start_rows = chunk_rows[: len(last_chars)]
                is_same_row = start_rows == chunk_rows[size - 1 :][:_STRIDE]
                yield start_rows[is_same_row], hashes[is_same_row]
