"""Split texts into segments so that identical byte windows can be shuffled to the same shard.

A window's anchor (minimizer) is the minimum hash of its fixed-length substrings. Identical windows
have the same anchor regardless of position. Adjacent windows usually share an anchor, and each such
run forms a segment (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.batches import (
    byte_lengths,
    combine,
    flatten_bytes,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    iter_batch_slices,
)
from tillbook.llm.documents import JOIN_KEY

PIECE_KEY = [*JOIN_KEY, "origin"]

_SEGMENT_SCHEMA = (
    "id bigint, tag bigint, origin int, start int, size int, anchor bigint, recurs boolean, "
    "digest_high bigint, digest_low bigint"
)
# Number of bytes hashed at a time. Keeps the working arrays in the CPU cache for any text size.
_STRIDE = 1 << 16


def split_into_segments(
    chunks_df: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Return segment metadata for text chunks, without the bytes. Each window is in one segment.

    A chunk holds a document's ``bytes`` starting at offset ``origin``. Each segment has its ``start``
    offset in the document, its ``size``, its ``anchor``, a SHA-256 digest truncated to 128 bits, and
    ``recurs``, which is false if the windows within it are guaranteed to be distinct.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, content = byte_lengths(batch["bytes"]), flatten_bytes(
                batch["bytes"]
            )
            bounds = sizes_to_offsets(lengths)
            segments = [
                _compute_segments(
                    content, bounds, range(low, high), window_size, anchor_length
                )
                for rows in iter_batch_slices(lengths, _STRIDE)
                for low in range(
                    bounds[rows.start], bounds[rows.stop] - window_size + 1, _STRIDE
                )
                for high in [min(low + _STRIDE, bounds[rows.stop] - window_size + 1)]
            ]
            if not segments:
                continue
            starts, sizes, anchors, may_repeat = map(np.concatenate, zip(*segments))
            rows = np.searchsorted(bounds, starts, "right") - 1
            keys = batch.select(PIECE_KEY).take(rows)
            offsets = keys["origin"].to_numpy() + starts - bounds[rows]
            digests = _hash_segments(content, starts, sizes)
            segment_cols = {
                "start": offsets.astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "recurs": may_repeat,
                "digest_high": digests[0::2],
                "digest_low": digests[1::2],
            }
            yield pa.record_batch(dict(zip(PIECE_KEY, keys.columns)) | segment_cols)

    return chunks_df.select(*PIECE_KEY, "bytes").mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )


def _compute_segments(
    content: np.ndarray,
    bounds: np.ndarray,
    windows: range,
    window_size: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return segment starts, sizes, anchors and repeat flags for a range of window offsets."""
    hashes_per_window = window_size - anchor_length + 1
    byte_values = content[windows.start : windows.stop + window_size - 1].astype(
        np.uint64
    )
    hashes = _reduce_sliding_windows(combine, byte_values + np.uint64(1), anchor_length)
    anchors = _reduce_sliding_windows(np.minimum, hashes, hashes_per_window)

    # Also split runs at the start of each chunk and where windows begin to extend past its end.
    is_start = is_run_start(anchors)
    local_bounds = bounds[
        slice(*np.searchsorted(bounds, [windows.start, windows.stop + window_size]))
    ]
    breaks = (
        np.concatenate([local_bounds, local_bounds - window_size + 1]) - windows.start
    )
    is_start[breaks[(breaks >= 0) & (breaks < len(windows))]] = True
    # In periodic text an anchor can persist indefinitely, so cap the run length.
    starts = np.flatnonzero(is_start)
    max_run_length = 2 * hashes_per_window
    num_splits = (np.diff(starts, append=len(windows)) - 1) // max_run_length
    is_start[
        np.repeat(starts, num_splits)
        + max_run_length * concat_ranges(np.ones_like(num_splits), num_splits)
    ] = True

    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(windows)) + window_size - 1
    # A window can only repeat within a segment if the anchor re-enters at the window's right edge.
    may_repeat = np.logical_or.reduceat(
        (hashes[hashes_per_window - 1 :] == anchors) & ~is_start, starts
    )
    anchors = anchors[starts]
    starts = starts + windows.start
    in_bounds = starts + sizes <= bounds[np.searchsorted(bounds, starts, "right")]
    return (
        starts[in_bounds],
        sizes[in_bounds],
        anchors[in_bounds],
        may_repeat[in_bounds],
    )


def _reduce_sliding_windows(
    reduce_fn: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_segments(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    view = memoryview(content)
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    return np.frombuffer(
        b"".join(sha256(view[a:b]).digest()[:16] for a, b in spans), "<i8"
    )
