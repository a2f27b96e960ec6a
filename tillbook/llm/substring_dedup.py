"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus.

A suffix array of the whole corpus does not fit on one machine, so it is sharded. Texts are split
into segments, each with an anchor that routes all of its possible matches to the same shard.
Segments with a unique anchor cannot match and are never shuffled, and duplicate segments are
indexed only once. A Burrows-Wheeler index then finds the repeated windows within each shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tillbook.llm.batches import (
    byte_lengths,
    flatten_bytes,
    sizes_to_offsets,
    is_run_start,
    iter_batch_slices,
)
from tillbook.llm.burrows_wheeler import MAX_SYMBOLS, TERMINATOR, find_repeat_starts
from tillbook.llm.documents import JOIN_KEY, select_with_key, pack_rows, unpack_rows
from tillbook.llm.expressions import let, coalesce_empty
from tillbook.llm.segments import PIECE_KEY, split_into_segments
from tillbook.operators.joins import lookup_join, union_all
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import stage

# If an anchor's distinct segments exceed this size, they are split again using longer anchors.
MAX_ANCHOR_BYTES = MAX_SYMBOLS
# Small anchor groups share an index of about this size, which fits in the CPU cache.
SHARD_BYTES = 1 << 19
MAX_MIN_LENGTH = 100_000

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs elsewhere.

    Texts are compared as UTF-8 bytes. Matches may overlap or lie in the same document but never
    cross document boundaries. All occurrences are removed, including the first. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (merged ranges, as ``start`` and exclusive ``stop``) and
    ``kept_bytes``, which is binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Every row
    counts as a separate document regardless of its id, so duplicate rows match each other.
    """
    if not 1 <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be between 1 and {MAX_MIN_LENGTH}.")
    bound_aggs = (
        sort_array(collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "stop")
    )
    doc_spans = stage(
        _find_repeated_spans(docs, min_length).groupBy(*JOIN_KEY).agg(*bound_aggs)
    )

    content = coalesce_empty("row.text").cast("binary")
    spans = _merged(coalesce("starts", array()), coalesce("stops", array()))
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    output_cols = {
        "n_bytes": length(content).cast("bigint"),
        "n_removed": n_removed.cast("bigint"),
        "removed_spans": col("spans"),
        "kept_bytes": let(
            content, lambda text_bytes: _remove_spans(text_bytes, col("spans"))
        ),
    }
    return unpack_rows(
        pack_rows(docs).join(doc_spans, JOIN_KEY, "left").withColumn("spans", spans),
        output_cols,
    )


def _find_repeated_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each document's repeated byte ranges (``start``, ``stop``). Ranges may overlap."""
    eligible_docs = docs.filter(octet_length("text") >= min_length)
    pieces = select_with_key(
        eligible_docs, lit(0).alias("origin"), col("text").cast("binary").alias("bytes")
    )
    span_dfs = []
    # Only identical windows share a window-length anchor, so the last pass always fits in an index.
    for anchor_length in sorted(
        {(min_length + 2) // 3, min_length - min_length // 25, min_length}
    ):
        segments = _filter_shared_anchors(
            stage(split_into_segments(pieces, min_length, anchor_length))
        )
        distinct_segments = _deduplicate_segments(segments)
        duplicate_digests = distinct_segments.filter(col("copies") > 1).select(
            _DIGEST_COLUMNS
        )
        duplicates = lookup_join(
            segments,
            duplicate_digests,
            _DIGEST_COLUMNS,
            "left_semi",
            spread_by=["id", "start"],
        )
        span_dfs.append(
            duplicates.selectExpr(*JOIN_KEY, "start", "start + size AS stop")
        )

        candidates = _extract_segment_bytes(
            _filter_ambiguous_anchors(distinct_segments), pieces
        )
        is_oversized = (col("anchor_bytes") > MAX_ANCHOR_BYTES) & lit(
            anchor_length < min_length
        )
        span_dfs.append(
            _find_repeats_by_shard(candidates.filter(~is_oversized), min_length)
        )
        pieces = candidates.filter(is_oversized)
        if pieces.isEmpty():
            break
    return union_all(span_dfs)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep the segments whose anchor occurs more than once."""
    occurrences = F.sum(1 + col("recurs").cast("int")).alias("occurrences")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    return stage(
        lookup_join(
            segments, shared_anchors, "anchor", "left_semi", spread_by=["id", "start"]
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with a location (``place``) and count (``copies``)."""
    first_location = F.min(struct(*PIECE_KEY, "start")).alias("place")
    by_digest = segments.groupBy(*_DIGEST_COLUMNS, "anchor", "size", "recurs")
    return stage(by_digest.agg(first_location, count("*").alias("copies")))


def _filter_ambiguous_anchors(distinct_segments: DataFrame) -> DataFrame:
    """Keep the segments of anchors that have at least one segment with no exact duplicate."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum(col("size") + 1).alias("anchor_bytes"),
        F.min("copies").alias("fewest_copies"),
    )
    return lookup_join(
        distinct_segments,
        anchor_stats.filter("fewest_copies = 1"),
        "anchor",
        spread_by=_DIGEST_COLUMNS,
    )


def _extract_segment_bytes(
    distinct_segments: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Extract each segment from its source piece as a new piece, joining each text only once."""
    segment_list = collect_list(struct("place.start", "size", "anchor", "anchor_bytes"))
    by_piece = distinct_segments.groupBy(
        *(col("place")[name].alias(name) for name in PIECE_KEY)
    )
    joined = pieces.select(*PIECE_KEY, "bytes").join(
        by_piece.agg(segment_list.alias("wanted")), PIECE_KEY
    )

    def extract_segment(segment: Column) -> Column:
        content = substring("bytes", segment.start - col("origin") + 1, segment.size)
        return struct(segment.start, segment.anchor, segment.anchor_bytes, content)

    columns = "origin", "anchor", "anchor_bytes", "bytes"
    return stage(
        joined.select(
            *JOIN_KEY, inline(transform("wanted", extract_segment)).alias(*columns)
        )
    )


def _find_repeats_by_shard(segments: DataFrame, min_length: int) -> DataFrame:
    """Index the segments shard by shard, and return the ranges that repeat within a shard."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            lengths = byte_lengths(shard["bytes"])
            symbols = flatten_bytes(shard["bytes"]).astype(np.uint16) + 1
            repeat_mask = find_repeat_starts(
                np.insert(symbols, np.cumsum(lengths), TERMINATOR), min_length
            )
            run_starts, run_stops = (
                np.flatnonzero(np.diff(repeat_mask, prepend=False)).reshape(-1, 2).T
            )
            offsets = sizes_to_offsets(lengths + 1)
            row_indices = np.searchsorted(offsets, run_starts, "right") - 1
            shift = shard["origin"].to_numpy()[row_indices] - offsets[row_indices]
            spans = shard.select(JOIN_KEY).take(row_indices)
            spans = spans.append_column(
                "start", pa.array(run_starts + shift, pa.int32())
            )
            yield spans.append_column(
                "stop", pa.array(run_stops + shift + min_length - 1, pa.int32())
            )

    return (
        segments.select(*PIECE_KEY, "anchor", "bytes")
        .repartition(get_shuffle_partitions(segments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "id bigint, tag bigint, start int, stop int")
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into shards, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(is_run_start(batch["anchor"].to_numpy()))
        group_sizes = np.add.reduceat(byte_lengths(batch["bytes"]) + 1, group_starts)
        bounds = np.append(group_starts, len(batch))
        shards = [
            batch[bounds[part.start] : bounds[part.stop]]
            for part in iter_batch_slices(group_sizes, SHARD_BYTES)
        ]
        # Carry over the last shard, since its last anchor may continue in the next batch.
        pending = [shards.pop()]
        yield from shards
    yield from pending


def _merged(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent ranges, given their independently sorted starts and stops."""

    def is_merged_start(start: Column, index: Column) -> Column:
        return coalesce(start > get(stops, index - 1), lit(True))

    def is_merged_stop(stop: Column, index: Column) -> Column:
        return coalesce(stop < get(starts, index + 1), lit(True))

    return arrays_zip(
        F.filter(starts, is_merged_start).alias("start"),
        F.filter(stops, is_merged_stop).alias("stop"),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside all spans, concatenated as strings, which Spark does not validate."""
    gaps = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], length(content)),
        lambda start, stop: substring(content, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
