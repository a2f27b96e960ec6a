"""Fuzzy line deduplication across a corpus, using only built-in functions.

Each line is normalised to lowercase letters and digits, with single spaces between words. Two lines
are a candidate pair if the SimHashes of their distinct words are within a Hamming radius, found by a
join on pigeonhole blocks, or if they share an anchor (see ``line_anchors``). SimHash finds lines with
nearly the same words, however repetitive; anchors find those whose word or character edits change the
SimHash too much. Candidates are linked if their normal forms are similar by edit distance. Only the
first occurrence in each connected component is kept.

Every line is normalised once. Each task shuffles one text per normal form and only hashes otherwise,
so a line that occurs a billion times is fingerprinted and compared once. Steps whose data is larger
than the text run in passes, and each step's scratch files are deleted once they are no longer needed.
"""

import string
from collections.abc import Callable
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    explode,
    floor,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillbook.llm.block_tables import BlockTables
from tillbook.llm.documents import JOIN_KEY, select_with_key, pack_rows, unpack_rows
from tillbook.llm.edit_distance import (
    max_allowed_edits,
    comparison_prefix,
    is_similar,
    may_be_similar,
)
from tillbook.llm.expressions import let
from tillbook.llm.line_anchors import find_anchor_candidates, find_unconnected_pairs
from tillbook.llm.passes import get_shuffle_budget, build_pass_filters
from tillbook.llm.shingle_votes import compute_simhash
from tillbook.operators.components import connected_components
from tillbook.operators.joins import many_to_many_join, lookup_join, union_all
from tillbook.session import preferring
from tillbook.sources.scratch import scratch_scope, stage

# Hash columns that identify a normal form.
_FORM_KEY = ["hash_high", "hash_low"]
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Matches any character other than a space, letter or digit, and everything up to the next word. Java
# matches explicitly listed characters much faster than Unicode categories.
_SEPARATOR_PATTERN = (
    f"[^{string.ascii_lowercase} ](?<![{_WORD_CHARS}])[^{_WORD_CHARS}]*"
)
# Up to this length, computing the edit distance is cheaper than checking bounds to avoid it.
_DIRECT_COMPARE_LENGTH = 120
# Above this length, those bounds accept a similar pair faster than its prefixes can be compared.
_PREFIX_LENGTH = 4_000
_SEARCH_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Scratch files are short-lived, and their cardinality is too high for dictionary encoding.
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # A megabyte of pairs can take minutes to compare, which is too much for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
# Comparison cost varies widely between pairs, so coalescing to one task per core causes stragglers.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def dedup_lines(docs: DataFrame, radius: int = 3, similarity: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from ``text``, keeping the first, and add ``n_removed_lines``.

    Lines are ordered by doc_id, then line number. Null ids sort last, and a hash of the text breaks
    ties between rows that share an id. Rows with the same id and text count as one document and get
    the same result. Lines without a letter or digit are always kept, null text stays null, and a text
    with every line removed becomes empty.
    """
    if not 0 < similarity < 1:
        raise ValueError("The similarity must be between 0 and 1.")
    with preferring(
        docs.sparkSession, _get_search_settings(docs.sparkSession)
    ), scratch_scope() as keep:
        duplicates = _find_duplicate_lines(docs, radius, similarity)
        removed_by_doc = keep(
            duplicates.groupBy(*JOIN_KEY).agg(collect_set("line_no").alias("removed"))
        )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    text = col("row.text")
    outputs = {
        "text": when(isnull("removed"), text).otherwise(
            let(split(text, "\n"), rebuild_text)
        ),
        "n_removed_lines": coalesce(array_size("removed"), lit(0)).cast("bigint"),
    }
    return unpack_rows(
        pack_rows(docs).join(removed_by_doc.hint("shuffle_hash"), JOIN_KEY, "left"),
        outputs,
    )


def _get_search_settings(spark: SparkSession) -> dict[str, str]:
    """Return the search's Spark settings, preferring hash joins when one side's partitions are small."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {
        **_SEARCH_SETTINGS,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }


def _find_duplicate_lines(docs: DataFrame, radius: int, similarity: float) -> DataFrame:
    """Return the document key and ``line_no`` of every line that is not the first in its component."""
    with scratch_scope() as keep:
        normalized = _normalize_lines(docs)
        # Staging makes the generated node ids stable. They are far cheaper to shuffle than ``place``.
        forms = keep(
            _aggregate_normal_forms(normalized).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        lines = keep(normalized.select("place", *_FORM_KEY))
    with scratch_scope() as keep:
        components = keep(
            _cluster_forms(forms.drop(*_FORM_KEY, "place", "count"), radius, similarity)
        )
    forms = forms.select(*_FORM_KEY, "node", "place", "count")
    duplicates = forms.join(components, "node", "left").filter(
        "count > 1 OR component IS NOT NULL"
    )
    duplicates = stage(
        duplicates.withColumn("component", coalesce("component", "node"))
    )
    first_seen = duplicates.groupBy("component").agg(F.min("place").alias("first"))
    first_seen = lookup_join(
        duplicates, first_seen, "component", spread_by="node"
    ).select(*_FORM_KEY, "first")
    occurrences = lookup_join(lines, first_seen, _FORM_KEY, spread_by="place")
    return occurrences.filter(col("place") != col("first")).select("place.*")


def _normalize_lines(docs: DataFrame) -> DataFrame:
    """Return the position (``place``), normalised ``text`` and hashes of each line containing a word."""
    lines = select_with_key(docs, split("text", "\n").alias("lines"))
    lines = lines.select(*JOIN_KEY, posexplode_outer("lines").alias("line_no", "line"))
    lines = lines.withColumn(
        "line", trim(regexp_replace(lower("line"), _SEPARATOR_PATTERN, " "))
    )
    has_extra_spaces = contains("line", lit("  "))
    text = when(has_extra_spaces, regexp_replace("line", "  +", " ")).otherwise(
        col("line")
    )
    lines = lines.select(
        struct("id", "line_no", "tag").alias("place"), text.alias("text")
    )
    hashes = {name: xxhash64(lit(seed), "text") for seed, name in enumerate(_FORM_KEY)}
    # Filter after staging; otherwise predicate pushdown would make Spark split each line twice.
    return stage(lines.withColumns({**hashes, "length": F.length("text")})).filter(
        "length > 0"
    )


def _aggregate_normal_forms(lines: DataFrame) -> DataFrame:
    """Return one row per normal form with its first ``place``, ``count`` and ``fingerprint``."""
    first = F.min(struct("place", "length", "text")).alias("first")
    forms = lines.groupBy(*_FORM_KEY).agg(first, count("*").alias("count"))
    hashes = transform(split("first.text", " "), lambda word: xxhash64(word))
    # Rows are already partitioned by form, so the SimHash aggregation needs no extra shuffle.
    return compute_simhash(
        forms.select(
            *_FORM_KEY, "count", "first.*", array_distinct(hashes).alias("hashes")
        )
    )


def _cluster_forms(forms: DataFrame, radius: int, similarity: float) -> DataFrame:
    """Return each linked form's ``component``, as if every SimHash or anchor candidate were compared.

    A few likely pairs per form connect nearly all of a large cluster. After that, only pairs from
    different components can change the result, and all of those are compared.
    """
    shuffle_budget = get_shuffle_budget(forms.agg(F.sum("length")).first()[0] or 0)
    with scratch_scope() as keep:
        fingerprints = stage(forms.groupBy("fingerprint").count())
        tables = BlockTables.sized_for(fingerprints.count(), radius)
        near_pairs = keep(tables.spanning_pairs(fingerprints))
        near_forms = keep(_filter_forms_with_neighbors(forms, fingerprints, near_pairs))
    anchor_pairs, large_buckets = find_anchor_candidates(
        forms, similarity, shuffle_budget
    )

    candidates = _find_likely_pairs(near_forms, near_pairs, similarity).unionByName(
        anchor_pairs
    )
    components = stage(
        connected_components(
            _verify_pairs(candidates, forms, similarity, shuffle_budget)
        ).drop("size")
    )

    nodes = near_forms.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    remaining = _find_remaining_pairs(stage(nodes), tables, similarity)
    remaining = remaining.unionByName(
        find_unconnected_pairs(
            large_buckets, forms, components, similarity, shuffle_budget
        )
    )
    new_edges = _verify_pairs(remaining, forms, similarity, shuffle_budget)
    if new_edges.isEmpty():
        return components
    return connected_components(
        new_edges.union(components.select("node", "component"))
    ).drop("size")


def _filter_forms_with_neighbors(
    forms: DataFrame, fingerprints: DataFrame, near_pairs: DataFrame
) -> DataFrame:
    """Return the forms that have another form within the radius, dropping the ``text`` column."""
    matched = near_pairs.selectExpr("explode(array(node, other)) AS fingerprint")
    matched = matched.union(
        fingerprints.filter("count > 1").select("fingerprint")
    ).distinct()
    return lookup_join(
        forms.drop("text"), matched, "fingerprint", "left_semi", spread_by="node"
    )


def _find_likely_pairs(
    forms: DataFrame, near_pairs: DataFrame, similarity: float
) -> DataFrame:
    """Pair each form with its fingerprint's leaders of similar length, and nearby fingerprints' leaders."""
    banded = forms.withColumn("band", floor(2 * F.log("length") / -log(similarity)))
    band_leaders = banded.groupBy("fingerprint", "band").agg(
        F.min("node").alias("other")
    )
    probes = banded.withColumn("band", explode(array("band", col("band") - 1)))
    band_pairs = lookup_join(
        probes, band_leaders, ["fingerprint", "band"], spread_by="node"
    )

    leaders = forms.groupBy("fingerprint").agg(
        F.min(struct("node", "length")).alias("first")
    )
    leader_pairs = near_pairs.toDF("a", "b")
    for side in "ab":
        joined = leader_pairs.withColumnRenamed(side, "fingerprint").join(
            leaders, "fingerprint"
        )
        leader_pairs = joined.drop("fingerprint").withColumnRenamed("first", side)
    leader_pairs = leader_pairs.select("a.node", "a.length", "b.node")
    return (
        band_pairs.select("node", "length", "other")
        .union(leader_pairs)
        .filter("node != other")
    )


def _find_remaining_pairs(
    nodes: DataFrame, tables: BlockTables, similarity: float
) -> DataFrame:
    """Return all pairs within the radius that are not yet connected and have compatible lengths."""
    nodes = nodes.select(
        struct("fingerprint", "component").alias("cell"), "node", "length"
    )
    cells = nodes.select("cell.*").distinct()
    pairs = stage(tables.near_pairs(cells, col("a.component") < col("b.component")))
    left = nodes.toDF("a", "node", "length")
    right = nodes.toDF("b", "other", "other_length")
    pairs = many_to_many_join(pairs, left, "a", spread_by=("b", "node"))
    pairs = many_to_many_join(pairs, right, "b", spread_by=("node", "other"))
    lengths = col("length"), col("other_length")
    candidates = pairs.filter(
        F.abs(lengths[0] - lengths[1]) <= max_allowed_edits(*lengths, similarity)
    )
    return candidates.select("node", "length", "other")


def _verify_pairs(
    pairs: DataFrame, forms: DataFrame, similarity: float, shuffle_budget: int
) -> DataFrame:
    """Return edges for the pairs (``node``, its ``length``, ``other``) that meet the similarity threshold.

    Most candidates are false positives that fail the prefix check, so few need full texts shuffled.
    """

    def is_match(left: Column, right: Column) -> Column:
        max_edits = max_allowed_edits(F.length(left), F.length(right), similarity)
        within_distance = call_function("levenshtein", left, right, max_edits) >= 0
        is_short = F.length(left) <= _DIRECT_COMPARE_LENGTH
        return when(is_short, within_distance).otherwise(
            is_similar(left, right, similarity)
        )

    length = col("length")
    with scratch_scope() as keep:
        pairs = stage(pairs.distinct())
        # Staging gives a known size, so a small node set is broadcast and the texts are not shuffled.
        nodes = stage(
            pairs.selectExpr("explode(array(node, other)) AS node").distinct()
        )
        texts = stage(
            forms.select("node", "text", "length").join(nodes, "node", "left_semi")
        )
        prefixes = texts.select(
            "node", comparison_prefix(col("text"), length, similarity)
        )
        prefix_check = partial(may_be_similar, similarity=similarity)
        prefix_bytes = 32 + length * min(2 * (1 - similarity), 1)
        candidates = _filter_pairs(
            pairs.filter(length <= _PREFIX_LENGTH),
            prefixes,
            prefix_check,
            prefix_bytes,
            shuffle_budget,
        )
        candidates = candidates.unionByName(pairs.filter(length > _PREFIX_LENGTH))
        edges = _filter_pairs(
            candidates, texts.drop("length"), is_match, 32 + length, shuffle_budget
        )
        return keep(edges.select("node", "other"))


def _filter_pairs(
    pairs: DataFrame,
    values: DataFrame,
    predicate: Callable[[Column, Column], Column],
    pair_bytes: Column,
    shuffle_budget: int,
) -> DataFrame:
    """Return the pairs whose two values satisfy ``predicate``, given ``values`` as (node, value) rows."""
    left_df = values.toDF("node", "left")
    right_df = values.toDF("other", "right")
    results = []
    condition = predicate(col("left"), col("right"))
    for pass_filter in build_pass_filters(pairs, pair_bytes, shuffle_budget, "node"):
        pass_pairs = pairs.filter(pass_filter)
        joined = lookup_join(
            pass_pairs, left_df.filter(pass_filter), "node", spread_by="other"
        )
        joined = lookup_join(
            joined, right_df, "other", spread_by="node", keys_like=pass_pairs
        )
        with preferring(pairs.sparkSession, _NO_COALESCE_SETTINGS):
            results.append(stage(joined.filter(condition).select(pairs.columns)))
    return union_all(results)
