"""Candidate pair generation for similar lines via shared n-grams, using only built-in functions.

A small number of edits leaves many of a line's character n-grams unchanged and near their original
offset. An anchor is a fixed-width n-gram sampled by its hash, so two lines that share it both select
it. If a fraction s of the longer line's n-grams is unchanged, the pair is missed with a probability
of about exp(-s * ANCHORS_PER_LINE).

Many unrelated lines share a common phrase, whereas similar lines match throughout. For long lines, a
large bucket is therefore split by a second anchor from elsewhere in the line. This lowers recall for
pairs that share only frequent n-grams.

A line's anchors take more space than its text, so they are processed in passes over disjoint buckets,
sized by ``room``, the shuffle budget in bytes. The passes affect the cost but never the result.
"""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    encode,
    explode,
    explode_outer,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from tillbook.llm.edit_distance import max_allowed_edits
from tillbook.llm.passes import build_pass_filters
from tillbook.operators.joins import (
    SAMPLE_FRACTION,
    many_to_many_join,
    lookup_join,
    union_all,
)
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import scratch_scope, stage

ANCHORS_PER_LINE = 24
# Each tier is the min and max length of a pair's longer line, the anchor width, and the min gap between
# two anchors that split a bucket. Longer lines keep longer n-grams intact and share more short ones by
# chance. A single phrase can cover most of a short line, so buckets of short lines are never split.
_LENGTH_TIERS = [
    (1, 5, 3, 0),
    (6, 14, 4, 0),
    (15, 24, 6, 0),
    (25, 44, 8, 0),
    (45, 79, 10, 0),
    (80, 159, 12, 32),
    (160, 399, 14, 48),
    (400, 2**31 - 1, 16, 64),
]
_MAX_SMALL_BUCKET_SIZE = 8
# Only anchors in the same hash class are combined, which limits the combinations per line.
_NUM_ANCHOR_CLASSES = 3
# Lines up to this length collide so often that they are compared directly in the bucket join.
_MAX_SHORT_LINE_LENGTH = 79
_ANCHOR_BYTES = 20
# A tier's buckets are hashed into this many slots, which are then assigned to passes.
_NUM_ANCHOR_SLOTS = 1024


def find_anchor_candidates(
    forms: DataFrame, similarity: float, room: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs of forms (``node``, ``text``, ``length``) and the large buckets.

    Pairs have columns ``node``, its ``length`` and ``other``. Small buckets yield all their pairs. Large
    ones pair each form only with the bucket leader, leaving the rest to ``find_unconnected_pairs``.
    """
    with scratch_scope() as keep:
        extractors = (
            partial(_extract_anchors, slots, similarity)
            for slots in _passes(forms, similarity, room)
        )
        pairs, large_buckets = _find_pairs_and_large_buckets(
            forms, extractors, similarity
        )
        split_pairs, split_buckets = _split_large_buckets(
            large_buckets.filter("gap > 0"), similarity, room
        )
        large_buckets = keep(
            large_buckets.filter("gap = 0").drop("gap").unionByName(split_buckets)
        )
        pass_filters = build_pass_filters(
            large_buckets, lit(2 * _ANCHOR_BYTES), room, "bucket"
        )
        leader_pairs = (
            _pair_with_bucket_leaders(large_buckets.filter(cond), similarity)
            for cond in pass_filters
        )
        return keep(union_all([pairs, split_pairs, *leader_pairs])), large_buckets


def find_unconnected_pairs(
    large_buckets: DataFrame,
    forms: DataFrame,
    components: DataFrame,
    similarity: float,
    room: int,
) -> DataFrame:
    """Return all candidate pairs that share a bucket but not a ``component`` in ``components``."""
    is_short = col("length") <= _MAX_SHORT_LINE_LENGTH
    nodes = forms.select("node", when(is_short, col("text")).alias("short"))
    nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    row_bytes = 2 * (_ANCHOR_BYTES + when(is_short, col("length")).otherwise(0))
    nodes = stage(nodes).hint("shuffle_hash")
    pair_dfs = []
    for pass_filter in build_pass_filters(large_buckets, row_bytes, room, "bucket"):
        with scratch_scope() as keep:
            anchors = stage(large_buckets.filter(pass_filter).join(nodes, "node"))
            pair_dfs.append(keep(_find_cross_component_pairs(anchors, similarity)))
    return union_all(pair_dfs)


def _passes(
    forms: DataFrame, similarity: float, room: int
) -> list[list[tuple[int, ...]]]:
    """Return the tiers for each pass, each with the first and last bucket slot to search.

    Every chunk of a tier rehashes all its lines, so a tier is split only above twice the budget.
    """
    num_anchors = least("length", lit(ANCHORS_PER_LINE))
    tier_filters = (
        _is_in_tier(lit(min_len), lit(max_len), similarity)
        for min_len, max_len, *_ in _LENGTH_TIERS
    )
    sizes = [
        size or 1
        for size in forms.agg(
            *(F.sum(when(cond, num_anchors)) for cond in tier_filters)
        ).first()
    ]
    passes = []
    capacity = 2 * room / _ANCHOR_BYTES
    remaining = 0
    for tier, size in zip(_LENGTH_TIERS, sizes):
        num_chunks = min(ceil(size / capacity), _NUM_ANCHOR_SLOTS)
        for start, stop in pairwise(
            _NUM_ANCHOR_SLOTS * i // num_chunks for i in range(num_chunks + 1)
        ):
            if size / num_chunks > remaining:
                passes.append([])
                remaining = capacity
            passes[-1].append((*tier, start, stop - 1))
            remaining -= size / num_chunks
    return passes


def _is_in_tier(min_len: Column, max_len: Column, similarity: float) -> Column:
    """Check whether a form, or a longer line similar to it, can have a length within the bounds."""
    length = col("length")
    return (length <= max_len) & (
        min_len - length <= max_allowed_edits(length, min_len, similarity)
    )


def _extract_anchors(
    lots: list[tuple[int, ...]], similarity: float, forms: DataFrame
) -> DataFrame:
    """Extract each form's anchors for its tiers, restricted to the slot ranges in ``lots``."""
    struct_template = (
        "struct({} AS least, {} AS most, {} AS width, {} AS gap, {} AS low, {} AS high)"
    )
    tiers_sql = ", ".join(struct_template.format(*tier) for tier in lots)
    tiered = forms.selectExpr("node", "length", "text", f"inline(array({tiers_sql}))")
    tiered = tiered.filter(_is_in_tier(col("least"), col("most"), similarity))
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning from the start of the line.
    padded = encode(concat(lit(" "), "text", lit(" ")), "UTF-32")
    tiered = tiered.withColumn("padded", padded)
    ngrams = tiered.selectExpr(
        "*", "explode_outer(sequence(0, greatest(length + 2 - width, 0))) AS at"
    )
    ngrams = ngrams.withColumn(
        "bucket", expr("xxhash64(substring(padded, 4 * at + 1, 4 * width))")
    )
    is_anchor = f"shiftrightunsigned(bucket, 33) * (length + 3 - width) < {ANCHORS_PER_LINE << 31}L"
    ngrams = ngrams.filter(
        f"{is_anchor} AND (bucket & {_NUM_ANCHOR_SLOTS - 1}) BETWEEN low AND high"
    )
    return ngrams.select("bucket", "node", "length", "at", "gap")


def _find_pairs_and_large_buckets(
    df: DataFrame,
    extractors: Iterable[Callable[[DataFrame], DataFrame]],
    similarity: float,
) -> tuple[DataFrame, DataFrame]:
    """Run one anchor extractor per pass and return small-bucket pairs and large-bucket anchors."""
    pair_dfs = []
    bucket_dfs = []
    sample = stage(df.sample(SAMPLE_FRACTION, seed=0).hint("rebalance"))
    for extract in extractors:
        with scratch_scope() as keep:
            is_hot = _is_hot_bucket(extract(sample))
            grouped = stage(_group_anchors_by_bucket(extract(df), is_hot, similarity))
            bucket_dfs.append(
                keep(grouped.filter("crowd IS NOT NULL").select("crowd.*"))
            )
            pair_dfs.append(
                keep(grouped.filter("pair IS NOT NULL").select("pair.*").distinct())
            )
    return union_all(pair_dfs), union_all(bucket_dfs)


def _is_hot_bucket(sample: DataFrame) -> Column:
    """Build a predicate for the largest buckets that exceed the size limit even in the sample."""
    large_buckets = (
        sample.groupBy("bucket").count().filter(col("count") > _MAX_SMALL_BUCKET_SIZE)
    )
    hot_buckets = large_buckets.orderBy(desc("count")).take(
        2 * get_shuffle_partitions(sample.sparkSession)
    )
    buckets_sql = ", ".join(f"{bucket}L" for bucket, _ in hot_buckets)
    return expr(f"bucket IN ({buckets_sql})") if buckets_sql else lit(False)


def _group_anchors_by_bucket(
    anchors: DataFrame, is_hot: Column, similarity: float
) -> DataFrame:
    """Emit small-bucket pairs as ``pair`` and large-bucket anchors as ``crowd`` in a single shuffle.

    Hot buckets are known to be large and need no count, so they are salted across all tasks.
    """
    window = Window.partitionBy("spot")
    is_large = is_hot | (col("count") > _MAX_SMALL_BUCKET_SIZE)
    packed = _pack_anchors(anchors, is_hot)
    counted = _unpack_anchors(
        packed.withColumn("count", count("*").over(window)), is_hot
    )
    members = collect_list(when(~is_large, _anchor_struct())).over(window)
    shared = counted.filter(is_hot | (col("count") > 1)).withColumn("holders", members)
    exploded = shared.withColumn("b", explode_outer("holders")).withColumn(
        "a", _anchor_struct()
    )
    candidates = exploded.filter(
        is_large | (expr("a.node > b.node") & _anchors_can_align(similarity))
    )
    return candidates.select(
        when(is_large, struct(*anchors.columns)).alias("crowd"),
        when(~is_large, struct("node", "length", col("b.node").alias("other"))).alias(
            "pair"
        ),
    )


def _pack_anchors(anchors: DataFrame, is_hot: Column) -> DataFrame:
    """Pack anchors into fewer columns, since shuffling and sorting cost more than extracting them.

    ``spot`` is the partition key: the bucket, salted with the node hash if the bucket is hot.
    """
    partition_key = when(is_hot, expr("bucket ^ xxhash64(node)")).otherwise(
        col("bucket")
    )
    position = expr("shiftleft(bigint(length), 32) | at")
    return anchors.withColumns({"spot": partition_key, "place": position}).drop(
        "bucket", "length", "at"
    )


def _unpack_anchors(packed: DataFrame, is_hot: Column) -> DataFrame:
    """Restore the ``bucket``, ``length`` and ``at`` columns of packed anchors."""
    position_exprs = (
        "int(shiftright(place, 32)) AS length",
        f"int(place & {2**32 - 1}L) AS at",
    )
    unsalted = packed.selectExpr(
        "*", "spot ^ xxhash64(node) AS bucket", *position_exprs
    )
    return unsalted.withColumn(
        "bucket", when(is_hot, col("bucket")).otherwise(col("spot"))
    )


def _split_large_buckets(
    large_buckets: DataFrame, similarity: float, room: int
) -> tuple[DataFrame, DataFrame]:
    """Split buckets by a second anchor and return the resulting pairs and remaining large buckets."""
    filters = build_pass_filters(large_buckets, lit(_ANCHOR_BYTES), room, "node")
    classes = union_all(
        _group_anchors_by_class(large_buckets.filter(cond)) for cond in filters
    )
    filters = build_pass_filters(
        classes, F.size("held") ** 2 * _ANCHOR_BYTES / 2, room, "a.bucket"
    )
    return _find_pairs_and_large_buckets(
        classes,
        (partial(_build_composite_anchors, cond) for cond in filters),
        similarity,
    )


def _build_composite_anchors(part: Column, classes: DataFrame) -> DataFrame:
    """Build one pass's buckets from anchor pairs of the same form and class at least ``gap`` apart."""
    first_anchors = classes.withColumn("a", explode("held")).filter(part)
    pairs = first_anchors.withColumn("b", explode("held")).filter(
        "b.last - a.first >= gap"
    )
    return pairs.selectExpr(
        "xxhash64(a.bucket, b.bucket) AS bucket", "node", "length", "a.first AS at"
    )


def _group_anchors_by_class(anchors: DataFrame) -> DataFrame:
    """Collect anchors and their min/max offsets into ``held`` for each form and class spanning ``gap``."""
    form_cols = ["node", "length", "gap"]
    offset_bounds = F.min("at").alias("first"), F.max("at").alias("last")
    distinct = (
        anchors.repartition("node").groupBy(*form_cols, "bucket").agg(*offset_bounds)
    )
    anchor_list = collect_list(struct("bucket", "first", "last")).alias("held")
    classes = distinct.groupBy(
        *form_cols, pmod("bucket", lit(_NUM_ANCHOR_CLASSES))
    ).agg(anchor_list)
    eligible = classes.filter("array_max(held.last) - array_min(held.first) >= gap")
    return stage(eligible.select(*form_cols, "held"))


def _pair_with_bucket_leaders(anchors: DataFrame, similarity: float) -> DataFrame:
    """Pair each form with the leader (smallest node) of each of its buckets, if their anchors align."""
    leaders = anchors.groupBy("bucket").agg(F.min(_anchor_struct()).alias("b"))
    members = anchors.select("bucket", _anchor_struct().alias("a"))
    pairs = lookup_join(members, leaders, "bucket", spread_by="a")
    return stage(_filter_alignable_pairs(pairs.filter("a.node != b.node"), similarity))


def _find_cross_component_pairs(anchors: DataFrame, similarity: float) -> DataFrame:
    # Every such pair has a node outside the bucket's largest component, so skip that one's self-join.
    sizes = anchors.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(max_by("component", "count").alias("largest"))
    outside_largest = lookup_join(anchors, stage(largest), "bucket", spread_by="node")
    outside_largest = stage(outside_largest.filter("component != largest"))
    left = outside_largest.select(
        "bucket", "largest", _anchor_struct("component", "short").alias("a")
    )
    right = anchors.select("bucket", _anchor_struct("component", "short").alias("b"))
    pairs = many_to_many_join(right, left, "bucket", spread_by=("b", "a"))
    pairs = pairs.filter("b.component = largest OR a.component < b.component")

    max_edits = max_allowed_edits(col("a.length"), col("b.length"), similarity)
    distance = call_function("levenshtein", col("a.short"), col("b.short"), max_edits)
    both_short = isnotnull("a.short") & isnotnull("b.short")
    return _filter_alignable_pairs(
        pairs, similarity, when(both_short, distance >= 0).otherwise(True)
    )


def _anchor_struct(*extra_cols: str) -> Column:
    return struct("node", "length", "at", *extra_cols)


def _anchors_can_align(similarity: float) -> Column:
    """Check whether anchors ``a`` and ``b`` can be aligned within the allowed edit distance."""
    min_edits = expr("abs(a.at - b.at) + abs((a.length - a.at) - (b.length - b.at))")
    return min_edits <= max_allowed_edits(col("a.length"), col("b.length"), similarity)


def _filter_alignable_pairs(
    pairs: DataFrame, similarity: float, wanted: Column | bool = True
) -> DataFrame:
    """Return the distinct node pairs whose anchors ``a`` and ``b`` align and that satisfy ``wanted``."""
    alignable = pairs.filter(
        when(~_anchors_can_align(similarity), False).otherwise(wanted)
    )
    return alignable.selectExpr(
        "a.node AS node", "a.length AS length", "b.node AS other"
    ).distinct()
