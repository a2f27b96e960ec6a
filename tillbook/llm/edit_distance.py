"""An exact edit similarity check, optimized for nearly identical strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    floor,
    greatest,
    instr,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    sqrt,
    startswith,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillbook.llm.expressions import let

_BISECTION_STEPS = [1 << bit for bit in range(29, -1, -1)]
# Strings with a common prefix this long are usually similar, so the prefix filter is skipped.
_ALIKE_START = 12
# Length of the anchor substrings used to align strings. These rarely recur nearby by chance.
_MARK = 8
# Force a segment boundary after this many unmatched anchors.
_MAX_MISSES = 4
# Up to this length the suffix filter is cheaper than the piecewise bound, so it runs first.
_TAIL_FIRST_LENGTH = 1_200


def max_allowed_edits(
    first_length: Column, second_length: Column, similarity: float
) -> Column:
    """Return the largest edit count for which 1 - edits / longer length >= ``similarity``."""
    return floor(greatest(first_length, second_length) * (1 - similarity) + 1e-9).cast(
        "int"
    )


def is_similar(first: Column, second: Column, similarity: float) -> Column:
    """Check whether the Levenshtein distance of two full strings is within ``max_allowed_edits``.

    The exact distance takes quadratic time, so it is only computed if two cheaper upper bounds
    exceed the limit and the suffix filter does not reject the pair. The common prefix and suffix
    are stripped first, since they cannot affect the distance.
    """
    max_edits = max_allowed_edits(F.length(first), F.length(second), similarity)

    def is_within_limit(pair: Column) -> Column:
        return call_function("levenshtein", pair[0], pair[1], max_edits) >= 0

    prefix_stripped = _strip_common_affix(array(first, second), F.left, F.right)
    stripped = _strip_common_affix(prefix_stripped, F.right, F.left)
    suffixes = (
        comparison_prefix(reverse(text), F.length(text), similarity)
        for text in (first, second)
    )
    is_candidate = let(
        array(*suffixes), lambda ends: may_be_similar(ends[0], ends[1], similarity)
    )
    # The anchor search looks further ahead than behind, so take anchors from the shorter string.
    in_order = F.length(first) <= F.length(second)
    by_length = when(in_order, array(first, second)).otherwise(array(second, first))
    check_suffix_first = F.length(first) <= _TAIL_FIRST_LENGTH
    return (
        when(_wordwise_distance(first, second) <= max_edits, True)
        .when(check_suffix_first & ~is_candidate, False)
        .when(
            let(by_length, lambda pair: _piecewise_within(pair[0], pair[1], max_edits)),
            True,
        )
        .when(~check_suffix_first & ~is_candidate, False)
        .otherwise(let(stripped, is_within_limit))
    )


def comparison_prefix(text: Column, length: Column, similarity: float) -> Column:
    """Return ``length`` and a prefix long enough for ``may_be_similar`` to reject unrelated texts.

    Unrelated texts need about seven edits per ten characters, so they exceed the limit early.
    """
    prefix_length = (1.6 * max_allowed_edits(length, length, similarity)).cast(
        "int"
    ) + 8
    return struct(F.left(text, prefix_length).alias("text"), length.alias("length"))


def may_be_similar(first: Column, second: Column, similarity: float) -> Column:
    """Prefilter two strings using the ``comparison_prefix`` of each, with no false negatives.

    Removing the same number of trailing characters from two strings never increases their distance.
    """
    trim_length = greatest(
        *(side["length"] - F.length(side["text"]) for side in (first, second))
    )
    prefixes = (
        F.left(side["text"], side["length"] - trim_length) for side in (first, second)
    )
    max_edits = max_allowed_edits(first["length"], second["length"], similarity)
    same_prefix = startswith(first["text"], F.left(second["text"], lit(_ALIKE_START)))
    # A threshold this close to the length prunes few DP cells, and Spark is faster without one.
    within_limit = call_function("levenshtein", *prefixes) <= max_edits
    return (F.abs(first["length"] - second["length"]) <= max_edits) & (
        same_prefix | within_limit
    )


def _wordwise_distance(first: Column, second: Column) -> Column:
    """Return an upper bound on the distance: the cost of replacing each word that differs in place."""

    def replacement_cost(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(
            greatest(F.length(left), F.length(right)) + 1
        )

    word_costs = zip_with(split(first, " "), split(second, " "), replacement_cost)
    return aggregate(word_costs, lit(0), lambda acc, x: acc + x)


def _piecewise_within(first: Column, second: Column, max_edits: Column) -> Column:
    """Whether the allowed edits do if both strings are cut into pieces, each edited by itself.

    Any cuts give an upper bound. It is tight because they are made where a short mark from the
    first string recurs in the second, so that an insertion or deletion costs only its own piece.
    """

    def advance(state: Column, stop: Column, other_stop: Column) -> Column:
        segment = substring(first, state.at + 1, stop - state.at)
        other_segment = substring(
            second, state.other_at + 1, other_stop - state.other_at
        )
        return _alignment_state(
            stop,
            other_stop,
            state.edits + let(array(segment, other_segment), _levenshtein_distance),
        )

    def align_segments(length: Column, limit: Column) -> Column:
        segment_size = sqrt(length).cast("int") + _MARK

        def split_at_anchor(state: Column, stop: Column) -> Column:
            span = stop - state.at
            anchor = substring(first, stop + 1, _MARK)
            ahead = substring(
                second, state.other_at + span + 1, limit - state.edits + _MARK
            )
            behind = substring(second, state.other_at + 1, span + _MARK)
            matches = array(
                instr(ahead, anchor), instr(reverse(behind), reverse(anchor))
            )

            def advance_to_nearest(ahead_pos: Column, behind_pos: Column) -> Column:
                use_behind = (behind_pos > 0) & (
                    (ahead_pos == 0) | (behind_pos < ahead_pos)
                )
                shift = (
                    when(use_behind, 1 - behind_pos)
                    .when(ahead_pos > 0, ahead_pos - 1)
                    .otherwise(0)
                )
                skip_split = (ahead_pos + behind_pos == 0) & (
                    span < _MAX_MISSES * segment_size
                )
                return when(skip_split, state).otherwise(
                    advance(state, stop, state.other_at + span + shift)
                )

            next_state = let(
                matches,
                lambda positions: advance_to_nearest(positions[0], positions[1]),
            )
            return when(state.edits > limit, state).otherwise(next_state)

        def finish(state: Column) -> Column:
            return (state.edits <= limit) & (
                advance(state, length, F.length(second)).edits <= limit
            )

        stops = sequence(lit(0), greatest(length - _MARK, lit(0)), segment_size)
        return aggregate(
            stops, _alignment_state(lit(0), lit(0), lit(0)), split_at_anchor, finish
        )

    return let(
        array(F.length(first), max_edits), lambda args: align_segments(args[0], args[1])
    )


def _alignment_state(offset: Column, other_offset: Column, edits: Column) -> Column:
    return struct(
        offset.alias("at"), other_offset.alias("other_at"), edits.alias("edits")
    )


def _levenshtein_distance(pair: Column) -> Column:
    return when(pair[0] == pair[1], 0).otherwise(levenshtein(pair[0], pair[1]))


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix of two strings, finding its length by binary search."""

    def trim(texts: Column, min_length: Column) -> Column:
        def extend_affix(affix_length: Column, step: Column) -> Column:
            candidate = affix_length + step
            matches = (candidate <= min_length) & (
                take_affix(texts[0], candidate) == take_affix(texts[1], candidate)
            )
            return when(matches, candidate).otherwise(affix_length)

        def drop_affix(affix_length: Column) -> Column:
            return transform(
                texts, lambda text: take_remainder(text, F.length(text) - affix_length)
            )

        return aggregate(lit(_BISECTION_STEPS), lit(0), extend_affix, drop_affix)

    def trim_pair(texts: Column) -> Column:
        return let(
            least(F.length(texts[0]), F.length(texts[1])), lambda n: trim(texts, n)
        )

    return let(pair, trim_pair)
