"""Per-task suffix array index for finding long repeats in a bounded shard of byte strings.

Longest common prefix (LCP) values are derived from the Burrows-Wheeler transform in increasing
order (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform", 2013). The search stops at the minimum repeat length: adjacent
suffixes that are still unresolved by then share a prefix of at least that length.
"""

import numpy as np

from tillbook.llm.batches import is_run_start, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = (1 << _FIELD_BITS) - 1
TERMINATOR = 0


def find_repeat_starts(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions whose next ``min_length`` symbols also occur elsewhere.

    Every string in ``symbols`` must end in a ``TERMINATOR``, which never matches any symbol,
    including another terminator.
    """
    suffixes = build_suffix_array(symbols)
    has_min_lcp = build_lcp_array(symbols, suffixes, min_length) == min_length
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffixes] = has_min_lcp[:-1] | has_min_lcp[1:]
    return is_repeat


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols.")
    suffixes = np.argsort(symbols, kind="stable")
    ranks = np.empty(len(symbols), np.int32)
    rows = np.arange(len(symbols))
    tied = suffixes
    is_start = _is_bucket_start(symbols[suffixes])
    depth = 1
    while True:
        ranks[tied] = np.maximum.accumulate(rows * is_start)
        unresolved = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        if not len(unresolved):
            return suffixes
        rows, tied = rows[unresolved], tied[unresolved]
        keys = ranks[tied].astype(np.int64) << _FIELD_BITS | ranks[tied + depth]
        keys = np.sort(keys << _FIELD_BITS | tied)
        suffixes[rows] = tied = keys & MAX_SYMBOLS
        is_start = is_run_start(keys >> _FIELD_BITS)
        depth = 2 * depth


def build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at ``limit``, plus a trailing 0.

    The suffixes that share a prefix of n + 1 symbols form an interval. If no shorter prefix has an
    interval ending at the same index, the suffixes on either side of that boundary have an LCP of
    exactly n. Only those intervals are extended backward for the next level.
    """
    bwt = _RunLengthBWT(symbols[suffixes - 1])
    lcp = np.full(len(symbols) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    starts = np.flatnonzero(_is_bucket_start(symbols[suffixes]))
    stops = np.append(starts[1:], len(symbols))
    for length in range(limit):
        unresolved = np.flatnonzero(lcp[stops] == limit)
        if not len(unresolved):
            break
        lcp[stops[unresolved]] = length
        starts, stops = bwt.extend_backward(starts[unresolved], stops[unresolved])
    return lcp


def _is_bucket_start(first_symbols: np.ndarray) -> np.ndarray:
    return is_run_start(first_symbols) | (first_symbols == TERMINATOR)


class _RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray):
        is_start = is_run_start(bwt)
        self._run_at = np.cumsum(is_start) - 1
        self._starts = np.flatnonzero(is_start)
        self._stops = np.append(self._starts[1:], len(bwt))

        # LF mapping: a stable sort by symbol orders the runs like the suffixes one symbol longer.
        order = np.argsort(bwt[self._starts], kind="stable")
        run_lengths = (self._stops - self._starts)[order]
        new_symbol = is_run_start(bwt[self._starts[order]])
        self._shift, self._same_before, self._same_after = np.empty(
            (3, len(order)), np.int64
        )
        self._shift[order] = np.cumsum(run_lengths) - self._stops[order]
        self._same_before[order] = np.where(new_symbol, -1, np.roll(order, 1))
        self._same_after[order] = np.where(
            np.roll(new_symbol, -1), len(order), np.roll(order, -1)
        )

    def extend_backward(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Map disjoint intervals of strings w to the intervals of all strings cw that occur."""
        first_run = self._run_at[starts]
        last_run = self._run_at[stops - 1]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_ids = np.repeat(np.arange(len(starts)), counts)
        shifts = self._shift[runs]
        new_starts = np.maximum(starts[interval_ids], self._starts[runs]) + shifts
        new_stops = np.minimum(stops[interval_ids], self._stops[runs]) + shifts
        # A symbol's first run in an interval gives the new start and its last run the new stop.
        # The new intervals are also disjoint, so sorting starts and stops separately aligns them.
        return (
            np.sort(new_starts[self._same_before[runs] < first_run[interval_ids]]),
            np.sort(new_stops[self._same_after[runs] > last_run[interval_ids]]),
        )
