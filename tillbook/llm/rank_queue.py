"""A priority queue for small integer ranks whose operation cost is independent of queue size."""

from itertools import pairwise

import numpy as np

from tillbook.llm.batches import is_run_start

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank, indexed by a hierarchical bitmap.

    A bit in the lowest level is set when its bucket is non-empty, and a bit in a higher level is
    set when the 64-bit word below it is non-zero. Finding the minimum rank therefore takes one
    find-first-set per level: three for a vocabulary of up to 262,144 tokens.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or num_ranks > 1:
            num_ranks = -(-num_ranks // _WORD_BITS)
            self._levels.append([0] * num_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Negative ranks are ignored."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(is_run_start(ranks))
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), bounds):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:stop])
            elif rank >= 0:
                self._buckets[rank] = [positions[start:stop]]
                self._set(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._clear(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _set(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _clear(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
