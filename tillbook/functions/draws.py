"""Deterministic random values derived from a seed, a stream name and a row id.

``rand`` depends on partitioning and row order. These hash-based values do not, so results are
the same across task retries and cluster sizes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class RandomSampler:
    """Per-row random sampler keyed on ``id_column``. Each ``stream`` name gives independent values."""

    seed: int
    id_column: str

    def fraction(self, stream: str) -> Column:
        """Sample uniformly from [0, 1)."""
        row_hash = xxhash64(
            lit(f"{self.seed}:{self.id_column}:{stream}"), self.id_column
        )
        return shiftrightunsigned(row_hash, 11) / float(2**53)

    def between(self, stream: str, low: float, high: float) -> Column:
        """Sample uniformly from [low, high)."""
        return self.fraction(stream) * (high - low) + low

    def rounded(self, stream: str, low: int, high: int) -> Column:
        """Round a uniform sample to the nearest integer, which makes both endpoints half as likely."""
        return rint(self.between(stream, low, high)).cast("bigint")

    def whole(self, stream: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from [low, high]."""
        return floor(self.between(stream, low, high + 1))

    def choice(self, stream: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a label according to the given probabilities."""
        fraction = self.fraction(stream)
        *labels, last_label = probabilities
        thresholds = zip(labels, accumulate(probabilities.values()))
        return coalesce(
            *(when(fraction < threshold, label) for label, threshold in thresholds),
            lit(last_label),
        )
