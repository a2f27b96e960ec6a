"""Quality rules: reject documents whose statistics are far from those of their language and source.

Fixed thresholds suit one kind of text only. Here each group of documents sets its own standard, and
a document is judged by all its statistics together. Only built-in functions are used, and the texts
are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    lit,
    log,
    sqrt,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from tillbook.llm.robust_distances import add_robust_distances
from tillbook.llm.text_statistics import text_statistics
from tillbook.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Added to the whole of a share, so that one odd word in a very short text does not count for much.
_PADDING_WORDS, _PADDING_CHARS = 20, 100


def evaluate_document_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    support: float = 0.6,
    max_distance: float = 13.0,
) -> DataFrame:
    """Return ``doc_id``, the counts of ``text_statistics`` and a verdict for every row.

    ``base_failed`` marks texts that are too short or too repetitive, which null and empty ones are.
    They take no part in the estimates. The others get their Mahalanobis ``distance`` from their
    group's robust estimate, and are ``kept`` up to ``max_distance``. The default lies far beyond
    the normal distribution's tail, because the statistics of short texts scatter that widely.

    A null language or source is a group like any other, and a group's only document is kept. Every
    row is judged and counts once, whatever its id; equal texts of a group get equal verdicts.
    """
    group = xxhash64(to_json(struct(lit(0), *group_by))).alias("group")
    counted = text_statistics(docs, "doc_id", group)
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    counted = stage(counted).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )

    coordinates, floors = zip(*_build_features())
    points = counted.filter(~col("base_failed")).withColumns(
        {"id": col("doc_id")}
        | {f"x{axis}": value for axis, value in enumerate(coordinates)}
    )
    measured = add_robust_distances(points, floors, support)
    measured = measured.select(*counted.columns, sqrt("distance").alias("distance"))
    everything = measured.unionByName(
        counted.filter("base_failed"), allowMissingColumns=True
    )
    near = col("distance") <= max_distance
    return everything.drop("group").withColumn("kept", coalesce(near, lit(False)))


def _build_features() -> list[tuple[Column, float]]:
    """The statistics, transformed towards normality, each with the least spread to assume."""

    def share(part: str, whole: str, padding: int) -> Column:
        return asin(sqrt(col(part) / (col(whole) + padding)))

    return [
        (log(try_divide("word_chars", "n_words")), 0.04),
        (share("n_symbols", "word_chars", _PADDING_CHARS), 0.015),
        (share("n_upper", "word_chars", _PADDING_CHARS), 0.02),
        (share("n_non_letters", "word_chars", _PADDING_CHARS), 0.03),
        (share("n_dup_lines", "n_words", _PADDING_WORDS), 0.02),
        (share("n_repeat_words", "n_words", _PADDING_WORDS), 0.06),
    ]
