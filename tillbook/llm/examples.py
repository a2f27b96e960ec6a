"""Bounded, stratified sampling of labelled texts for classifier training."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, broadcast, col, get, lit, row_number

from tillbook.llm.expressions import coalesce_empty, deterministic_uniform
from tillbook.sources.scratch import stage

MAX_LABELS = 1_000


class TrainingSample(NamedTuple):
    """The sampled ``rows``, the sorted ``labels``, and per-label row ``counts`` before sampling.

    ``rows`` has the columns ``text``, ``label`` (an index into ``labels``) and ``draw`` (the
    document's 1-based row number within its label, in random order).
    """

    rows: DataFrame
    labels: list
    counts: list[int]


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> TrainingSample:
    """Sample the full text of at most ``per_label`` documents per label in (doc_id, label).

    Sampling depends only on the ids. Rows with a null id or label are dropped, duplicate rows are
    sampled once, and null text is treated as empty. Raises ``ValueError`` if there are more than
    ``MAX_LABELS`` distinct labels.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = sorted(labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")
    names = [row["label"] for row in label_counts]
    counts = [row["count"] for row in label_counts]

    label_index = (array_position(lit(names), col("label")) - 1).cast("int")
    # Downsample each label to about twice its quota first to keep the window partitions small.
    downsampled = labels.select("doc_id", label_index.alias("label")).filter(
        deterministic_uniform("doc_id") * get(lit(counts), "label") < 2 * per_label + 30
    )
    window = Window.partitionBy("label").orderBy(
        deterministic_uniform("doc_id"), "doc_id"
    )
    ranked = downsampled.distinct().withColumn("draw", row_number().over(window))
    sampled = broadcast(ranked.filter(col("draw") <= per_label))
    texts = docs.select("doc_id", coalesce_empty("text").alias("text")).join(
        sampled, "doc_id"
    )
    return TrainingSample(stage(texts.drop("doc_id").distinct()), names, counts)
