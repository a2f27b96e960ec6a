import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records, tuples
from tillbook.llm.documents import read
from tillbook.llm.jobs import quality_scores
from tillbook.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    score_documents,
)
from tillbook.sources.scratch import create_local_df

LABEL_SCHEMA = "doc_id bigint, label int"


def to_noisy_uppercase(text: str) -> str:
    # Generate synthetic spam.
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 60) if index % 4 else to_noisy_uppercase(random_text(rng, 60))
        for index in range(240)
    ]
    labels = [(index, int(index % 4 > 0)) for index in range(242)] + [
        (1, 1),
        (2, None),
        (None, 0),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]))
    return fit_classifier(
        docs,
        create_local_df(spark, labels, LABEL_SCHEMA),
        TrainingConfig(100, shard_size=40),
    )


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    labels_df = read(spark, sample_corpus, "labels")
    scores_df = quality_scores(spark, sample_corpus)
    held_out_rows = collect_records(
        scores_df.filter("held_out").join(labels_df, "doc_id")
    )
    assert np.mean([row["quality"] == row["predicted"] for row in held_out_rows]) > 0.95

    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(is_held_out.cast("int") - col("quality"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read(spark, sample_corpus).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(tuples(quality_scores(spark, str(tmp_path)))) == sorted(
        tuples(scores_df)
    )


def test_probabilities_match_softmax_of_mean_embedding(model):
    texts = ["a", "two words", random_text(random.Random(2), 20_000)]
    for text, actual in zip(texts, model.probabilities(pa.array(texts))):
        buckets = np.concatenate(
            [chunk for _, chunk in model.subwords(pa.array([text]))]
        )
        num_ngrams = sum(max(0, len(text) + 3 - size) for size in model.ngram_sizes)
        assert len(buckets) == 2 * len(text.split()) - 1 + num_ngrams
        exp_logits = np.exp(
            model.embeddings[buckets].mean(axis=0, dtype=float) @ model.output
            + model.bias
        )
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_edge_case_rows_get_valid_scores_and_long_texts_are_not_truncated(spark, model):
    clean_text = random_text(random.Random(3), 20_000)
    text_with_spam_suffix = f"{clean_text} {to_noisy_uppercase(clean_text) * 9}"
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, clean_text, *[(None, text_with_spam_suffix)] * 2]
        )
    )
    rows = collect_records(score_documents(docs, model))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert rows[0]["score"] == rows[1]["score"]
    assert [row["predicted"] for row in rows[-3:]] == [1, 0, 0]
    assert collect_records(score_documents(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 0)], 0.0), ([(0, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["some text"])
    model = fit_classifier(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), TrainingConfig(epochs=1)
    )
    assert tuples(score_documents(docs, model).select("score")) == [(score,)]
