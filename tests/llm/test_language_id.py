import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records, tuples
from tillbook.llm.documents import read
from tillbook.llm.examples import sample_training_examples
from tillbook.llm.jobs import document_languages
from tillbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(1)
    languages = enumerate(list(SYLLABLES) * 15)
    return [
        (index, random_text(rng, rng.randint(3, 90), lang), lang)
        for index, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    invalid_rows = [
        (None, "text", "en"),
        (100, None, "de"),
        (101, "12", "fr"),
        (102, "text", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, labelled + invalid_rows + labelled[:2])
        )
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    docs = read(spark, sample_corpus)
    predictions_df = document_languages(spark, sample_corpus)
    held_out = collect_records(predictions_df.filter("held_out").join(docs, "doc_id"))
    assert np.mean([row["lang"] == row["lang_pred"] for row in held_out]) > 0.98

    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang"))).drop(
        "source"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(tuples(document_languages(spark, str(tmp_path)))) == sorted(
        tuples(predictions_df)
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, labelled, model
):
    def char_ngrams(text: str) -> set[str]:
        padded = f" {text} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    def kernel_matrix(texts: list[str]) -> np.ndarray:
        train_ngrams = [char_ngrams(row[1]) for row in labelled]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(char_ngrams, texts)
            ]
        )

    rng = random.Random(2)
    mixed_texts = [
        f"{random_text(rng, 30, 'de')} {random_text(rng, num_words, 'fr')}"
        for num_words in (1, 10, 30, 90)
    ]
    targets = [[row[2] == lang for lang in model.languages] for row in labelled]
    gram = kernel_matrix([row[1] for row in labelled]) + 1e-4 * len(labelled) * np.eye(
        len(labelled)
    )
    clipped_scores = np.maximum(
        kernel_matrix(mixed_texts) @ np.linalg.solve(gram, targets), 0
    )
    scores = model.classify(pa.array(mixed_texts)).field("score").to_numpy()
    ngram_vocabulary = set().union(*(char_ngrams(row[1]) for row in labelled))
    coverage = [
        len(ngrams & ngram_vocabulary) / len(ngrams)
        for ngrams in map(char_ngrams, mixed_texts)
    ]
    confidence = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
    assert (confidence < coverage).sum() >= 3
    assert scores == pytest.approx(np.minimum(confidence, coverage), abs=0.02)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = "1 " * 600_000 + random_text(random.Random(3), 80, "fr")
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, long_text), (None, long_text)])
    )
    rows = collect_records(identify_languages(docs, model))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["found"] == "mine"
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
    assert [row["lang_pred"] for row in rows if row["doc_id"] is None] == ["fr", "fr"]


def test_filter_by_language_returns_matching_rows_unchanged(spark, labelled, model):
    docs = with_conflicting_columns(
        documents(spark, [*labelled[:6], (50, None), (51, "42")])
    )
    assert collect_records(filter_by_language(docs, model)) == collect_records(docs)[:6]
    assert {
        row["lang"] for row in collect_records(filter_by_language(docs, model, ["de"]))
    } == {"de"}


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    predictions_df = identify_languages(documents(spark, ["some text"]), empty_model)
    assert tuples(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]
    assert collect_records(filter_by_language(documents(spark, []), empty_model)) == []


def test_training_sample_is_capped_per_label(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "'x' AS text", "id < 7 AS label"
    )
    examples = sample_training_examples(docs, docs, per_label=50)
    assert (examples.labels, examples.counts) == ([False, True], [2_993, 7])
    assert sorted(tuples(examples.rows.groupBy("label").count())) == [(0, 50), (1, 7)]
