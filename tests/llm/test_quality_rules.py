import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_records
from tillbook.llm import robust_distances as robust
from tillbook.llm.documents import read
from tillbook.llm.jobs import quality_verdicts
from tillbook.llm.quality_rules import evaluate_document_quality
from tillbook.sources.scratch import create_local_df, stage

pytestmark = pytest.mark.usefixtures("built_ins_only")
POINT_SCHEMA = "id bigint, group bigint, x0 double, x1 double, x2 double"


def assert_counts_match_sql(verdicts_df, source: str) -> None:
    expected = run_duckdb_query(source, sql("text_statistics"))
    assert_same_rows(verdicts_df.select(expected.column_names), expected)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, sample_corpus
):
    verdicts_df = quality_verdicts(spark, sample_corpus)
    assert not uses_python_udf(verdicts_df)
    assert_counts_match_sql(verdicts_df, sample_corpus)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labeled_df = verdicts_df.filter("NOT base_failed").join(
        read(spark, sample_corpus, "labels"), "doc_id"
    )
    kept_by_label = {0: [], 1: []}
    for row in collect_records(labeled_df):
        kept_by_label[row["quality"]].append(row["kept"])
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.1


def test_counts_match_sql_for_edge_case_repetitive_and_long_texts(spark, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "<é> ", "\n"], k=size)) for size in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 5,
        "x " * 6,
        random_text(rng, 9_000) + " q r s t u" * 2,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_counts_match_sql(quality_verdicts(spark, str(tmp_path)), str(tmp_path))


def test_outliers_are_detected_per_language_and_source(spark, as_if_large):
    rng = random.Random(2)

    def make_tabular_text() -> str:
        return random_text(rng, 80).replace(" ", " | ")

    rows = [(index, random_text(rng, 80), "en", None) for index in range(60)]
    rows += [(index, make_tabular_text(), None, "en") for index in range(100, 120)]
    rows += [
        (-1, make_tabular_text(), "en", None),
        (-2, random_text(rng, 80), None, "en"),
        (-3, None),
    ]
    rows += [(None, make_tabular_text(), None, None), rows[0]]
    verdicts = collect_records(
        evaluate_document_quality(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(verdicts) == len(rows)
    assert {row["doc_id"] for row in verdicts if not row["kept"]} == {-1, -2, -3}


def test_distances_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1.0, 0.9, 0.2], [0.9, 1.0, 0.1], [0.2, 0.1, 2.0]])
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 2_000)
    # Multivariate outliers: each coordinate is in the normal range, but their combination is not.
    outliers = rng.multivariate_normal([7, -4, 0], covariance / 2, 1_000)
    points = np.vstack([inliers, outliers])
    points_df = stage(
        create_local_df(
            spark, [(i, 0, *row) for i, row in enumerate(points.tolist())], POINT_SCHEMA
        )
    )
    actual = (
        robust.add_robust_distances(points_df, [1e-3] * 3)
        .orderBy("id")
        .toArrow()["distance"]
        .to_numpy()
    )
    centred = points - inliers.mean(axis=0)
    expected = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(inliers.T)), centred
    )
    assert actual == pytest.approx(expected, rel=0.12, abs=0.1)


def test_concentration_steps_reach_minimum_covariance_determinant(spark):
    points = (
        np.random.default_rng(4).normal(size=(14, 3))
        * np.repeat([1, 30], [9, 5])[:, None]
    )
    min_log_det = min(
        np.linalg.slogdet(np.cov(np.transpose(subset), bias=True))[1]
        for subset in combinations(points, 9)
    )
    points_df = create_local_df(
        spark, [(i, 0, *row) for i, row in enumerate(points.tolist())], POINT_SCHEMA
    )
    builder = robust._MahalanobisSqlBuilder([1e-6] * 3, groups=1)
    estimates_df = builder.starting_estimates(points_df)
    for _ in range(3):
        estimates_df = builder.concentrate(points_df, estimates_df, support=0.6)
    assert min(
        row["log_det"] for row in collect_records(estimates_df)
    ) == pytest.approx(min_log_det)


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_empty_input_returns_empty_output(spark):
    assert evaluate_document_quality(documents(spark, [])).isEmpty()
