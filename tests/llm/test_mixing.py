import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_records, tuples
from tillbook.llm.documents import read
from tillbook.llm.domains import compute_domain_posteriors, fit_domain_model
from tillbook.llm.jobs import mixing_rates
from tillbook.llm.mixing import MixtureConfig, apply_mixture, fit_mixture

pytestmark = pytest.mark.usefixtures("built_ins_only")
DOMAIN_WEIGHTS = {"de": 3, "en": 4, "fr": 3}
SOURCE_WEIGHTS = {"books": 1, "news": 1, "web": 2}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [6, 2, 2], k=900)
    sources = rng.choices(["web", "news", "books", None], [14, 3, 2, 1], k=900)
    texts = [random_text(rng, rng.randint(1, 120), lang) for lang in languages]
    return documents(spark, zip(range(900), texts, languages, sources))


@pytest.fixture(scope="module")
def model(docs):
    return fit_domain_model(
        docs, docs.withColumnRenamed("lang", "label"), per_domain=100
    )


def test_posteriors_are_confident_for_monolingual_texts_and_soft_for_mixed_texts(
    spark, model
):
    rng = random.Random(2)
    mostly_french = random_text(rng, 2_000, "de") + " " + random_text(rng, 60_000, "fr")
    texts = [random_text(rng, 80, "de"), mostly_french, "sch ein eau oi", None]
    rows = collect_records(
        compute_domain_posteriors(documents(spark, texts), model).orderBy("doc_id")
    )
    german, french, mixed, empty = (row["posteriors"] for row in rows)
    assert model.domains == ["de", "en", "fr"]
    assert german[0] > 0.99 and french[2] > 0.99 and min(mixed[0], mixed[2]) > 0.15
    assert empty == pytest.approx(np.exp(model.log_priors))
    assert [row["n_tokens"] for row in rows] == [80, 62_000, 4, 0]


@pytest.mark.parametrize("max_rate, tokens", [(1.0, 12_000), (6.0, 70_000)])
def test_expected_tokens_match_domain_and_source_weights(docs, model, max_rate, tokens):
    config = MixtureConfig(
        DOMAIN_WEIGHTS, SOURCE_WEIGHTS, tokens=tokens, max_rate=max_rate
    )
    mixture = fit_mixture(docs, model, config)
    rows = collect_records(mixture.rates)
    assert all(0 <= row["rate"] <= max_rate for row in rows)
    memberships = [
        row["posteriors"] + [row["source"] == name for name in SOURCE_WEIGHTS]
        for row in rows
    ]
    expected_tokens = (
        np.array([row["rate"] * row["n_tokens"] for row in rows]) @ memberships
    )
    assert expected_tokens / tokens == pytest.approx(
        [0.3, 0.4, 0.3, 0.25, 0.25, 0.5], abs=1.1e-3
    )
    targets = collect_records(
        mixture.targets.filter("name IS NOT NULL").orderBy("kind", "name")
    )
    assert [target["expected"] for target in targets] == pytest.approx(expected_tokens)

    sampled_df = apply_mixture(docs, mixture)
    assert sampled_df.dtypes == docs.dtypes and not uses_python_udf(sampled_df)
    assert sum(
        len(row["text"].split()) for row in collect_records(sampled_df)
    ) == pytest.approx(tokens, rel=0.12)


def test_per_source_targets_are_met_with_many_skewed_sources(spark, model, as_if_large):
    rng = random.Random(3)
    doc_counts = {"hot": 150} | {f"site{i}": 1 + i % 4 for i in range(120)}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark, [(i, random_text(rng, 40), "en", name) for i, name in enumerate(sources)]
    )
    rates_df = fit_mixture(
        docs, model, MixtureConfig(flattening=0.5, tokens=6_000)
    ).rates
    actual = dict(
        tuples(rates_df.groupBy("source").agg(F.sum(col("rate") * col("n_tokens"))))
    )
    total_weight = sum(count**0.5 for count in doc_counts.values())
    expected = {
        name: 6_000 * count**0.5 / total_weight for name, count in doc_counts.items()
    }
    assert actual == pytest.approx(expected, rel=0.02)


def test_rare_source_does_not_shrink_mixture(spark, docs, model):
    def expected_tokens(df):
        return sum(
            row["rate"] * row["n_tokens"]
            for row in collect_records(fit_mixture(df, model).rates)
        )

    rare_source_df = documents(spark, [(900, "the thing", "en", "wbe")])
    assert expected_tokens(docs.union(rare_source_df)) == pytest.approx(
        expected_tokens(docs), rel=0.01
    )


def test_corpus_that_meets_targets_is_not_downsampled(docs, model):
    mixture = fit_mixture(docs, model, MixtureConfig(flattening=1))
    assert [row["rate"] for row in collect_records(mixture.rates)] == pytest.approx(
        [1.0] * 900
    )
    assert apply_mixture(docs, mixture).count() == 900


def test_mixture_is_downsampled_only_as_much_as_weights_require(spark, model, caplog):
    rng = random.Random(4)
    strata = (
        [("de", "books")] * 10
        + [("en", "books")] * 10
        + [("de", "web")] * 8
        + [("en", "web")] * 40
    )
    docs = documents(
        spark,
        [
            (i, random_text(rng, 100, stratum[0]), *stratum)
            for i, stratum in enumerate(strata)
        ],
    )
    # There is enough German text for a 3,600-token mixture, but a quarter of the mixture
    # must come from the 800 German web tokens.
    mixture = fit_mixture(
        docs, model, MixtureConfig({"de": 1, "en": 1}, {"books": 1, "web": 3})
    )
    total_tokens = sum(
        row["rate"] * row["n_tokens"] for row in collect_records(mixture.rates)
    )
    assert total_tokens == pytest.approx(3_200, rel=0.02)
    assert "misses a target" not in caplog.text


def test_conflicting_weights_do_not_shrink_mixture(spark, model, caplog):
    rng = random.Random(5)
    strata = [("de", "books"), ("en", "web")] * 10
    docs = documents(
        spark,
        [
            (i, random_text(rng, 100, stratum[0]), *stratum)
            for i, stratum in enumerate(strata)
        ],
    )
    mixture = fit_mixture(
        docs, model, MixtureConfig({"de": 4, "en": 1}, {"books": 1, "web": 4})
    )
    source_targets = collect_records(mixture.targets.filter("kind = 'source'"))
    assert sum(row["wanted"] for row in source_targets) == pytest.approx(
        1_250, rel=0.005
    )
    assert "misses a target" in caplog.text


def test_infeasible_targets_use_max_rate_and_are_logged(docs, model, caplog):
    mixture = fit_mixture(docs, model, MixtureConfig(tokens=10**7))
    assert {row["rate"] for row in collect_records(mixture.rates)} == {1.0}
    assert "misses a target" in caplog.text


def test_edge_case_rows_are_preserved_at_full_sampling_rate(spark, model):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "sch ein", None, None),
        (50, "eau", "fr", "a"),
        *[(50, "eau")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled_df = apply_mixture(
        docs, fit_mixture(docs, model, MixtureConfig(flattening=1, headroom=1))
    )
    assert sorted(collect_records(sampled_df), key=str) == sorted(
        collect_records(docs), key=str
    )


def test_handles_empty_documents_and_empty_labels(spark, docs, model):
    empty_df = documents(spark, [])
    assert apply_mixture(empty_df, fit_mixture(empty_df, model)).isEmpty()
    untrained_model = fit_domain_model(
        empty_df, empty_df.withColumnRenamed("lang", "label")
    )
    targets = collect_records(
        fit_mixture(
            docs, untrained_model, MixtureConfig(source_weights=SOURCE_WEIGHTS)
        ).targets
    )
    assert len(targets) == 4
    assert [t["expected"] for t in targets] == pytest.approx(
        [t["wanted"] for t in targets], abs=30
    )


def test_mixing_flattens_sample_corpus_domain_distribution(spark, sample_corpus):
    rows = collect_records(
        mixing_rates(spark, sample_corpus).join(
            read(spark, sample_corpus).drop("source"), "doc_id"
        )
    )
    top_domains = [max(row["domains"], key=lambda entry: entry[1])[0] for row in rows]
    assert (
        np.mean(
            [
                name in (row["lang"], "low_quality")
                for name, row in zip(top_domains, rows)
            ]
        )
        > 0.97
    )
    is_english = np.array([row["lang"] == "en" for row in rows])
    tokens, rates = (
        np.array([row[name] for row in rows]) for name in ("n_tokens", "rate")
    )
    assert (
        np.average(is_english, weights=tokens * rates)
        < np.average(is_english, weights=tokens) - 0.05
    )
