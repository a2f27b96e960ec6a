"""A naive Bayes classifier of documents into domains, from built-in functions only."""

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    get,
    lit,
    pmod,
    posexplode_outer,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.examples import sample_training_examples
from tillbook.llm.expressions import let, words
from tillbook.sources.scratch import stage

# Words are hashed to this many buckets, which bounds the model whatever the vocabulary.
WORD_BUCKETS = 1 << 15
MAX_DOMAINS = 64
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """The ``domains``, their priors, and per word bucket its log likelihood in each of them."""

    domains: list[str]
    log_priors: list[float]
    likelihoods: DataFrame


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, per_domain: int = 2_000
) -> DomainModel:
    """Learn the ``label`` of (doc_id, label) from at most ``per_domain`` documents of each.

    Labels that are null teach nothing, and without any the model has no domains.
    """
    named = labels.withColumn("label", col("label").cast("string"))
    examples = sample_training_examples(docs, named, per_domain)
    domains = range(len(examples.labels))
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"There can be at most {MAX_DOMAINS} domains.")
    per_bucket = array(*(count_if(col("label") == domain) for domain in domains))
    buckets = (
        _explode_word_buckets(examples.rows.select("label", "text"))
        .dropna()
        .groupBy("bucket")
    )
    counts = stage(
        buckets.agg(F.count("*").alias("n"), per_bucket.cast("array<long>").alias("of"))
    )
    pooled, *totals = counts.agg(
        F.sum("n"), *(F.sum(get("of", d)) for d in domains)
    ).first()

    # Each domain is smoothed towards the pooled sample, so unseen words favour none of them.
    background = SMOOTHING * col("n") / (pooled or 1)
    likelihoods = (
        F.log((1 - SMOOTHING) * get("of", domain) / (total or 1) + background).alias(
            f"in{domain}"
        )
        for domain, total in zip(domains, totals)
    )
    priors = [log(count / sum(examples.counts)) for count in examples.counts]
    return DomainModel(examples.labels, priors, counts.select("bucket", *likelihoods))


def compute_domain_posteriors(rows: DataFrame, model: DomainModel) -> DataFrame:
    """Replace ``text`` by its number of words, ``n_tokens``, and the domains' ``posteriors``.

    The other columns must identify the text; rows that are equal in them come out once, with their
    number as ``n_rows``. A text that is null or has no known word gets the priors.

    The words of a text are far from independent, so its evidence is taken to grow with the square
    root of their number. That keeps memberships soft for texts that mix domains.
    """
    keys = [name for name in rows.columns if name != "text"]
    domains = range(len(model.domains))
    evidence = (
        _explode_word_buckets(rows)
        .join(broadcast(model.likelihoods), "bucket", "left")
        .groupBy(*keys)
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
            F.count("position").alias("n_words"),
            *(F.sum(f"in{domain}").alias(f"in{domain}") for domain in domains),
        )
    )
    damping = sqrt(col("n_words") * col("n_rows"))
    logits = array(
        *(
            coalesce(try_divide(f"in{domain}", damping), lit(0.0)) + prior
            for domain, prior in enumerate(model.log_priors)
        )
    ).cast("array<double>")
    odds = let(
        logits, lambda every: transform(every, lambda one: exp(one - array_max(every)))
    )
    total = aggregate("odds", lit(0.0), lambda so_far, one: so_far + one)
    return evidence.withColumn("odds", odds).select(
        *keys,
        "n_rows",
        expr("n_words DIV n_rows").alias("n_tokens"),
        let(total, lambda whole: transform("odds", lambda one: one / whole)).alias(
            "posteriors"
        ),
    )


def _explode_word_buckets(rows: DataFrame) -> DataFrame:
    """A row per word with its ``position`` and ``bucket``, or one with nulls for no words."""
    others = [name for name in rows.columns if name != "text"]
    each = rows.select(
        *others, posexplode_outer(words("text")).alias("position", "word")
    )
    bucket = when(col("word").isNotNull(), pmod(xxhash64("word"), WORD_BUCKETS))
    return each.select(*others, "position", bucket.alias("bucket"))
