"""Resampling a corpus to target mixture weights when domain membership is probabilistic.

Each domain and each source is a group. A document's membership is its classifier posterior for each
domain, and 1 for its source. At a given sampling rate, it adds rate * tokens * membership to each
group's expected tokens. The rates are fitted by projected gradient descent to minimise the sum over
all groups of (expected - wanted tokens) squared / available tokens.

Each step is one aggregation over a narrow table, with partial sums computed before the shuffle. Groups
also stay in a DataFrame, so there can be any number of sources. Only built-in functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    percentile,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillbook.llm.documents import JOIN_KEY, select_with_key, pack_rows, unpack_rows
from tillbook.llm.domains import DomainModel, compute_domain_posteriors
from tillbook.llm.expressions import clamp, deterministic_uniform
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

# A document's gradient is divided by its token count. The curvature is then 2 for shifting all rates
# together and about 1 for moving tokens between groups, so alternate a step size suited to each.
_STEP_SIZES = 0.95, 0.5
# Checkpoint the rates at this step interval. In between, they are recomputed from the last checkpoint.
_STEPS_PER_STAGE = 8
# Min and max fraction by which a mixture that misses its targets shrinks per iteration.
_SHRINK_BOUNDS = 0.01, 0.05

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and fit settings for a mixture. Tokens are whitespace-separated words.

    ``domain_weights`` and ``source_weights`` are relative, and omitted groups get zero weight. If
    unset, the natural shares are raised to the power ``flattening``, which upweights small groups. The
    smallest groups, together holding under ``stray_share`` of the tokens, are upweighted only as much
    as the next larger one; otherwise a single outlier document would determine the mixture size.

    Fitting stops when the total error over domains and the total error over sources are each at most
    ``tolerance`` as a fraction of the mixture, or after ``max_steps``. If ``tokens`` is unset, the size
    starts at ``headroom`` times the maximum the scarcest group can support with no document sampled
    more than ``max_rate`` times. It shrinks only while targets are missed and shrinking helps.
    """

    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str, float] | None = None
    flattening: float = 0.7
    stray_share: float = 0.01
    tokens: float | None = None
    max_rate: float = 1.0
    headroom: float = 1.0
    tolerance: float = 1e-3
    max_steps: int = 60


class Mixture(NamedTuple):
    """Fitted sampling rates and how well they meet the targets.

    ``rates`` has each document's ``n_tokens``, ``posteriors`` and ``rate``. ``targets`` has each
    group's ``kind`` (domain or source), ``name``, and its ``available``, ``wanted`` and ``expected``
    tokens.
    """

    rates: DataFrame
    targets: DataFrame


def fit_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Fit a sampling rate from 0 to ``max_rate`` for every document.

    Identical texts within a source get the same rate. Null is a valid source, but cannot be given an
    explicit weight. Null or empty texts have no tokens and use the prior as their memberships. Rows
    with the same id, text and source are all counted, and collapsed into one row with ``n_rows``.
    Weights for groups with no tokens are ignored, and unreachable targets are logged.
    """
    texts = select_with_key(
        docs, "doc_id", col("source").cast("string").alias("source"), "text"
    )
    doc_stats = stage(compute_domain_posteriors(texts, model))
    contributions = _compute_token_contributions(
        doc_stats.withColumn("rate", lit(1.0)), model.domains
    )
    groups = stage(
        contributions.groupBy("kind", "name").agg(F.sum("tokens").alias("available"))
    )
    domains = _add_target_shares(
        groups.filter("kind = 'domain'"), config.domain_weights, config
    )
    sources = _add_target_shares(
        groups.filter("kind = 'source'"), config.source_weights, config
    )
    groups = domains.union(sources)

    max_size, total_tokens = groups.selectExpr(
        "coalesce(min(try_divide(available, share)), 0)",
        "sum(if(kind = 'source', available, 0))",
    ).first()
    size = (
        config.headroom * config.max_rate * max_size
        if config.tokens is None
        else config.tokens
    )
    uniform_rate = lit(
        float(min(config.max_rate, size / total_tokens if total_tokens else 1))
    )
    initial_cols = {
        "wanted": size * col("share"),
        "expected": uniform_rate * col("available"),
    }
    doc_stats = doc_stats.withColumn("rate", uniform_rate)
    groups = groups.withColumns(initial_cols)
    mixture, error = _run_gradient_descent(
        doc_stats, groups, model.domains, config, size * config.tolerance
    )

    # The scarcest group's documents also belong to other groups, and may push those over target.
    while config.tokens is None and error > size * config.tolerance:
        shortfall = expr("max(1 - try_divide(expected, wanted))")
        scale = 1 - mixture.targets.select(clamp(shortfall, *_SHRINK_BOUNDS)).first()[0]
        groups = mixture.targets.withColumn("wanted", scale * col("wanted"))
        tolerance = scale * size * config.tolerance
        new_mixture, new_error = _run_gradient_descent(
            stage(mixture.rates), groups, model.domains, config, tolerance
        )
        # Conflicting weights give the same relative error at any size, so stop shrinking.
        if new_error > max(tolerance, scale * error * (1 - _SHRINK_BOUNDS[0])):
            break
        mixture = new_mixture
        error = new_error
        size = scale * size
    if error > size * config.tolerance:
        _log.warning("The mix misses a target, by %.0f tokens in all.", error)
    return mixture


def copies(seed: int = 0) -> Column:
    """Return the copy count for a ``Mixture.rates`` row by hash-based stochastic rounding of its rate."""
    return floor(col("rate") + deterministic_uniform(lit(seed), *JOIN_KEY)).cast("int")


def apply_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the documents the mixture was fitted on, emitting each row ``copies`` times."""
    copy_counts = mixture.rates.select(
        *JOIN_KEY, xxhash64("source").alias("of"), copies(seed).alias("n")
    )
    packed = pack_rows(docs).withColumn(
        "of", xxhash64(col("row.source").cast("string"))
    )
    joined = packed.join(copy_counts.filter("n > 0"), [*JOIN_KEY, "of"])
    return unpack_rows(joined.select("row", explode(sequence(lit(1), "n"))))


def _add_target_shares(
    groups: DataFrame, weights: Mapping[str, float] | None, config: MixtureConfig
) -> DataFrame:
    """Add each group's target ``share`` of the mixture. All groups must be of the same kind."""
    available = col("available")
    if weights is None:
        # Rounding limits the percentile's input to a few thousand distinct values.
        log_size = percentile(
            F.round(log(available), 2), config.stray_share, floor(available)
        )
        min_size = lit(groups.agg(exp(log_size)).first()[0] or 1.0)
        weight = available * greatest(available, min_size) ** (config.flattening - 1)
    elif min(weights.values(), default=0) < 0:
        raise ValueError("Weights cannot be negative.")
    else:
        names = lit(list(weights)).cast("array<string>")
        values = lit(list(map(float, weights.values()))).cast("array<double>")
        weight = try_element_at(map_from_arrays(names, values), "name")
    # Posteriors are never exactly zero, so a domain needs at least one token to count as present.
    weight = coalesce(when(available >= 1, weight), lit(0.0))
    return groups.withColumn(
        "share", weight / (groups.agg(F.sum(weight)).first()[0] or 1.0)
    )


def _run_gradient_descent(
    doc_stats: DataFrame,
    groups: DataFrame,
    domains: Sequence[str],
    config: MixtureConfig,
    tolerance: float,
) -> tuple[Mixture, float]:
    """Update the rates until the error is within ``tolerance`` tokens, progress stalls or steps run out.

    Returns the mixture and its remaining error in tokens.
    """
    rates = doc_stats
    residual = col("wanted") - col("expected")
    (error,) = _max_l1_norms(groups, residual)
    for step, step_size in zip(range(config.max_steps), cycle(_STEP_SIZES)):
        if error <= tolerance:
            break
        if step % _STEPS_PER_STAGE == 0:
            doc_stats = stage(rates) if step else doc_stats
            groups = groups.withColumn("moves", array().cast("array<double>"))
        update = step_size * residual / greatest("available", lit(1.0))
        groups = groups.withColumn("moves", array_append("moves", update))
        rates = _apply_gradient_steps(doc_stats, groups, domains, config.max_rate)
        groups = stage(
            _update_expected_tokens(
                groups, _compute_token_contributions(rates, domains)
            )
        )
        error, delta = _max_l1_norms(groups, residual, col("expected") - col("before"))
        if delta <= tolerance / 100:
            break
    return (
        Mixture(
            rates, groups.select("kind", "name", "available", "wanted", "expected")
        ),
        error,
    )


def _apply_gradient_steps(
    doc_stats: DataFrame, groups: DataFrame, domains: Sequence[str], max_rate: float
) -> DataFrame:
    """Apply the gradient steps in ``moves`` to the rates, clamping to [0, ``max_rate``] after each."""
    domain_updates = dict(
        groups.filter("kind = 'domain'").select("name", "moves").collect()
    )
    source_updates = groups.filter("kind = 'source'").select(
        xxhash64("name").alias("of"), "moves"
    )

    def apply_step(rate: Column, step: Column) -> Column:
        domain_terms = (
            col("posteriors")[i] * lit(domain_updates[name])[step]
            for i, name in enumerate(domains)
        )
        return clamp(sum(domain_terms, rate + col("moves")[step]), 0.0, float(max_rate))

    new_rate = aggregate(sequence(lit(0), F.size("moves") - 1), "rate", apply_step)
    keyed = doc_stats.withColumn("of", xxhash64("source"))
    joined = lookup_join(keyed, source_updates, "of", "left", spread_by=JOIN_KEY)
    return joined.withColumn("rate", new_rate).select(doc_stats.columns)


def _compute_token_contributions(
    doc_stats: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return the expected ``tokens`` each source contributes to its own group and to each domain."""
    tokens = col("rate") * col("n_rows") * col("n_tokens")

    def build_contribution(kind: str, name: Column, membership: Column) -> Column:
        token_sum = F.sum(tokens * membership).alias("tokens")
        return struct(lit(kind).alias("kind"), name.alias("name"), token_sum)

    source_agg = build_contribution("source", col("source"), lit(1.0))
    domain_aggs = (
        build_contribution("domain", lit(name), col("posteriors")[i])
        for i, name in enumerate(domains)
    )
    return (
        doc_stats.groupBy("source")
        .agg(array(source_agg, *domain_aggs).alias("to"))
        .select(inline("to"))
    )


def _update_expected_tokens(groups: DataFrame, contributions: DataFrame) -> DataFrame:
    """Recompute each group's ``expected`` tokens, keeping the previous value as ``before``."""
    combined = groups.unionByName(contributions, allowMissingColumns=True)
    return combined.groupBy("kind", "name").agg(
        *(F.max(name).alias(name) for name in ("available", "wanted", "moves")),
        F.max("expected").alias("before"),
        F.sum("tokens").alias("expected"),
    )


def _max_l1_norms(groups: DataFrame, *differences: Column) -> list[float]:
    """Return, for each difference, the larger of its L1 norms over the domains and over the sources."""
    norms = (
        groups.groupBy("kind")
        .agg(*(F.sum(F.abs(diff)) for diff in differences))
        .collect()
    )
    return [
        max((row[1 + i] for row in norms), default=0.0) for i in range(len(differences))
    ]
