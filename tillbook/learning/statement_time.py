"""Prediction of statement execution time.

Times are modelled on a log scale. The baseline for a run is the mean for its query text, and a
regression adjusts it for the hour of day and the deviation from the typical row count. An unseen
query text falls back to the most specific query family that has a profile.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
)

from tillbook.functions.money import coalesce_zero
from tillbook.learning.linear import LinearModel, fit_linear, deterministic_sum
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

# A single-run baseline is too noisy, and would leak the run's own label during training.
MIN_RUNS = 2
# Above the longest time the log can store; this cap only prevents overflow in the exponential.
MAX_LOG_MS = 25.0


@dataclass(frozen=True)
class ExecutionTimeModel:
    """Baseline log time and log row count per ``level`` and ``family``, plus a residual model."""

    profiles: DataFrame
    adjustment: LinearModel

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``expected_ms`` to runs, without using their actual execution time."""
        log_ms = coalesce_zero("usual.log_ms") + self.adjustment.score(
            _build_features()
        )
        expected_ms = expm1(least(greatest(log_ms, lit(0.0)), lit(MAX_LOG_MS)))
        return _with_baseline(runs, self.profiles).select(
            *runs.columns, expected_ms.alias("expected_ms")
        )


def get_timed_runs(statement_log: DataFrame) -> DataFrame:
    """Return the distinct runs that have a query text and a non-negative execution time."""
    return statement_log.filter(
        col("query_text").isNotNull() & (col("exec_ms") >= 0)
    ).distinct()


def fit(runs: DataFrame) -> ExecutionTimeModel:
    """Fit the model on the output of ``get_timed_runs``. The input is scanned several times."""
    query_stats = runs.groupBy("query_text").agg(
        count("*").alias("runs"),
        deterministic_sum(log1p("exec_ms")).alias("log_ms"),
        count(_log_rows()).alias("runs_with_rows"),
        deterministic_sum(_log_rows()).alias("log_rows"),
    )
    baseline = struct(
        (F.sum("log_ms").cast("double") / F.sum("runs")).alias("log_ms"),
        try_divide(F.sum("log_rows").cast("double"), F.sum("runs_with_rows")).alias(
            "log_rows"
        ),
    )
    profiles = stage(
        query_stats.select("*", _explode_query_families())
        .groupBy("level", "family")
        .agg(F.sum("runs").alias("runs"), baseline.alias("usual"))
        .filter(col("runs") >= MIN_RUNS)
    )
    train_df = stage(_with_baseline(runs, profiles).drop("query_text"))
    residual = log1p("exec_ms") - coalesce_zero("usual.log_ms")
    return ExecutionTimeModel(
        profiles, fit_linear(train_df, _build_features(), residual)
    )


def _explode_query_families() -> Column:
    """Emit one row per level: exact text, text without comments, first keyword, and catch-all."""
    stripped_text = trim(regexp_replace("query_text", r"(?s)/\*.*?\*/", ""))
    first_keyword = lower(regexp_extract(stripped_text, r"\w+", 0))
    return posexplode(array("query_text", stripped_text, first_keyword, lit(""))).alias(
        "level", "family"
    )


def _with_baseline(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    families = (
        runs.select("query_text")
        .distinct()
        .select("query_text", _explode_query_families())
    )
    matched_profiles = lookup_join(
        families, profiles, ["level", "family"], spread_by="query_text"
    )
    baselines = matched_profiles.groupBy("query_text").agg(
        min_by("usual", "level").alias("usual")
    )
    return lookup_join(
        runs, stage(baselines), "query_text", "left", spread_by="statement_id"
    )


def _log_rows() -> Column:
    return when(col("rows_returned") >= 0, log1p("rows_returned"))


def _build_features() -> dict[str, Column]:
    start_hour = F.hour("started_at")
    one_hot_hours = {
        f"hour_{hour:02d}": (start_hour == hour).cast("double") for hour in range(24)
    }
    return {
        "more_rows_than_usual": coalesce_zero(_log_rows() - col("usual.log_rows")),
        **one_hot_hours,
    }
