"""Statement execution time metrics. Query text must already be normalized (literals replaced)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    percentile_approx,
    substring,
    try_divide,
    when,
)

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.money import mean, round_to_cents

# A LIKE pattern for statements that read the server's own statistics.
MONITORING_QUERY_PATTERN = "%pg_stat%"
PREVIEW_LENGTH = 60
# Bounds the percentile rank error to 1/2000 of a statement's executions.
PERCENTILE_ACCURACY = 2_000


def is_workload() -> Column:
    """Return whether a logged execution completed and is not a monitoring query."""
    return col("exec_ms").isNotNull() & ~col("query_text").like(
        MONITORING_QUERY_PATTERN
    )


def get_workload_runs(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated workload executions with id, query text, duration and extra columns."""
    runs = log.filter(is_workload())
    return runs.select(
        "statement_id", "query_text", "exec_ms", *extra_columns
    ).distinct()


def slowest_first_order() -> list[Column]:
    return [desc("exact_mean"), col("query_text")]


def slowest_statements(log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the slowest queries, including the unrounded ``exact_mean`` used to rank them."""
    return (
        get_workload_runs(log)
        .groupBy("query_text")
        .agg(count("*").alias("calls"), F.sum("exec_ms").alias("total"))
        .withColumn("exact_mean", col("total") / col("calls"))
        .orderBy(*slowest_first_order())
        .limit(limit)
        .select(
            substring("query_text", 1, PREVIEW_LENGTH).alias("query_preview"),
            "calls",
            round_to_cents(col("exact_mean")).alias("avg_ms"),
            round_to_cents(col("total")).alias("total_ms"),
            "query_text",
            "exact_mean",
        )
    )


def estimate_statement_percentiles(log: DataFrame) -> DataFrame:
    """Return the call count and approximate p50, p95 and p99 execution times per query."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "exec_ms", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    percentiles = (estimates[index].alias(name) for index, name in enumerate(quantiles))
    return (
        get_workload_runs(log)
        .groupBy("query_text")
        .agg(count("*").alias("calls"), *percentiles)
    )


def compare_execution_times(log: DataFrame, changed_at: date) -> DataFrame:
    """Compare call counts and mean execution times before and since ``changed_at``.

    Only queries that ran in both periods are included.
    """
    is_before = col("started_at") < timestamp_literal(changed_at)
    periods = {
        "before": when(is_before, col("exec_ms")),
        "after": when(~is_before, col("exec_ms")),
    }
    return (
        get_workload_runs(log, "started_at")
        .withColumns(periods)
        .groupBy("query_text")
        .agg(
            *(count(period).alias(f"calls_{period}") for period in periods),
            *(mean(period).alias(f"avg_ms_{period}") for period in periods),
        )
        .filter("calls_before > 0 AND calls_after > 0")
        .withColumn("slowdown", try_divide("avg_ms_after", "avg_ms_before"))
    )
