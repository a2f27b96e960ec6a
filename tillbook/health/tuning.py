"""Workload-based tuning recommendations for manual review. No commands are executed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
)

from tillbook.health.dependencies import build_dependency_edges
from tillbook.health.space import TABLE_KEY, compute_table_sizes
from tillbook.health.statements import is_workload
from tillbook.health.usage import (
    is_unused_index,
    join_runs_to_scanned_objects,
    with_scan_counts,
)
from tillbook.operators.joins import union_all
from tillbook.sources.scratch import stage

_COMMENT_PATTERN = r"(?s)/\*.*?\*/|--[^\n]*"
_TABLE_NAME_PATTERN = r"\b(?:from|join|update)\s+(?:\w+\.)?(\w+)"
_FILTER_COLUMN_PATTERN = (
    r"\b(?:where|and|or)\s+\(?(?:\w+\.)?(\w+)\s*(?:[<>]?=|[<>]|between|in\s*\()\s*\$"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that trigger each type of recommendation."""

    index_runs: int = 3
    summary_runs: int = 5
    summary_ms: int = 1_000
    dead_rows: int = 50
    dead_share: float = 0.2


def recommend(
    objects: DataFrame,
    scans: DataFrame,
    log: DataFrame,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per recommended ``action``, ranked by potential time, then space, savings.

    ``ms_at_stake`` is the total logged time of the executions that would benefit, so it is an
    upper bound on the saving. ``bytes_at_stake`` is the storage that would be reclaimed.
    """
    normalized_sql = regexp_replace(lower("query_text"), _COMMENT_PATTERN, " ")
    runs = log.filter(is_workload()).select(
        "statement_id",
        "exec_ms",
        array_distinct(
            regexp_extract_all(normalized_sql, lit(_TABLE_NAME_PATTERN))
        ).alias("tables"),
        array_distinct(
            regexp_extract_all(normalized_sql, lit(_FILTER_COLUMN_PATTERN))
        ).alias("filters"),
    )
    runs = stage(runs.distinct())
    object_usage = stage(with_scan_counts(objects, scans))
    recommendations = union_all(
        [
            _indexes_to_add(objects, scans, runs, limits),
            _summaries_to_add(objects, scans, runs, limits),
            _indexes_to_drop(object_usage),
            _summaries_to_drop(object_usage),
            _tables_to_vacuum(objects, limits),
        ]
    )
    columns = (
        "action",
        "schemaname",
        "object_name",
        "column_name",
        "ms_at_stake",
        "bytes_at_stake",
    )
    return stage(recommendations.select(*columns, "reason", "command")).orderBy(
        desc("ms_at_stake"), desc("bytes_at_stake"), "command"
    )


def _indexes_to_add(
    objects: DataFrame, scans: DataFrame, runs: DataFrame, limits: Thresholds
) -> DataFrame:
    """Recommend indexes on the filter columns of single-table queries that perform table scans.

    The inventory has no index definitions, so a column counts as indexed if an index follows the
    naming convention ``<table>_<column>_idx`` or ``<table>_<column>_key``.
    """
    heap_objects = objects.filter(
        col("object_kind").isin("table", "partition", "summary")
    )
    runs_with_filters = runs.filter((size("tables") == 1) & (size("filters") > 0))
    existing_indexes = objects.filter("object_kind = 'index'").select(
        *TABLE_KEY, regexp_replace("object_name", r"_(idx|key)\d*\z", "").alias("stem")
    )
    candidates = (
        join_runs_to_scanned_objects(
            heap_objects.select("object_id", *TABLE_KEY), scans, runs_with_filters
        )
        .filter(get("tables", 0) == lower("tablename"))
        .withColumn("column_name", explode("filters"))
        .groupBy(*TABLE_KEY, "column_name")
        .agg(count("*").alias("runs"), F.sum("exec_ms").alias("ms_at_stake"))
        .filter(col("runs") >= limits.index_runs)
        .withColumn("stem", concat_ws("_", "tablename", "column_name"))
        .join(existing_indexes, [*TABLE_KEY, "stem"], "left_anti")
        .withColumnRenamed("tablename", "object_name")
    )
    reason = format_string(
        "%d runs read the table to filter on this unindexed column", "runs"
    )
    command = format_string(
        "CREATE INDEX ON %s (%s)", _qualified_name(), _quote_identifier("column_name")
    )
    return _build_recommendations(
        candidates, "add_index", reason, command, "column_name", "ms_at_stake"
    )


def _summaries_to_add(
    objects: DataFrame, scans: DataFrame, runs: DataFrame, limits: Thresholds
) -> DataFrame:
    """Recommend materializing frequently queried views with a high total execution time."""
    views = objects.filter("object_kind = 'view'").select(
        "object_id", "schemaname", "object_name"
    )
    candidates = (
        join_runs_to_scanned_objects(views, scans, runs)
        .groupBy("schemaname", "object_name")
        .agg(count("*").alias("runs"), F.sum("exec_ms").alias("ms_at_stake"))
        .filter(
            (col("runs") >= limits.summary_runs)
            & (col("ms_at_stake") >= limits.summary_ms)
        )
    )
    reason = format_string("%d runs computed this view anew", "runs")
    matview_name = _qualified_name(concat("object_name", lit("_stored")))
    command = format_string(
        "CREATE MATERIALIZED VIEW %s AS TABLE %s", matview_name, _qualified_name()
    )
    return _build_recommendations(
        candidates, "add_summary", reason, command, "ms_at_stake"
    )


def _indexes_to_drop(object_usage: DataFrame) -> DataFrame:
    """Recommend dropping unused indexes, except those named as primary or unique keys."""
    unused = object_usage.filter(
        is_unused_index() & ~col("object_name").endswith("_key")
    )
    reason = lit("never read, yet updated with every write")
    command = format_string("DROP INDEX %s", _qualified_name())
    return _build_recommendations(
        unused, "drop_index", reason, command, col("size_bytes").alias("bytes_at_stake")
    )


def _summaries_to_drop(object_usage: DataFrame) -> DataFrame:
    """Recommend dropping materialized views that have no scans and no dependents."""
    referenced_ids = (
        build_dependency_edges(object_usage)
        .select(col("source").alias("object_id"))
        .distinct()
    )
    unused = object_usage.filter("object_kind = 'summary' AND scans = 0")
    unused = unused.join(referenced_ids, "object_id", "left_anti")
    reason = lit("never read, and nothing depends on it")
    command = format_string("DROP MATERIALIZED VIEW %s", _qualified_name())
    return _build_recommendations(
        unused,
        "drop_summary",
        reason,
        command,
        col("size_bytes").alias("bytes_at_stake"),
    )


def _tables_to_vacuum(objects: DataFrame, limits: Thresholds) -> DataFrame:
    """Recommend vacuuming bloated tables, assuming dead tuples use a proportional share of size."""
    dead = col("dead_tuples")
    live = greatest("live_tuples", lit(0))
    bloated = compute_table_sizes(objects).filter(
        dead > limits.dead_rows + limits.dead_share * live
    )
    bloated = bloated.withColumnRenamed("tablename", "object_name")
    reason = format_string("%d dead rows against %d live ones", dead, live)
    command = format_string("VACUUM (ANALYZE) %s", _qualified_name())
    bloat_bytes = (dead / (dead + live) * col("size_bytes")).cast("bigint")
    return _build_recommendations(
        bloated, "vacuum", reason, command, bloat_bytes.alias("bytes_at_stake")
    )


def _build_recommendations(
    df: DataFrame,
    action: str,
    reason: Column,
    command: Column,
    *extra_columns: Column | str,
) -> DataFrame:
    text_columns = (
        lit(action).alias("action"),
        reason.alias("reason"),
        command.alias("command"),
    )
    return df.select("schemaname", "object_name", *text_columns, *extra_columns)


def _quote_identifier(name: Column | str) -> Column:
    return concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))


def _qualified_name(name: Column | str = "object_name") -> Column:
    return concat(_quote_identifier("schemaname"), lit("."), _quote_identifier(name))
