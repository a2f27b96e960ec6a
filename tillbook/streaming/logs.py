"""Streaming jobs for the audit, statement and scan logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from tillbook.audit.entries import record_id
from tillbook.functions.dates import trunc_to_day, hour_start
from tillbook.functions.documents import is_json_object
from tillbook.functions.money import coalesce_zero
from tillbook.health.statements import is_workload
from tillbook.operators.constraints import any_of, exceeds_max_length
from tillbook.operators.joins import union_all
from tillbook.operators.mutations import delete_where, update_where
from tillbook.sources.quarantine import quarantine_table_name, quarantine_rows
from tillbook.sources.schema import (
    AUDIT_LOG,
    OBJECT_SCANS,
    STATEMENT_LOG,
    STORED_OBJECTS,
    TableSpec,
)
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse, open_target
from tillbook.streaming.runner import TriggerConfig, read_stream, run_stream
from tillbook.streaming.tables import KeyedTable, read_key_range


def stream_audit_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming audit records to the audit table and quarantine invalid ones.

    Returns each record's ``outcome``: 'stored', 'too_long', 'bad_document' or 'id_taken'. The last
    means another job wrote a different record with the same ID; the result shows the incoming row.
    """
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        warehouse.create(AUDIT_LOG)
        warehouse.create(
            quarantine_table_name(AUDIT_LOG), f"{AUDIT_LOG.ddl}, outcome string"
        )

    def process_batch(batch_df: DataFrame) -> None:
        record = struct(*AUDIT_LOG.columns)
        existing_df = read_key_range(warehouse, AUDIT_LOG, batch_df, "audit_id")
        joined_df = batch_df.join(
            existing_df.select("audit_id", record.alias("known")), "audit_id", "left"
        )
        has_id_conflict = (col("outcome") == "stored") & isnotnull("known")
        new_df = delete_where(joined_df, col("known") == record)
        new_df = update_where(
            new_df, has_id_conflict, {"outcome": lit("id_taken")}
        ).select(batch_df.columns)
        warehouse.reserve_ids(AUDIT_LOG, batch_df)
        warehouse.append(
            AUDIT_LOG,
            new_df.filter("outcome = 'stored'").sortWithinPartitions("audit_id"),
        )
        quarantine_rows(
            warehouse, AUDIT_LOG, new_df.filter("outcome != 'stored'"), "audit_id"
        )

    classified_df = read_stream(spark, source, AUDIT_LOG, pace).withColumn(
        "outcome", _classify_audit_record()
    )
    run_stream(warehouse, "audit_ingest", classified_df, process_batch, pace)
    quarantined_df = warehouse.read(quarantine_table_name(AUDIT_LOG))
    stored_df = warehouse.read(AUDIT_LOG).join(quarantined_df, "audit_id", "left_anti")
    stored_df = stored_df.withColumns(
        {"outcome": lit("stored"), "record_id": record_id()}
    )
    return union_all([stored_df, quarantined_df]).select(
        "audit_id", "outcome", "table_name", "operation", "logged_at", "record_id"
    )


def stream_statement_stats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain call counts and execution times per statement and start hour in ``statement_stats``."""
    warehouse = open_target(spark, source, target)
    stats_table = KeyedTable(
        warehouse, "statement_stats", ["day", "hour_start", "query_text"], ["day"]
    )
    with warehouse.transaction():
        stats_table.start_empty(
            "day date, hour_start timestamp_ntz, query_text string, "
            "calls bigint, total_ms decimal(22,3), max_ms decimal(12,3)"
        )

    def process_batch(batch_df: DataFrame) -> None:
        increments_df = (
            _deduplicate_batch(warehouse, STATEMENT_LOG, batch_df)
            .groupBy(*stats_table.keys)
            .agg(
                count("*").alias("calls"),
                F.sum("exec_ms").alias("total_ms"),
                F.max("exec_ms").alias("max_ms"),
            )
        )
        stats_table.accumulate(
            increments_df, {"calls": F.sum, "total_ms": F.sum, "max_ms": F.max}
        )

    executions_df = (
        read_stream(spark, source, STATEMENT_LOG, pace)
        .filter(is_workload())
        .withColumns(
            {"day": trunc_to_day("started_at"), "hour_start": hour_start("started_at")}
        )
        .select("statement_id", *stats_table.keys, "exec_ms")
    )
    run_stream(warehouse, stats_table.name, executions_df, process_batch, pace)
    avg_ms = (col("total_ms").cast("double") / col("calls")).alias("avg_ms")
    return stats_table.read().select(
        "hour_start", "query_text", "calls", "total_ms", avg_ms, "max_ms"
    )


def stream_object_usage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each object's scan count and last scan time in ``object_usage``.

    Returns the object inventory joined with these metrics. Unknown object IDs are tracked too,
    so no scans are lost when an object is added to the inventory late.
    """
    warehouse = open_target(spark, source, target)
    usage_table = KeyedTable(
        warehouse, "object_usage", ["object_id"], sorted_by=["object_id"]
    )
    with warehouse.transaction():
        usage_table.start_empty(
            "object_id bigint, scans bigint, last_scanned_at timestamp_ntz"
        )

    def process_batch(batch_df: DataFrame) -> None:
        increments_df = (
            _deduplicate_batch(warehouse, OBJECT_SCANS, batch_df)
            .groupBy("object_id")
            .agg(
                count("*").alias("scans"), F.max("scanned_at").alias("last_scanned_at")
            )
        )
        usage_table.accumulate(
            increments_df, {"scans": F.sum, "last_scanned_at": F.max}
        )

    scans_df = read_stream(spark, source, OBJECT_SCANS, pace).drop("statement_id")
    run_stream(warehouse, usage_table.name, scans_df, process_batch, pace)
    usage_df = warehouse.read(STORED_OBJECTS).join(
        usage_table.read(), "object_id", "left"
    )
    return usage_df.select(
        "object_id",
        "schemaname",
        "object_name",
        coalesce_zero("scans").alias("scans"),
        "last_scanned_at",
    )


def _deduplicate_batch(
    warehouse: Warehouse, spec: TableSpec, batch_df: DataFrame
) -> DataFrame:
    """Deduplicate rows within the batch and against earlier batches, and record the new IDs."""
    seen_ids_table = f"{spec.name}_counted"
    warehouse.create(seen_ids_table, f"{spec.key} bigint")
    seen_ids_df = read_key_range(warehouse, seen_ids_table, batch_df, spec.key)
    new_df = stage(batch_df.distinct().join(seen_ids_df, spec.key, "left_anti"))
    warehouse.append(seen_ids_table, new_df.select(spec.key).orderBy(spec.key))
    return new_df


def _classify_audit_record() -> Column:
    json_columns = col("old_data"), col("new_data")
    has_invalid_json = any_of(
        column.isNotNull() & ~is_json_object(column) for column in json_columns
    )
    return (
        when(exceeds_max_length(AUDIT_LOG.fields), "too_long")
        .when(has_invalid_json, "bad_document")
        .otherwise("stored")
    )
