"""Detect unlogged changes by checking the audit trail for gaps and reconciling it with live tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    transform_values,
    unhex,
    when,
)

from tillbook.audit.entries import LOG_SORT_COLUMNS, RECORD_KEY, get_write_entries
from tillbook.functions.documents import (
    as_text,
    format_json_value,
    has_value,
    parse_all_fields,
    parse_fields,
)
from tillbook.operators.joins import matching, union_all
from tillbook.operators.ordered import add_running_aggregates
from tillbook.sources.schema import TableSpec
from tillbook.sources.scratch import stage


def verify_trail(
    log_df: DataFrame, live_tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one row per audited record in the given tables, with the results of two checks.

    ``gap_count`` is the number of entries whose ``old_data`` differs from the previous entry's
    ``new_data``. ``verdict`` compares the latest entry with the live row: 'undeleted', 'missing',
    'differs' (see ``differing_fields``) or 'agrees'.
    """
    trails_df = stage(
        _summarize_trails(
            log_df.filter(col("table_name").isin([spec.name for spec in live_tables]))
        )
    )
    return union_all(
        _reconcile_with_live_rows(
            trails_df.filter(col("table_name") == spec.name), table_df, spec
        )
        for spec, table_df in live_tables.items()
    )


def _summarize_trails(log_df: DataFrame) -> DataFrame:
    """Return each record's gap count and latest entry. Hashes replace documents in the sort and comparison."""
    writes_df = get_write_entries(
        log_df.withColumns(
            {prefix: _digest(f"{prefix}_data") for prefix in ("old", "new")}
        )
    )
    history_df = add_running_aggregates(
        writes_df.select(*RECORD_KEY, *LOG_SORT_COLUMNS, "old", "new"),
        {},
        following={"next_id": col("audit_id"), "next_old": col("old")},
        group_by=RECORD_KEY,
        order_by=LOG_SORT_COLUMNS,
    )
    trails_df = history_df.groupBy(*RECORD_KEY).agg(
        F.max(when(isnull("next_id"), col("audit_id"))).alias("audit_id"),
        count_if(col("new") != col("next_old")).alias("gap_count"),
    )
    return trails_df.join(
        writes_df.select("audit_id", "operation", "new_data"), "audit_id"
    )


def _digest(json_column: str) -> Column:
    """Hash a JSON object so that hashes match exactly when all fields do; null for non-objects."""
    fields = transform_values(
        parse_all_fields(col(json_column)), lambda _, value: format_json_value(value)
    )
    return unhex(sha2(to_json(sort_array(map_entries(fields))), 256))


def _reconcile_with_live_rows(
    trails_df: DataFrame, table_df: DataFrame, spec: TableSpec
) -> DataFrame:
    field_names = sorted(
        field.name
        for field in spec.fields
        if field.type.startswith(("string", "decimal"))
    )
    string_values = struct(
        *(col(name).cast("string").alias(name) for name in field_names)
    )
    live_df = matching(
        table_df.select(col(spec.key).alias("record_id"), string_values.alias("live")),
        trails_df,
        "record_id",
    )
    joined_df = trails_df.withColumn(
        "logged", parse_fields(col("new_data"), *field_names)
    ).join(live_df, "record_id", "left")

    def flag_mismatch(name: str) -> Column:
        marked = col("logged")[name]
        is_text_or_null = as_text(marked).isNotNull() | (
            marked.isNotNull() & ~has_value(marked)
        )
        return when(
            is_text_or_null & ~as_text(marked).eqNullSafe(col("live")[name]), name
        )

    mismatched_fields = concat_ws(",", *map(flag_mismatch, field_names))
    has_live_row = isnotnull("live")
    verdict = (
        when(
            col("operation") == "DELETE",
            when(has_live_row, "undeleted").otherwise("agrees"),
        )
        .when(~has_live_row, "missing")
        .when(mismatched_fields != "", "differs")
        .otherwise("agrees")
    )
    return joined_df.select(
        *RECORD_KEY,
        col("audit_id").alias("last_audit_id"),
        "gap_count",
        verdict.alias("verdict"),
        when(verdict == "differs", mismatched_fields).alias("differing_fields"),
    )
