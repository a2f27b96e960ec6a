"""Transformations that parse and build the audit log's before and after JSON documents."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    explode,
    lit,
    map_zip_with,
    struct,
    to_json,
    when,
)

from tillbook.functions.dates import (
    timestamp_literal,
    month_start_timestamp,
    format_timestamp,
)
from tillbook.functions.documents import (
    as_integer,
    format_json_value,
    parse_all_fields,
    parse_fields,
)
from tillbook.ingest.order_changes import CHANGED_COLUMNS, drop_noop_changes
from tillbook.operators.ordered import (
    RunningAggregate,
    get_latest_per_key,
    add_running_aggregates,
)
from tillbook.sources.scratch import stage

RECORD_KEY = ("table_name", "record_id")
LOG_SORT_COLUMNS = ("logged_at", "audit_id")


def record_id() -> Column:
    """Extract the integer "id" from ``new_data``, falling back to ``old_data``."""
    documents = (parse_fields(col(column), "id") for column in ("new_data", "old_data"))
    return coalesce(*(as_integer(document["id"]) for document in documents))


def summarize_activity(log_df: DataFrame) -> DataFrame:
    """Count entries and distinct records per month, table, operation and user, including null keys."""
    group_columns = [
        month_start_timestamp("logged_at").alias("month"),
        "table_name",
        "operation",
        "user_name",
    ]
    return log_df.groupBy(*group_columns).agg(
        count("*").alias("entry_count"),
        countDistinct(record_id()).alias("record_count"),
    )


def extract_field_changes(log_df: DataFrame) -> DataFrame:
    """Return one row per top-level field that an update added, removed or changed, without a shuffle.

    Strings are unquoted and other values are compact JSON with sorted keys. Numbers keep their
    original text, so 10 and 10.0 differ. A field set to JSON null counts as present.
    """

    def diff_field(_: Column, old: Column, new: Column) -> Column:
        old_value = format_json_value(old)
        new_value = format_json_value(new)
        change_kind = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(~old_value.eqNullSafe(new_value), "changed")
        )
        return struct(
            change_kind.alias("change_kind"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    old_fields = parse_all_fields(col("old_data"))
    new_fields = parse_all_fields(col("new_data"))
    field_diffs = explode(map_zip_with(old_fields, new_fields, diff_field)).alias(
        "field_name", "difference"
    )
    return (
        log_df.filter(col("operation") == "UPDATE")
        .select("audit_id", field_diffs)
        .select("audit_id", "field_name", "difference.*")
        .filter(col("change_kind").isNotNull())
    )


def record_versions(log_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per insert or update, with its version and validity period."""
    is_delete = col("operation") == "DELETE"
    history_df = add_running_aggregates(
        get_write_entries(log_df),
        {"earlier_versions": RunningAggregate("sum", (~is_delete).cast("int"))},
        following={"valid_to": col("logged_at"), "next_is_delete": is_delete},
        group_by=RECORD_KEY,
        order_by=LOG_SORT_COLUMNS,
    )
    return history_df.filter(~is_delete).select(
        "audit_id",
        *RECORD_KEY,
        (coalesce("earlier_versions", lit(0)) + 1).alias("version_number"),
        col("new_data").alias("record_data"),
        col("logged_at").alias("valid_from"),
        "valid_to",
        coalesce("next_is_delete", lit(False)).alias("ended_by_delete"),
    )


def get_records_as_of(log_df: DataFrame, as_of: date) -> DataFrame:
    """Return the latest logged state of each record that existed at ``as_of``, and who wrote it."""
    writes_df = get_write_entries(
        log_df.filter(col("logged_at") <= timestamp_literal(as_of))
    )
    latest_df = get_latest_per_key(writes_df, RECORD_KEY, LOG_SORT_COLUMNS)
    return latest_df.filter(col("operation") != "DELETE").select(
        *RECORD_KEY,
        "audit_id",
        col("new_data").alias("record_data"),
        col("logged_at").alias("valid_from"),
        col("user_name").alias("written_by"),
    )


def build_merge_audit_entries(changes_df: DataFrame, user_name: str) -> DataFrame:
    """Build an audit entry for each order a merge changed. The caller adds the id and timestamp."""
    before, after = col("before"), col("after")

    def serialize_order(order: Column) -> Column:
        formatted_order = order.withField(
            "order_date", format_timestamp(order["order_date"])
        )
        fields = (formatted_order[name].alias(name) for name in CHANGED_COLUMNS)
        json_text = to_json(
            struct(col("order_id").alias("id"), *fields), {"ignoreNullFields": "false"}
        )
        return when(order.isNotNull(), json_text)

    operation = (
        when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    changed_names = (
        when(~before[name].eqNullSafe(after[name]), name) for name in CHANGED_COLUMNS
    )
    return drop_noop_changes(changes_df).select(
        "order_id",
        lit("orders").alias("table_name"),
        operation.alias("operation"),
        lit(user_name).alias("user_name"),
        when(operation == "UPDATE", concat_ws(",", *changed_names)).alias(
            "changed_columns"
        ),
        serialize_order(before).alias("old_data"),
        serialize_order(after).alias("new_data"),
    )


def get_write_entries(log_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that have a table name, timestamp and record id.

    The result is materialized so that downstream reads do not parse the JSON again.
    """
    writes_df = log_df.filter(col("operation").isin("INSERT", "UPDATE", "DELETE"))
    keyed_df = writes_df.dropna(subset=["table_name", "logged_at"]).withColumn(
        "record_id", record_id()
    )
    return stage(keyed_df.drop("old_data")).filter(col("record_id").isNotNull())
