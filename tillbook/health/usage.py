"""Scan counts and workload metrics for database objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, when

from tillbook.functions.money import coalesce_zero
from tillbook.functions.sizes import format_size
from tillbook.health.space import TABLE_KEY
from tillbook.operators.joins import lookup_join

# A LIKE pattern for the names of primary key indexes.
PRIMARY_KEY_PATTERN = "%_pkey"


def with_scan_counts(objects: DataFrame, scans: DataFrame) -> DataFrame:
    """Add a ``scans`` column with each object's distinct scan count, or 0 if never scanned."""
    counts = scans.groupBy("object_id").agg(countDistinct("scan_id").alias("scans"))
    return objects.join(counts, "object_id", "left").withColumn(
        "scans", coalesce_zero("scans")
    )


def is_unused_index() -> Column:
    """Return whether an object is an unused secondary index. Requires the ``scans`` column."""
    is_secondary = (col("object_kind") == "index") & ~col("object_name").like(
        PRIMARY_KEY_PATTERN
    )
    return is_secondary & (col("scans") == 0)


def least_used_objects(
    objects: DataFrame, scans: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the objects with the fewest scans, excluding views and breaking ties by lowest id."""
    return (
        with_scan_counts(objects.filter(col("object_kind") != "view"), scans)
        .orderBy("scans", "object_id")
        .limit(limit)
        .select(
            "object_id",
            *TABLE_KEY,
            "object_name",
            "scans",
            format_size("size_bytes").alias("size"),
        )
    )


def join_runs_to_scanned_objects(
    objects: DataFrame, scans: DataFrame, runs: DataFrame
) -> DataFrame:
    """Join statement executions to the objects they scanned.

    Returns one row per execution and distinct combination of the non-id columns in ``objects``.
    """
    statement_scans = scans.filter(col("statement_id").isNotNull())
    object_columns = [column for column in objects.columns if column != "object_id"]
    reads = lookup_join(statement_scans, objects, "object_id", spread_by="scan_id")
    reads = reads.select("statement_id", *object_columns).distinct()
    return lookup_join(
        reads, runs, "statement_id", spread_by=object_columns, keys_like=statement_scans
    )


def compute_table_workload(
    objects: DataFrame, scans: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each table's scan count, execution count, total execution time and unused indexes.

    An execution counts once per table, regardless of how many scans it performed. Its full
    duration is attributed to every table it scanned.
    """
    table_objects = objects.filter(col("tablename").isNotNull())
    scan_stats = (
        with_scan_counts(table_objects, scans)
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("scans").alias("scans"),
            count_if(is_unused_index()).alias("unused_indexes"),
            F.sum(when(is_unused_index(), col("size_bytes"))).alias("unused_bytes"),
        )
    )
    runs = log.select("statement_id", "exec_ms").distinct()
    run_stats = (
        join_runs_to_scanned_objects(
            table_objects.select("object_id", *TABLE_KEY), scans, runs
        )
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("runs"), F.sum("exec_ms").alias("total_ms"))
    )
    return scan_stats.join(run_stats, list(TABLE_KEY), "left").select(
        *TABLE_KEY,
        "scans",
        coalesce_zero("runs").alias("statement_runs"),
        coalesce_zero("total_ms").alias("total_ms"),
        "unused_indexes",
        coalesce_zero("unused_bytes").alias("unused_index_bytes"),
    )
