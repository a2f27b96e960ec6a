"""Database health report jobs that read the inventory and logs in a source directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.defaults import TODAY
from tillbook.health import dependencies, space, statements, tuning, usage
from tillbook.sources.schema import OBJECT_SCANS, STATEMENT_LOG, STORED_OBJECTS
from tillbook.sources.warehouse import read_table, read_tables


def storage_size(spark: SparkSession, source: str) -> DataFrame:
    """Report the total storage size of all database objects."""
    return space.storage_size(read_table(spark, source, STORED_OBJECTS))


def table_bloat(spark: SparkSession, source: str) -> DataFrame:
    """List tables by descending size, with their dead tuple counts."""
    table_sizes = space.compute_table_sizes(read_table(spark, source, STORED_OBJECTS))
    return table_sizes.orderBy(desc("size_bytes"), *space.TABLE_KEY)


def slowest_statements(
    spark: SparkSession, source: str, *, limit: int = 5
) -> DataFrame:
    """List the statements with the highest mean execution time, excluding monitoring queries."""
    slowest = statements.slowest_statements(
        read_table(spark, source, STATEMENT_LOG), limit
    )
    return slowest.drop("query_text", "exact_mean")


def approx_statement_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each statement's p50, p95 and p99 execution times."""
    return statements.estimate_statement_percentiles(
        read_table(spark, source, STATEMENT_LOG)
    )


def compare_statement_times(
    spark: SparkSession, source: str, *, today: date = TODAY, days_since_change: int = 7
) -> DataFrame:
    """Compare each statement's mean execution time before and after a change.

    The change is dated to the first of the last ``days_since_change`` days, counting ``today``.
    """
    changed_at = today - timedelta(days_since_change - 1)
    return statements.compare_execution_times(
        read_table(spark, source, STATEMENT_LOG), changed_at
    )


def least_used_objects(
    spark: SparkSession, source: str, *, limit: int = 10
) -> DataFrame:
    """List the least scanned database objects as candidates for removal."""
    tables = read_tables(spark, source, STORED_OBJECTS, OBJECT_SCANS)
    return usage.least_used_objects(*tables, limit)


def table_workload(spark: SparkSession, source: str) -> DataFrame:
    """Report each table's scan count, statement execution time and unused indexes."""
    tables = read_tables(spark, source, STORED_OBJECTS, OBJECT_SCANS, STATEMENT_LOG)
    return usage.compute_table_workload(*tables)


def recommend_tuning(
    spark: SparkSession, source: str, *, limits: tuning.Thresholds = tuning.Thresholds()
) -> DataFrame:
    """Recommend index, materialized view and vacuum actions, with supporting metrics."""
    tables = read_tables(spark, source, STORED_OBJECTS, OBJECT_SCANS, STATEMENT_LOG)
    return tuning.recommend(*tables, limits)


def drop_cascade_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report the impact of ``DROP ... CASCADE`` on each table, without dropping anything."""
    return dependencies.drop_cascade_impact(read_table(spark, source, STORED_OBJECTS))


def view_refresh_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute the refresh order of views and materialized views; flag those blocked by cycles."""
    return dependencies.view_refresh_order(read_table(spark, source, STORED_OBJECTS))
