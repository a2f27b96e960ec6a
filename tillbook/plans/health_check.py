"""Generate the full health report in a single run."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, lit, row_number

from tillbook.health import space, statements, usage
from tillbook.operators.joins import union_all
from tillbook.operators.ordered import add_row_numbers
from tillbook.sources.schema import OBJECT_SCANS, STATEMENT_LOG, STORED_OBJECTS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import open_target


def run_health_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report total storage size, table bloat, slowest statements and least-used indexes.

    Overwrites the ``health_storage``, ``health_tables``, ``health_statements`` and
    ``health_indexes`` tables in a single commit, and returns their rows in a common schema.
    """
    warehouse = open_target(spark, source, target)
    objects, scans, log = map(
        warehouse.read, (STORED_OBJECTS, OBJECT_SCANS, STATEMENT_LOG)
    )
    largest_first = [-col("size_bytes"), *space.TABLE_KEY]
    indexes = objects.filter("object_kind = 'index'")
    sections = {
        "storage": space.storage_size(objects).withColumn("line_number", lit(1)),
        "tables": add_row_numbers(
            stage(space.compute_table_sizes(objects)),
            "line_number",
            order_by=largest_first,
        ),
        "statements": _rank_top_rows(
            statements.slowest_statements(log), *statements.slowest_first_order()
        ),
        "indexes": _rank_top_rows(
            usage.least_used_objects(indexes, scans), "scans", "object_id"
        ),
    }
    with warehouse.transaction():
        stored_sections = {
            name: warehouse.replace(f"health_{name}", df)
            for name, df in sections.items()
        }

    def format_section(
        section: str, subject: Column, metric: str, *size_columns: str
    ) -> DataFrame:
        return stored_sections[section].select(
            lit(section).alias("section"),
            col("line_number").cast("bigint"),
            subject.alias("subject"),
            col(metric).cast("decimal(20,2)").alias("figure"),
            *size_columns,
        )

    return union_all(
        [
            format_section("storage", lit(None).cast("string"), "size_bytes", "size"),
            format_section(
                "tables", concat_ws(".", *space.TABLE_KEY), "dead_percentage", "size"
            ),
            format_section("statements", col("query_preview"), "avg_ms"),
            format_section(
                "indexes", concat_ws(".", "schemaname", "object_name"), "scans", "size"
            ),
        ]
    )


def _rank_top_rows(top_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``line_number`` to a top-N result, which is small enough for an unpartitioned window."""
    return top_df.withColumn(
        "line_number", row_number().over(Window.orderBy(*order_by))
    )
