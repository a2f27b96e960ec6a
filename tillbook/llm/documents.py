"""Helpers for reading corpus tables and joining narrow results back to their source documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

JOIN_KEY = ["id", "tag"]
_NULL_ID_SENTINEL = 2**63 - 1


def read(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns along with a null-safe composite join key, ``id`` and ``tag``.

    A null doc_id sorts last. The tag is a hash of the text, so rows with a duplicate id are never
    joined to results computed from a different text.
    """
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return docs.select(non_null_id.alias("id"), xxhash64("text").alias("tag"), *columns)


def restore_doc_id(id_col: str) -> Column:
    """Convert a join key's ``id`` back to the doc_id, mapping the sentinel to null."""
    return nullif(col(id_col), lit(_NULL_ID_SENTINEL))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the join key and nest all columns in a ``row`` struct to avoid name collisions."""
    return select_with_key(docs, struct("*").alias("row"))


def unpack_rows(
    packed_df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Outputs replace columns of the same name or are appended."""
    names, outputs = packed_df.schema["row"].dataType.names, outputs or {}
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {
        name: col(f"output{index}").alias(name) for index, name in enumerate(outputs)
    }
    # In a single select, Spark could resolve a name in an output to a column that was just unpacked.
    values = (
        value.alias(f"output{index}") for index, value in enumerate(outputs.values())
    )
    return packed_df.select("row", *values).select(*columns.values())
