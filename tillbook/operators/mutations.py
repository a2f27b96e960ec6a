"""UPDATE and DELETE as DataFrame transformations that return the next version of a table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def is_changed_by_update(
    condition: Column, assignments: Mapping[str, Column]
) -> Column:
    """Return whether ``update_where`` with the same arguments would change the row."""
    new_values = struct(*(value.alias(name) for name, value in assignments.items()))
    return condition & (new_values != struct(*assignments))


def get_changed_rows(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return the rows that ``update_where`` with the same arguments would change."""
    return df.filter(is_changed_by_update(condition, assignments))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))
