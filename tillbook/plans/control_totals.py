"""Control totals that let consumers verify that a result is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillbook.functions.money import TOTAL_TYPE


def compute_control_totals(
    df: DataFrame, column: str | None, **labels: str
) -> DataFrame:
    """Return a single row with the labels, ``row_count`` and ``control_total``.

    ``control_total`` is the sum of ``column``, or null if no column is given.
    """
    return df.agg(
        *(lit(value).alias(name) for name, value in labels.items()),
        count("*").alias("row_count"),
        (F.sum(column) if column else lit(None))
        .cast(TOTAL_TYPE)
        .alias("control_total"),
    )
