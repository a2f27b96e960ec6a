"""Size formatting and bloat metrics for storage reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

UNITS = ("bytes", "kB", "MB", "GB", "TB")
NEXT_UNIT_THRESHOLD = 10 * 1024


def format_size(column: str) -> Column:
    """Format a byte count as an integer in the smallest unit that keeps it below 10,240, e.g. '10 kB'."""
    size_bytes = col(column).cast("decimal(19,0)")
    candidates = []
    for power, unit in enumerate(UNITS):
        scaled_size = F.round(size_bytes / lit(1024**power))
        fits_unit = (
            F.abs(scaled_size) < NEXT_UNIT_THRESHOLD if unit != UNITS[-1] else lit(True)
        )
        candidates.append(
            when(fits_unit, concat(scaled_size.cast("string"), lit(f" {unit}")))
        )
    return coalesce(*candidates)


def dead_percentage() -> Column:
    """Return ``dead_tuples`` as a percentage of ``live_tuples``. Can exceed 100; 0 if no tuples are live."""
    percentage = col("dead_tuples").cast("decimal(19,0)") * 100 / col("live_tuples")
    return (
        when(col("live_tuples") > 0, F.round(percentage, 2))
        .otherwise(0)
        .cast("decimal(20,2)")
    )
