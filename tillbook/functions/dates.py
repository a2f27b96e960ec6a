"""Date and time helpers for ``timestamp_ntz`` columns.

``date_trunc`` and similar functions convert through the session time zone, where daylight saving
can skip or repeat an hour. These helpers cast to dates instead, so they are time zone independent.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    day,
    expr,
    get,
    hour,
    isnull,
    lit,
    make_dt_interval,
    rpad,
    split,
    trunc,
    year,
)

from tillbook.functions.ranges import any_of


def timestamp_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def within_last_days(column: str, today: date, days: int) -> Column:
    """Match timestamps strictly after midnight ``days`` days before ``today``, including future ones."""
    return col(column) > timestamp_literal(today - timedelta(days))


def trunc_to_day(column: str) -> Column:
    return col(column).cast("date")


def trunc_to_month(column: str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(trunc_to_day(column), "month")


def month_start_timestamp(column: str) -> Column:
    """Return the start of the month as a timestamp."""
    return trunc_to_month(column).cast("timestamp_ntz")


def trunc_to_week(column: str) -> Column:
    """Return the Monday of the week as a date."""
    return trunc(trunc_to_day(column), "week")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return trunc_to_day(column).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(column)
    )


def in_months(column: str, months: list[date | None]) -> Column:
    """Check whether a timestamp falls in any of the given months. ``None`` matches null timestamps.

    The raw column is compared with each month's bounds to allow predicate pushdown.
    """

    def in_month(month_start: date) -> Column:
        next_month_start = timestamp_literal(month_start) + expr("INTERVAL 1 MONTH")
        return (col(column) >= timestamp_literal(month_start)) & (
            col(column) < next_month_start
        )

    return any_of([in_month(month) if month else isnull(column) for month in months])


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch, for window frames that need a numeric sort key."""
    seconds = (col(column) - timestamp_literal(date(1970, 1, 1))).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def full_years_between(start_column: str, end_column: str) -> Column:
    """Count complete years between two timestamps. 29 February to 28 February is not a full year."""

    def offset_in_year(column: str) -> Column:
        time_of_day = col(column) - trunc_to_day(column).cast("timestamp_ntz")
        return make_dt_interval(F.month(column) * 32 + day(column)) + time_of_day

    is_before_anniversary = offset_in_year(end_column) < offset_in_year(start_column)
    return year(end_column) - year(start_column) - is_before_anniversary.cast("int")


def format_timestamp(value: Column) -> Column:
    """Format a timestamp as a string with exactly six fractional-second digits."""
    parts = split(value.cast("string"), r"\.")
    return concat(parts[0], lit("."), rpad(coalesce(get(parts, 1), lit("")), 6, "0"))
