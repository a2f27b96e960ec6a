"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    greatest,
    least,
    lit,
    regexp_replace,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    # Splitting on a single literal character bypasses the regex engine; the replace rarely matches.
    normalized = regexp_replace(coalesce_empty(text), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
