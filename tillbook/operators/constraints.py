"""Validate primary key, unique, not-null and max-length constraints against a table spec."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    countDistinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.operators.joins import lookup_join
from tillbook.operators.per_column import count_distinct
from tillbook.sources.schema import Field, TableSpec
from tillbook.sources.scratch import stage

_KEY_CONSTRAINT_TYPES = ("primary_key", "unique")


class ConstraintError(ValueError):
    """Raised when rows violate their table's constraints. The rows are not committed."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)


def has_missing_required_value(fields: Iterable[Field]) -> Column:
    """Return whether any required field is null. Empty strings do not count as missing."""
    return any_of(col(field.name).isNull() for field in fields if field.required)


def exceeds_max_length(fields: Iterable[Field]) -> Column:
    """Return whether any string exceeds its field's maximum length, measured in code points."""
    return any_of(
        length(field.name) > field.max_length for field in fields if field.max_length
    )


def get_rejection_reason(fields: tuple[Field, ...]) -> Column:
    """Return 'null_value' or 'too_long' for an invalid row, otherwise null."""
    return when(has_missing_required_value(fields), "null_value").when(
        exceeds_max_length(fields), "too_long"
    )


def add_validation_outcome(
    df: DataFrame, spec: TableSpec, unique_columns: Sequence[str] = ()
) -> DataFrame:
    """Add an ``outcome`` column with each row's rejection reason, or null if the row is valid.

    In addition to the ``get_rejection_reason`` values, the outcome is '<column>_taken' when a row
    with a lower primary key has the same value in one of ``unique_columns``.
    """
    outcome = coalesce(
        when(isnull(spec.key), "null_value"), get_rejection_reason(spec.fields)
    )
    joined_df = df
    for column in unique_columns:
        min_keys = stage(_find_min_key_per_duplicate(df, spec.key, column))
        joined_df = lookup_join(
            joined_df, min_keys, column, "left", spread_by=spec.key, keys_like=df
        )
        outcome = coalesce(
            outcome, when(col(f"_{column}") < col(spec.key), f"{column}_taken")
        )
    return joined_df.select(*df.columns, outcome.alias("outcome"))


def count_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per constraint, with ``constraint_type``, ``column_name`` and ``violations``.

    For primary key and unique constraints, each row after the first with a given value is a
    violation. Nulls are never duplicates, but a null primary key is itself a violation.
    """
    rule_counts = [
        struct(lit(kind), lit(column), count_if(condition))
        for kind, column, condition in _build_constraint_rules(spec)
    ]
    counts_df = df.agg(array(*rule_counts).alias("rules")).select(
        inline("rules").alias("constraint_type", "column_name", "rows")
    )

    keys_df = df.select(
        spec.key, *(field.name for field in spec.fields if field.unique)
    )
    is_key = col("constraint_type").isin(*_KEY_CONSTRAINT_TYPES)
    allowed_count = coalesce(when(is_key, col("distinct_count")), lit(0))
    return counts_df.join(
        count_distinct({spec.name: keys_df}), "column_name", "left"
    ).select(
        "constraint_type",
        "column_name",
        (col("rows") - allowed_count).alias("violations"),
    )


def require_valid(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` listing the violated constraints, if there are any."""
    rules = _build_constraint_rules(spec)
    counts = df.agg(
        *(
            count_if(condition)
            - (countDistinct(column) if kind in _KEY_CONSTRAINT_TYPES else 0)
            for kind, column, condition in rules
        )
    ).first()
    violations = [
        (kind, column, count)
        for (kind, column, _), count in zip(rules, counts)
        if count
    ]
    if violations:
        details = ", ".join(
            f"{kind} on {column} ({count})"
            for kind, column, count in sorted(violations)
        )
        raise ConstraintError(f"Rows for {spec.name} violate {details}.")


def require_unique_key(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` if there are duplicate primary keys."""
    require_valid(df.dropna(subset=spec.key), TableSpec(spec.name, spec.fields[:1]))


def _find_min_key_per_duplicate(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the minimum key, as ``_<column>``, for each duplicated value of ``column``.

    Only duplicated values can conflict. When there are few, the result can be broadcast, which
    avoids shuffling the full rows.
    """
    min_key = F.min(key).alias(f"_{column}")
    value_counts = (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(min_key, F.count("*").alias("_rows"))
    )
    return value_counts.filter(col("_rows") > 1).drop("_rows")


def _build_constraint_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Return (constraint type, column, condition for the rows to count) for each constraint.

    For primary key and unique constraints, callers must then subtract the distinct count.
    """
    rules = [("primary_key", spec.key, lit(True))]
    for field in spec.fields:
        if field.unique:
            rules.append(("unique", field.name, isnotnull(field.name)))
        if field.required:
            rules.append(("not_null", field.name, isnull(field.name)))
        if field.max_length:
            rules.append(
                ("max_length", field.name, length(field.name) > field.max_length)
            )
    return rules
