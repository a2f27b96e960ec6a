"""Evaluate Spark's pushed-down filters against the header columns of a record."""

import operator
from collections.abc import Collection, Mapping

from pyspark.sql import datasource as ds

_COMPARISON_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_SUPPORTED_FILTERS = (
    *_COMPARISON_OPERATORS,
    ds.EqualNullSafe,
    ds.In,
    ds.IsNull,
    ds.IsNotNull,
)


def is_supported(condition: ds.Filter, columns: Collection[str]) -> bool:
    """Return whether ``evaluate_filter`` can evaluate a filter using only the given columns."""
    if isinstance(condition, ds.Not):
        return is_supported(condition.child, columns)
    return (
        isinstance(condition, _SUPPORTED_FILTERS)
        and ".".join(condition.attribute) in columns
    )


def evaluate_filter(condition: ds.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case ds.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISON_OPERATORS[type(condition)](value, condition.value)
