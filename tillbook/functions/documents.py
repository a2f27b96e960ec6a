"""Strict parsing of JSON objects stored in string columns. Duplicate keys keep their last value.

``from_json`` coerces 7 to a string if the schema asks for one, treats an explicit null as a missing
key and parses long numbers as doubles. To avoid this, each scalar is first encoded as a string with
a "|" marker that preserves its type and original text: "abc" becomes "|abc", while 1.005, true and
null become "1.005|", "true|" and "null|". The ``as_*`` functions decode these marked values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_seal"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR_PREFIX_PATTERN = (
    rf'(?:[^":]++|"{_STRING_BODY_PATTERN}"|:(?=\s*+[\[{{]))*+:[ \t\r\n]*+'
)
_NEXT_SCALAR_PATTERN = rf'\G({_SCALAR_PREFIX_PATTERN})(?:({_NUMBER_PATTERN}|true|false|null)|"({_STRING_BODY_PATTERN})")'
_KEY_PATTERN = rf'"{_STRING_BODY_PATTERN}"(?=\s*+:)'
_NEXT_NESTED_SCALAR_PATTERN = rf'\G((?:[^"0-9tfn-]++|{_KEY_PATTERN})*+)(?:((?>{_NUMBER_PATTERN}|true|false|null))(?!\s*+:)|"({_STRING_BODY_PATTERN})")'
_NEXT_TAGGED_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_KEY_PATTERN})*+)(?:"([^"|]++)\|"|(")\|({_STRING_BODY_PATTERN}"))'
)


def parse_fields(json_text: Column, *field_names: str) -> Column:
    """Parse the named top-level fields into a struct of marked values; null if not a single JSON object."""
    fields = ", ".join(f"`{name}`: string" for name in (*field_names, _SENTINEL_KEY))
    return _parse_object(
        regexp_replace(json_text, _NEXT_SCALAR_PATTERN, '$1"$2|$3"'),
        f"struct<{fields}>",
    )


def is_json_object(json_text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return _parse_object(json_text, f"struct<{_SENTINEL_KEY}: string>").isNotNull()


def has_value(marked: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return marked.isNotNull() & (marked != "null|")


def as_integer(marked: Column) -> Column:
    """Decode a JSON integer that fits in 64 bits. Anything else, including "7" and 7.0, returns null."""
    return regexp_extract(marked, r"^(-?[0-9]+)\|", 1).try_cast("bigint")


def as_text(marked: Column) -> Column:
    """Decode a JSON string, returning null for any other type."""
    return when(marked.startswith("|"), substr(marked, lit(2)))


def as_decimal(marked: Column, decimal_type: str) -> Column:
    """Decode a JSON number, rounding its exact value half away from zero; null if non-numeric or on overflow."""
    number = regexp_extract(marked, rf"^({_NUMBER_PATTERN})\|", 1)
    # Treat tiny values as zero, because exact rounding of a number like 1e-999999999 would hang.
    is_negligible = F.abs(number.try_cast("double")) < 1e-40
    return when(is_negligible, "0").otherwise(number).try_cast(decimal_type)


def as_timestamp(marked: Column) -> Column:
    """Decode a JSON string as a 'yyyy-MM-dd HH:mm:ss' timestamp, returning null if invalid."""
    timestamp_text = regexp_extract(
        marked, r"^\|(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\z", 1
    )
    return timestamp_text.try_cast("timestamp_ntz")


def parse_all_fields(json_text: Column) -> Column:
    """Parse all top-level fields into a map of marked values; null if not a single JSON object.

    Nested arrays and objects become compact JSON with marked scalars and sorted, deduplicated keys.
    """
    marked = regexp_replace(json_text, _NEXT_NESTED_SCALAR_PATTERN, '$1"$2|$3"')
    fields = _evaluate_once(
        _parse_object(marked, "map<string, string>"), _keep_last_per_key
    )
    return transform_values(
        fields,
        lambda _, value: when(_is_nested(value), _sort_keys(value)).otherwise(value),
    )


def format_json_value(marked: Column) -> Column:
    """Format a ``parse_all_fields`` value: strings unquoted, JSON null as null, others as compact JSON."""
    return (
        when(marked.startswith("|"), as_text(marked))
        .when(
            _is_nested(marked),
            regexp_replace(marked, _NEXT_TAGGED_VALUE_PATTERN, "$1$2$3$4"),
        )
        .when(has_value(marked), substring_index(marked, "|", 1))
    )


def _is_nested(marked: Column) -> Column:
    return marked.startswith("{") | marked.startswith("[")


def _sort_keys(nested_json: Column) -> Column:
    """Sort keys recursively via VARIANT. It rejects duplicate keys, so deduplicate and retry on failure."""
    variant = coalesce(
        try_parse_json(nested_json),
        try_parse_json(_deduplicate_nested_keys(nested_json)),
    )
    return coalesce(to_json(variant), nested_json)


def _deduplicate_nested_keys(nested_json: Column) -> Column:
    """Rebuild valid JSON using a token stack (top at index 0), keeping the last value for each key."""

    def build_object(items: Column) -> Column:
        def join_members(keys: Column) -> Column:
            def format_member(key: Column, index: Column) -> Column:
                is_last = array_position(keys, key) == index + 1
                return when(is_last, concat_ws(":", key, items[2 * index]))

            return array_join(transform(keys, format_member), ",")

        keys = F.filter(items, lambda _, index: index % 2 == 1)
        return concat(lit("{"), _evaluate_once(keys, join_members), lit("}"))

    def build_array(items: Column) -> Column:
        return concat(lit("["), array_join(reverse(items), ","), lit("]"))

    def reduce_stack(
        stack: Column, open_token: str, build: Callable[[Column], Column]
    ) -> Column:
        open_position = array_position(stack, open_token).cast("int")
        remaining_stack = F.slice(stack, open_position + 1, size(stack))
        return array_prepend(
            remaining_stack, _evaluate_once(F.slice(stack, 1, open_position - 1), build)
        )

    def consume_token(stack: Column, token: Column) -> Column:
        reduced_stack = when(token == "}", reduce_stack(stack, "{", build_object))
        reduced_stack = reduced_stack.when(
            token == "]", reduce_stack(stack, "[", build_array)
        )
        return reduced_stack.otherwise(array_prepend(stack, token))

    tokens = regexp_extract_all(
        nested_json, lit(rf'"{_STRING_BODY_PATTERN}"|[\[\]{{}}]'), 0
    )
    return aggregate(tokens, array().cast("array<string>"), consume_token)[0]


def _parse_object(json_text: Column, schema: str) -> Column:
    """Parse text that must be exactly one JSON object, returning null for anything else.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array, followed by a sentinel derived from its hash. The sentinel is
    parsed as the second element only if the text contains exactly one value.
    """

    def parse(document: Column) -> Column:
        sentinel = xxhash64(document).cast("string")
        wrapped = concat(
            lit("["), document, lit(f',{{"{_SENTINEL_KEY}":"'), sentinel, lit('"}]')
        )

        def unwrap_if_valid(values: Column) -> Column:
            has_sentinel = get(values, 1)[_SENTINEL_KEY].cast("string") == sentinel
            return when((size(values) == 2) & has_sentinel, values[0])

        return _evaluate_once(
            from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS),
            unwrap_if_valid,
        )

    return _evaluate_once(json_text, parse)


def _keep_last_per_key(fields: Column) -> Column:
    keys = reverse(map_keys(fields))
    last_entries = F.filter(
        reverse(map_entries(fields)),
        lambda entry, index: array_position(keys, entry["key"]) == index + 1,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
