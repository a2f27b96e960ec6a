"""Compare JSON handling with Python's json parser. All messages, valid or malformed, are synthetic."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, create_df, run_duckdb_query, tuples
from tillbook.audit.entries import extract_field_changes, record_id
from tillbook.defaults import LOAD_TIME
from tillbook.ingest.jobs import import_orders_json
from tillbook.ingest.order_messages import MESSAGE_FIELDS, validate_messages
from tillbook.sources.schema import AUDIT_LOG, ORDER_INTAKE

FIELD_NAMES = [field.name for field in MESSAGE_FIELDS]
JSON_VALUES = [
    *(
        "null",
        "true",
        "7",
        "-0",
        "7.0",
        "1e2",
        "07",
        "+7",
        "NaN",
        "-Infinity",
        "[]",
        "[7]",
        "{}",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1e400",
        "1e-400",
    ),
    *(
        "1.005",
        "-1.005",
        "1.00499999999999999999",
        "99999999.994",
        "99999999.995",
        "1005e-3",
    ),
    *(
        "0.004" + "9" * 50,
        "1.00499999999999999999e0",
        '{"a": 1, "a": 2}',
        '{"status": "x"}',
    ),
    *(
        "0e400",
        "1e-999999999",
        "1e999999999",
        "1.",
        "-",
        "nul",
        '"7|"',
        '"|"',
        '"a\\": 1"',
        '["a:", 1]',
    ),
    *(
        '""',
        '"7"',
        '"null"',
        '"a\\n\\u00e9\\""',
        '"a\tb"',
        "'a'",
        '"' + "😀" * 50 + '"',
        '"' + "s" * 51 + '"',
    ),
    *(
        '"2024-02-29 23:59:59"',
        '"2023-02-29 00:00:00"',
        '"2023-10-01 00:30:00"',
        '"2024-1-1 00:00:00"',
    ),
    *(
        '"2024-01-01T00:00:00"',
        '"2024-01-01 24:00:00"',
        '"2024-01-01 00:00:00\\n"',
        '"2024-01-01"',
    ),
    *(
        '"0000-01-01 00:00:00"',
        '"0001-01-01 00:00:00"',
        '"1582-10-10 00:00:00"',
        '"9999-12-31 23:59:59"',
    ),
]
PAYLOAD_TEMPLATES = [
    "%s",
    "%s",
    "%s",
    " %s\n",
    "%s x",
    "%s}",
    "%s,",
    "%s{}",
    "%s,{}]",
    "[%s]",
    "\ufeff%s",
    "/**/%s",
]


def reference_validate_message(payload: str | None) -> tuple:
    """Return a message's validation outcome, followed by its parsed values if it is inserted."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def cast_field(key: str, value):
        if value is None:
            return None
        if key == "customer_id" and type(value) is int and -(2**63) <= value < 2**63:
            return value
        if key == "total_amount" and type(value) in (int, Decimal):
            if Decimal("-99999999.995") < value < Decimal("99999999.995"):
                return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if key == "order_date" and re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", str(value)
        ):
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        if key in FIELD_NAMES[2:] and key != "total_amount" and type(value) is str:
            if key == "notes" or len(value) <= 50:
                return value
        raise ValueError(key)

    try:
        message = json.loads(
            payload, parse_float=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return ("malformed",)
    if not isinstance(message, dict):
        return ("malformed",)
    message = {"status": "pending", "order_date": str(LOAD_TIME)} | message
    try:
        values = [cast_field(key, message.get(key)) for key in FIELD_NAMES]
    except ValueError:
        return ("bad_value",)
    return ("null_value",) if values[0] is None else ("inserted", *values)


def assert_validation_matches_reference(spark, payloads: list[str | None]) -> None:
    messages_df = create_df(
        spark, ORDER_INTAKE, [{"payload": payload} for payload in payloads]
    ).repartition(2)
    validated_df = validate_messages(messages_df, LOAD_TIME).select(
        "payload", "outcome", *FIELD_NAMES
    )
    mismatches = [
        (payload, actual, expected)
        for payload, *actual in tuples(validated_df)
        if tuple(actual[: len(expected := reference_validate_message(payload))])
        != expected
    ]
    assert mismatches == []


def test_validates_every_field_and_value_combination(spark):
    payloads = [
        f'{{"customer_id": 1, "{key}": {value}}}'
        for key in [*FIELD_NAMES, "Status"]
        for value in JSON_VALUES
    ]
    wrapped_payloads = [
        template % '{"customer_id": 1}' for template in PAYLOAD_TEMPLATES
    ]
    assert_validation_matches_reference(
        spark, [*payloads, *wrapped_payloads, *JSON_VALUES, None, "", " "]
    )


@st.composite
def payloads(draw) -> str:
    members = draw(
        st.lists(
            st.tuples(
                st.sampled_from([*FIELD_NAMES, "_seal"]), st.sampled_from(JSON_VALUES)
            ),
            max_size=3,
        )
    )
    text = (
        '{"customer_id": 1'
        + "".join(f', "{key}": {value}' for key, value in members)
        + "}"
    )
    text = draw(st.sampled_from(PAYLOAD_TEMPLATES)) % text
    delete_offset = draw(st.integers(0, 4 * len(text)))
    return (
        text[:delete_offset] + text[delete_offset + draw(st.sampled_from([1, 1_000])) :]
    )


# Skip shrinking: each attempt costs a Spark job, and a failure already lists the mismatched payloads.
@settings(
    max_examples=12,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(payloads(), min_size=200, max_size=200))
def test_validates_random_and_malformed_messages(spark, batch):
    assert_validation_matches_reference(spark, batch)


def test_parses_large_messages_without_truncation(spark):
    extra_fields = {f"key {i}": [i, {"x": None}] for i in range(30_000)}
    assert_validation_matches_reference(
        spark,
        [json.dumps({"notes": 'a"\n' * 300_000, **extra_fields, "customer_id": 1})],
    )


def test_import_assigns_sequential_order_ids_to_inserted_messages(spark, medium_shop):
    ((next_id,),) = tuples(
        run_duckdb_query(medium_shop, "SELECT max(order_id) + 1 FROM shop_orders")
    )
    messages = run_duckdb_query(
        medium_shop, "SELECT DISTINCT message_id, payload FROM order_intake ORDER BY 1"
    )
    expected = []
    for message_id, payload in tuples(messages):
        outcome, *values = reference_validate_message(payload)
        expected.append(
            (message_id, outcome, *([next_id, *values] if values else [None] * 8))
        )
        next_id += bool(values)
    assert_same_rows(import_orders_json(spark, medium_shop), expected)


def test_record_id_requires_top_level_integer(spark):
    cases = {
        '{"id": 1, "id": 2}': 2,
        '{"id": 1, "id": "2"}': 9,
        '{"x": {"id": 1, "id": 1}, "id": 3}': 3,
        '{"\\u0069d": 4}': 4,
        '{"id": 1.0}': 9,
        '{"id": true}': 9,
        '{"id": 9223372036854775808}': 9,
        '{"id": 1}{"id": 1}': 9,
    }
    audit_log_df = create_df(
        spark,
        AUDIT_LOG,
        [{"old_data": '{"id": 9}', "new_data": text} for text in cases],
    )
    assert dict(tuples(audit_log_df.select("new_data", record_id()))) == cases


def test_field_changes_ignore_formatting_and_use_last_value_of_duplicate_keys(spark):
    updates = [
        ('{"a": 1, "b": {"x": 1, "y": [2]}}', '{ "b": {"y": [ 2 ], "x": 1}, "a": 1 }'),
        ('{"a": 1, "a": 2}', '{"a": 2, "b": 0, "a": 3, "b": null}'),
        ('{"a": "\\u00e9", "b": "null", "c": "1"}', '{"a": "é", "b": null, "c": 1}'),
        ('{"a": {"x": 1, "x": 2}, "b": null}', '{"a": [1.5, "\\""]}'),
    ]
    rows = [
        {"audit_id": audit_id, "operation": "UPDATE", "old_data": old, "new_data": new}
        for audit_id, (old, new) in enumerate(updates)
    ]
    expected = [
        (1, "a", "changed", "2", "3"),
        (1, "b", "added", None, None),
        (2, "b", "changed", "null", None),
        (3, "a", "changed", '{"x":2}', '[1.5,"\\""]'),
        (3, "b", "removed", None, None),
    ]
    assert_same_rows(extract_field_changes(create_df(spark, AUDIT_LOG, rows)), expected)


def reference_field_changes(old_json: str, new_json: str) -> list[tuple]:
    class NumberLiteral(str):
        """A JSON number stored as its original text."""

    def to_canonical_json(value) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{to_canonical_json(k)}:{to_canonical_json(value[k])}"
                    for k in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(to_canonical_json, value)) + "]"
        return (
            value
            if isinstance(value, NumberLiteral)
            else json.dumps(value, ensure_ascii=False)
        )

    def parse_fields(text: str) -> dict:
        parsed = json.loads(
            text, parse_int=NumberLiteral, parse_float=NumberLiteral
        ).items()
        return {
            k: v if v is None or isinstance(v, str) else to_canonical_json(v)
            for k, v in parsed
        }

    try:
        old = parse_fields(old_json)
        new = parse_fields(new_json)
    except ValueError:
        return []
    change_types = {
        name: "changed" for name in old.keys() & new.keys() if old[name] != new[name]
    }
    change_types |= dict.fromkeys(old.keys() - new.keys(), "removed")
    change_types |= dict.fromkeys(new.keys() - old.keys(), "added")
    return [
        (name, change_type, old.get(name), new.get(name))
        for name, change_type in change_types.items()
    ]


def test_field_changes_preserve_number_literals_at_any_depth(spark):
    rng = random.Random(1)
    scalars = [
        "10",
        "10.0",
        "1e1",
        "12.50",
        "-0",
        "1" * 40,
        "1" * 39 + "2",
        "true",
        "null",
    ]
    scalars += [
        '""',
        '"10"',
        '"|"',
        '"7|"',
        '"{"',
        '"a\\": 1,"',
        '"\\u00e9\\n"',
        '"é\\n"',
    ]
    malformed = ["01", "1.", "nul", "{1: 2}", "[1,]", "'a'", "1 2"]

    def random_value(depth: int) -> str:
        type_draw = rng.random() if depth else 1
        if type_draw < 0.2:
            return (
                "["
                + " , ".join(random_value(depth - 1) for _ in range(rng.randrange(3)))
                + "]"
            )
        return (
            random_object(depth - 1)
            if type_draw < 0.5
            else rng.choice(scalars * 30 + malformed)
        )

    def random_object(depth: int) -> str:
        keys = rng.choices(
            ['"a"', '"\\u0061"', '"b"', '"|:"', '""'], k=rng.randrange(5)
        )
        return "{" + ", ".join(f"{key} :{random_value(depth)}" for key in keys) + "\n}"

    updates = [(random_object(3), random_object(3)) for _ in range(1_500)]
    updates += [('{"n": 10, "s": "x"}', '{"n": 10, "s": "x", "o": {"k": 1, "k": 2}}')]
    rows = [
        {"audit_id": audit_id, "operation": "UPDATE", "old_data": old, "new_data": new}
        for audit_id, (old, new) in enumerate(updates)
    ]
    expected = [
        (n, *change)
        for n, pair in enumerate(updates)
        for change in reference_field_changes(*pair)
    ]
    assert_same_rows(
        extract_field_changes(create_df(spark, AUDIT_LOG, rows).repartition(2)),
        expected,
    )
