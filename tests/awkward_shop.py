"""A small shop dataset built from the edge-case values most likely to break a job.

All data, including names, emails and malformed messages, is synthetic. Each table is skewed so
that one hot key holds about a third of the rows, and ids range from negative to beyond 32 bits.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillbook.sources import schema
from tillbook.sources.schema import TableSpec

BLOAT_MARKER = "DELETED ROW FOR BLOAT"
NAMES = [
    *("Ada Lind", "ada lind", "Ada Lind ", "", "Zoë", "Zoë", "￮", "😀 Bo", "Cy", "Di"),
    *("Ria_dup", "Standup", "dup", "Ria_DUP", "Ria_dup ", "a\ndup", "x_dup\n", "😀dup"),
    *("😀" * 251, "n" * 252, "n" * 255),
]
PHONES = [None, "", "n/a", "123456", "555-0100", "(555) 0100", "٥٥٥٠١٠٠", "5" * 50]
TIMES = [
    None,
    *map(
        datetime.fromisoformat,
        (
            *(
                "2020-02-29 12:00",
                "2022-02-28 12:00",
                "2022-03-01",
                "2024-02-29 11:59:59.999999",
            ),
            *(
                "2024-02-29 12:00",
                "2023-10-01 00:30",
                "2024-12-30",
                "2025-01-05 23:59:59",
            ),
            *(
                "2025-01-29",
                "2025-01-29 00:00:00.000001",
                "2025-03-01",
                "2025-03-17",
                "2025-03-31",
            ),
            *(
                "2025-03-17 00:00:00.000001",
                "2025-05-16",
                "2025-05-16 00:00:01",
                "2025-06-09",
            ),
            *("2025-06-15 23:59:59.999999", "2025-06-16", "2031-01-01"),
        ),
    ),
]
STATUSES = [*["completed"] * 6, "Completed", "completed ", "shipped", "", None]
AMOUNTS = [
    None,
    *map(Decimal, "0 0.01 -20.50 10 10 30 500 500.01 750 99999999.99".split()),
]
DOCUMENTS = [
    *(
        None,
        "",
        "null",
        "[]",
        "7",
        '{"id": 1',
        '{"id": 1} x',
        "{'id': 1}",
        "{}",
        '{"id": "1"}',
    ),
    *(
        '{"id": null}',
        '{"id": 1.5}',
        '{"ID": 1}',
        '{"inner": {"id": 1}}',
        ' {"id": -2} ',
    ),
]
STATEMENTS = [
    *["SELECT $1"] * 4,
    *(None, "", "select $1", "pg_stat", "x pg\nstat y", "PG_STAT", "pgstat"),
    *("😀" * 60 + "a", "😀" * 60 + "b", "SELECT a\nFROM t0 WHERE b = $1"),
]
SIZES = [None, 0, 10239, 10240, 10752, 10485247, 10485248, 2**40, 2**54, -10752]


def tables(seed: int = 7) -> dict[TableSpec, list[dict]]:
    """Generate rows for every source table that the jobs read."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [-3, 0, *range(5, 5 + count - 4), 2**33, 2**33 + 9]

    def skewed_choice(values: list) -> object:
        return values[2] if rng.random() < 1 / 3 else choice(values)

    def random_timestamp() -> datetime | None:
        uniform_timestamp = datetime(2025, 6, 20) - timedelta(
            hours=rng.randrange(20_000)
        )
        return choice([choice(TIMES), uniform_timestamp])

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 5) + [rows[7]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def random_contact() -> dict:
        return {
            "phone": choice([*PHONES, f"+1 555 01{rng.randrange(30):02d}"]),
            "address": choice([None, "", '1 "Elm" Road\nUnit 2', "2 Oak Lane"]),
            "city": choice([None, "Ayr", "ayr", "é" * 100]),
            "state": choice([None, "QC"]),
            "zip_code": choice([None, "00001", "z" * 20]),
        }

    customer_ids = generate_ids(60)
    product_ids = generate_ids(25)
    order_ids = generate_ids(400)
    emails = [
        template.format(number)
        for number in range(30)
        for template in (
            "u{}@example.com",
            "U{}@example.com ",
            "dup_u{}@example.com",
            "É{}@example.com",
        )
    ] + ["", " ", "dup_", "e" * 252, "é1@example.com"]
    customers = [
        {
            "customer_id": key,
            "customer_name": choice(NAMES),
            "email": email,
            **random_contact(),
        }
        | {
            "country": choice([None, "USA", "Peru", "c" * 101]),
            "created_at": random_timestamp(),
        }
        for key, email in zip(customer_ids, rng.sample(emails, 60))
    ]
    products = [
        {
            "product_id": key,
            "product_name": choice(["Rope", "Rope", "Tent", "", "p" * 256]),
            "category": choice([None, "Boats", "boats", "Boats ", "ALL"]),
            "price": choice(AMOUNTS[1:]),
            "stock_quantity": choice([None, 0, -4, 9]),
            "sku": choice([None, None, "", "A", f"S{key}", f"T{key}"]),
        }
        for key in product_ids
    ]
    orders = [
        {
            "order_id": key,
            "customer_id": skewed_choice([*customer_ids[:35], 2**33, 4444]),
            "order_date": random_timestamp(),
            "status": choice(STATUSES),
            "total_amount": choice(AMOUNTS),
            "shipping_address": choice([None, "Shipping address padding. " * 3]),
            "billing_address": choice([None, "Billing address padding. " * 3]),
            "shipping_method": choice([*[None] * 8, "😀" * 50, "s" * 51]),
            "notes": choice(
                [
                    None,
                    None,
                    "",
                    BLOAT_MARKER,
                    BLOAT_MARKER + " ",
                    BLOAT_MARKER.lower(),
                    'a,"b"\r\n😀',
                ]
            ),
            "created_at": random_timestamp(),
        }
        for key in order_ids
    ]
    order_items = [
        {
            "order_item_id": key,
            "order_id": skewed_choice([*order_ids, 5555]),
            "product_id": skewed_choice([*product_ids[:-1], 6666]),
            "quantity": choice([1, 1, 2, 3, 0, -1]),
            "unit_price": Decimal(
                choice([*["0.05", "10.01", "3.33", "0"] * 9, "99999999.99"])
            ),
            "discount": choice(
                [None, *map(Decimal, "0 0 50 33.33 100 150 -5".split())]
            ),
        }
        for key in generate_ids(1200)
    ]

    def random_json_document() -> str | None:
        fields = {
            name: choice([None, "", "a", 'q"\n😀', 5, True, [1, "x"]])
            for name in ("a", "b.c", "")
        }
        field_names = rng.sample(sorted(fields), rng.randrange(4))
        valid_json = json.dumps(
            {
                "id": skewed_choice([1, 2, 3, 2**40]),
                **{name: fields[name] for name in field_names},
            }
        )
        return choice([valid_json, valid_json, choice(DOCUMENTS)])

    audit_log = [
        {
            "audit_id": key,
            "table_name": skewed_choice([None, "customers", "orders", "Orders"]),
            "operation": skewed_choice(
                ["INSERT", "DELETE", "UPDATE", "SELECT", "update", None]
            ),
            "user_name": choice([None, "ann", "ann", "😀" * 100, "u" * 101]),
            "logged_at": random_timestamp(),
            "old_data": random_json_document(),
            "new_data": random_json_document(),
        }
        for key in generate_ids(400)
    ]

    def random_signup(key: int) -> dict:
        valid_row = {
            "intake_id": key,
            "batch_id": skewed_choice(list(range(60))),
            "submitted_at": choice(TIMES[:4]),
        }
        valid_row |= {
            "customer_name": choice(NAMES),
            "email": f"new{key}@example.com",
            **random_contact(),
        }
        invalid_overrides = [
            *({"customer_name": None}, {"email": None}, {"customer_name": "n" * 256}),
            *(
                {"zip_code": "z" * 20 + " "},
                {"email": "same@example.com", "state": "s" * 51},
            ),
            *[{"email": "same@example.com"}, {"email": choice(emails)}] * 3,
        ]
        return valid_row | choice([{}, choice(invalid_overrides)])

    payloads = [
        *(
            None,
            "",
            "[]",
            '{"customer_id": 5',
            "{}",
            '{"customer_id": "5"}',
            '{"customer_id": 5}',
        ),
        '{"customer_id": 6, "status": null, "total_amount": 1.005}',
    ]

    def random_csv_line() -> str | None:
        fields = [str(skewed_choice([*order_ids, 5555])), "5", "2", "1.005", "12.5"][
            : choice([4, 5])
        ]
        edge_case_values = [
            "",
            " ",
            " +7 ",
            "-0",
            "1.",
            ".5",
            "1e2",
            "1.5",
            "\t1",
            "٣",
            "999.995",
            "99999999.99",
        ]
        fields[rng.randrange(1, len(fields))] = choice(
            [*edge_case_values, "2147483648", *["3"] * 9]
        )
        return choice(
            [*[",".join(fields)] * 12, None, "", "1,2,3", "1,2,3,4,5,", ",,,"]
        )

    order_changes = [
        {
            "change_id": key,
            "changed_at": choice(TIMES[1:6]),
            "operation": choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"]),
            "order_id": skewed_choice([*order_ids[:50], *range(2**34, 2**34 + 15)]),
            "customer_id": choice([None, *customer_ids[:5]]),
            "order_date": choice([random_timestamp(), datetime(2019, 5, 5)]),
            "status": choice(STATUSES),
            "total_amount": choice(AMOUNTS),
        }
        for key in generate_ids(200)
    ]
    statements = [
        {
            "statement_id": key,
            "started_at": choice(TIMES[1:]),
            "query_text": choice(STATEMENTS),
            "exec_ms": choice(
                [None, *map(Decimal, "0 0.005 1.004 2.5 -1 999999999.999".split())]
            ),
            "rows_returned": choice([None, 0, -1, 10, 2**62]),
        }
        for key in generate_ids(300)
    ]
    object_ids = generate_ids(70)
    qualified_names = [
        f"s{number % 2}.o{number}{choice(['', '_pkey', 'pkey'])}"
        for number in range(70)
    ]
    stored_objects = [
        {
            "object_id": key,
            "schemaname": qualified_name[:2],
            "tablename": choice([None, "t0", "T0", "t1", "", f"own{key}"]),
            "object_name": qualified_name[3:],
            "object_kind": skewed_choice(
                ["table", "index", "view", "summary", "partition", "View", "index"]
            ),
            "size_bytes": choice(SIZES),
            "live_rows": choice([None, 0, -1, 3, 800]),
            "dead_rows": choice([None, 0, 1, 1000]),
            "depends_on": choice(
                [
                    None,
                    *[
                        [
                            skewed_choice([*qualified_names, None, "s0.gone"])
                            for _ in "abc"
                        ]
                    ]
                    * 4,
                ]
            ),
        }
        for key, qualified_name in zip(object_ids, qualified_names)
    ]
    scans = [
        {
            "scan_id": key,
            "scanned_at": choice(TIMES[1:]),
            "object_id": skewed_choice([*object_ids[:60], 7777]),
            "statement_id": skewed_choice([None, 8888, *generate_ids(300)]),
        }
        for key in generate_ids(400)
    ]
    prices = [
        None,
        1.005,
        -2.675,
        0.0,
        99999999.994,
        99999999.995,
        float("nan"),
        float("inf"),
        1e300,
    ]
    exported_orders = [
        {
            "o_orderkey": key,
            "o_custkey": choice([None, 1, 2, 2**40]),
            "o_orderstatus": choice(["F", "P", "O", "f", "F ", None]),
            "o_totalprice": choice(prices),
            "o_orderdate": random_timestamp(),
            "o_orderpriority": choice([None, "1-URGENT", "4-NOT SPECIFIED"]),
        }
        for key in generate_ids(80)
    ]
    messages = [
        {"message_id": key, "received_at": TIMES[1], "payload": choice(payloads)}
        for key in generate_ids(40)
    ]
    return {
        schema.CUSTOMERS: customers,
        schema.PRODUCTS: products,
        schema.ORDERS: orders,
        schema.ORDER_ITEMS: order_items,
        schema.AUDIT_LOG: audit_log,
        schema.CUSTOMER_INTAKE: with_duplicates(
            [random_signup(key) for key in generate_ids(150)]
        ),
        schema.ORDER_INTAKE: with_duplicates(messages),
        schema.ITEM_CSV_LINES: [
            {"line_id": key, "line_text": random_csv_line()}
            for key in generate_ids(400)
        ],
        schema.ORDER_CHANGES: with_duplicates(order_changes),
        schema.STATEMENT_LOG: with_duplicates(statements),
        schema.STORED_OBJECTS: stored_objects,
        schema.OBJECT_SCANS: with_duplicates(scans),
        schema.ORDER_EXPORT: exported_orders,
        schema.PAPER_SIGNUPS: [
            random_signup(key) | {"signup_id": key} for key in generate_ids(80)
        ],
    }
