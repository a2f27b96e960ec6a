"""Entity resolution, tuning recommendations and sampling. All personal data is synthetic."""

import math
import random
import string
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import awkward_shop
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_records,
    rows_read,
    tuples,
    write_tables,
)
from tillbook.health.tuning import recommend
from tillbook.quality.jobs import match_paper_signups, orphan_rows, sample_shop_database
from tillbook.quality.people import match_similar_records
from tillbook.sources import schema

CUSTOMER_DETAIL_COLUMNS = ("customer_name", "email", "phone", "address", "zip_code")


def test_records_fuzzy_match_on_two_fields(spark):
    accounts = {
        1: ("José O'Neil", "jo@example.com", "+1 555 010 0001", None, None),
        2: (
            "ONEIL, Jose",
            "other@example.com",
            "1-555-010-0001",
            "4 Elm Road",
            "00001",
        ),
        3: (
            "Mary O'Neil",
            "mary@example.com",
            "+1 555 010 0001",
            "4 Elm Road",
            "00001",
        ),
        4: ("Jose ONeil", "jo2@example.com", None, "5 Elm Road", "00001"),
        5: ("Ann Lee", "ann.lee@example.com", None, "9 Birch Street", "00002"),
        6: ("Ann Lee_dup", "dup_ann.lee@example.com", None, None, None),
        7: ("Guest", "a@example.com", "555 010 9999", None, None),
        8: ("Guest", "guest8@example.com", "555 010 9999", None, None),
    }
    signups = {
        1: ("Jose Oniel", "new@example.com", None, "4 elm rd.", "00001"),
        2: ("Ann Lee", "x@example.com", None, "9 Brich St", "00002"),
        3: ("ann lee", "annlea+shop@example.com", None, None, None),
        4: ("Bo Ek", "nobody@example.com", "n/a", "", None),
        5: ("Bo Ek", "nobody@example.com", "n/a", "", None),
        6: ("Cy Dahl", "cy@example.com", None, None, None),
        7: ("Cy Dhal", " CY@example.com", None, None, None),
        8: (None, None, None, None, None),
        9: ("Anne Lee", "y@example.com", None, "9 Burch Str", "00002"),
        10: ("Di Fox", "z@example.com", None, "a very long address " * 20_000, "00003"),
        11: (
            "Di Fox",
            "fox@example.com",
            None,
            "a very long address " * 20_000 + "b",
            "00003",
        ),
    }
    input_dfs = [
        create_df(
            spark,
            spec,
            [
                {spec.key: key, **dict(zip(CUSTOMER_DETAIL_COLUMNS, row))}
                for key, row in rows.items()
            ]
            * copies,
        )
        for spec, rows, copies in [
            (schema.CUSTOMERS, accounts, 1),
            (schema.CUSTOMER_INTAKE, signups, 2),
        ]
    ]
    matches_by_person = defaultdict(dict)
    for row in collect_records(match_similar_records(*input_dfs)):
        matches_by_person[row["person_kind"], row["person_id"]][
            row["record_kind"], row["record_id"]
        ] = row["matched_on"]
    assert matches_by_person == {
        ("account", 1): {
            ("account", 1): "name and phone",
            ("account", 2): "name and address; name and phone",
            ("sign_up", 1): "name and address",
        },
        ("account", 5): {
            ("account", 5): "name and address; name and email",
            ("account", 6): "name and email",
            ("sign_up", 2): "name and address",
            ("sign_up", 3): "name and email",
            ("sign_up", 9): "name and address",
        },
        ("sign_up", 6): {
            ("sign_up", 6): "name and email",
            ("sign_up", 7): "name and email",
        },
        ("sign_up", 10): {
            ("sign_up", 10): "name and address",
            ("sign_up", 11): "name and address",
        },
    }


def test_matches_first_letter_typos_but_not_distinct_people_with_similar_names(spark):
    rows = [
        ("Carl Jones", "a1@example.com", "555 010 0001", "3 Elm Road", "00001", "Ayr"),
        ("Jones, Karl", "b2@example.com", "555 010 0001", "3 Elm Road", "00001", "Ayr"),
        ("Jan Lee", "c3@example.com", None, "12 Main St", "80014", "Denver"),
        ("Jon Lee", "d4@example.com", None, "12 Main St", "73301", "Austin"),
        (
            "John Smith",
            "john.smith@a.example",
            "555 010 0002",
            "1 Oak Lane",
            "00002",
            "Bath",
        ),
        (
            "John Smith",
            "john.smith@b.example",
            "555 010 0003",
            "7 Ash Road",
            "00003",
            "York",
        ),
        ("Al Roe", "e5@example.com", "+999 000 000 0100", None, None, None),
        ("Al Roe", "f6@example.com", "+999 000 000 0100", None, None, None),
    ]
    accounts = [
        dict(zip(("customer_id", *CUSTOMER_DETAIL_COLUMNS, "city"), (n, *row)))
        for n, row in enumerate(rows)
    ]
    input_dfs = create_df(spark, schema.CUSTOMERS, accounts), create_df(
        spark, schema.CUSTOMER_INTAKE, []
    )
    assert sorted(
        tuples(match_similar_records(*input_dfs).select("record_id", "person_id"))
    ) == [(0, 0), (1, 0)]


def test_matches_shared_addresses_without_materializing_name_variants(spark):
    rng, matches = random.Random(4), []
    names = ["".join(rng.choices(string.ascii_lowercase, k=16)) for _ in range(600)]
    accounts = [
        {
            "customer_id": n,
            "customer_name": name,
            "address": f"{n % 20} Elm Road",
            "zip_code": "00001",
        }
        for n, name in enumerate([*names, names[0][1:] + "x", names[1][:-1]])
    ]
    input_dfs = create_df(spark, schema.CUSTOMERS, accounts), create_df(
        spark, schema.CUSTOMER_INTAKE, []
    )
    num_rows_read = rows_read(
        spark,
        lambda: matches.extend(collect_records(match_similar_records(*input_dfs))),
    )
    assert {row["record_id"]: row["person_id"] for row in matches} == {
        0: 0,
        1: 1,
        600: 0,
        601: 1,
    }
    assert num_rows_read < 12 * len(accounts)


def test_generates_variants_once_for_duplicate_names_on_a_hot_phone_key(spark):
    names, matches = ["Wilhelmina Featherstonehaugh"] * 3_000, []
    names += ["Featherstonehaugh, Vilhelmina", "Cy Dahl", "Cy Dhal", "Bo Ek"]
    signups = [
        {"intake_id": n, "customer_name": name, "phone": "555 010 0001"}
        for n, name in enumerate(names)
    ]
    input_dfs = create_df(spark, schema.CUSTOMERS, []), create_df(
        spark, schema.CUSTOMER_INTAKE, signups
    )
    num_rows_read = rows_read(
        spark,
        lambda: matches.extend(collect_records(match_similar_records(*input_dfs))),
    )
    expected_person_ids = dict.fromkeys(range(3_001), 0) | {3_001: 3_001, 3_002: 3_001}
    assert {
        row["record_id"]: row["person_id"] for row in matches
    } == expected_person_ids
    assert num_rows_read < 60 * len(signups)


def test_precision_and_recall_with_injected_typos_and_hard_negatives(spark, tmp_path):
    rng = random.Random(3)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))

    def make_person(first_name: str, last_name: str) -> dict:
        return {
            "customer_name": f"{first_name} {last_name}",
            "email": f"{first_name}.{last_name}@{random_word()}.example",
            "phone": f"555 {rng.randrange(10**7):07d}",
            "address": f"{rng.randint(1, 9)} {random_word()} Road",
            "city": random_word(),
            "zip_code": f"{rng.randrange(10**5):05d}",
        }

    def make_noisy_duplicate(account: dict) -> dict:
        """Copy an account, changing one contact detail and adding typos to a third of the text fields."""
        changed_columns = rng.choice(
            [["email"], ["phone"], ["address", "city", "zip_code"]]
        )
        signup = account | {
            column: make_person(random_word(), random_word())[column]
            for column in changed_columns
        }
        for column in ("customer_name", "email", "address", "city"):
            if rng.random() < 1 / 3:
                text = signup[column]
                position = rng.randrange(len(signup[column]) - 1)
                bigram = text[position : position + 2]
                typo = rng.choice(
                    [bigram[1], bigram[0] + bigram, "x" + bigram[1], bigram[::-1]]
                )
                signup[column] = text[:position] + typo + text[position + 2 :]
        return signup

    def make_hard_negative(account: dict) -> dict:
        first_name, last_name = account["customer_name"].split()
        relative = {
            column: make_person(random_word(), last_name)[column]
            for column in ("customer_name", "email")
        }
        same_street = make_person(first_name, last_name) | {
            "address": account["address"]
        }
        return rng.choice(
            [make_person(first_name, last_name), account | relative, same_street]
        )

    accounts = [
        make_person(random_word(), random_word()) | {"customer_id": key}
        for key in range(600)
    ]
    signups = [*map(make_noisy_duplicate, accounts), *map(make_hard_negative, accounts)]
    signups = [signup | {"signup_id": key} for key, signup in enumerate(signups)]
    source = write_tables(
        tmp_path, {schema.CUSTOMERS: accounts, schema.PAPER_SIGNUPS: signups}
    )
    matches = collect_records(
        match_paper_signups(spark, source).filter("outcome = 'has_account'")
    )
    true_positives = sum(row["customer_id"] == row["signup_id"] for row in matches)
    assert (
        true_positives / len(matches) > 0.995 and true_positives / len(accounts) > 0.95
    )


def test_tuning_recommendations_reflect_workload_and_storage_stats(spark):
    inventory = [
        (1, "s", "bins", "bins", "table", 1_000, 100, 300, []),
        (2, "s", "bins", "bins_pkey", "index", 0, None, None, ["s.bins"]),
        (3, "s", "bins", "bins_code_key", "index", 0, None, None, ["s.bins"]),
        (4, "s", "bins", "bins_stage_idx", "index", 200, None, None, ["s.bins"]),
        (5, "s", None, "busy", "view", 0, None, None, ["s.needed"]),
        (6, "s", "needed", "needed", "summary", 50, 10, 0, ["s.bins"]),
        (7, "s", 'id"le', 'id"le', "summary", 70, 10, 0, ["s.bins"]),
    ]
    workload = [
        (
            1,
            "/* from elsewhere */ SELECT a FROM s.bins b WHERE b.zone = $1 AND code = $2",
            4,
        ),
        (1, "SELECT a FROM bins WHERE seldom = $1", 2),
        (1, "SELECT a FROM crates WHERE other = $1", 9),
        (5, "SELECT * FROM busy", 5),
    ]
    executions = [
        (object_id, query_text)
        for object_id, query_text, calls in workload
        for _ in range(calls)
    ]
    statement_log = [
        {"statement_id": n, "query_text": execution[1], "exec_ms": Decimal(250)}
        for n, execution in enumerate(executions)
    ]
    scans = [
        {"scan_id": n, "statement_id": n, "object_id": execution[0]}
        for n, execution in enumerate(executions)
    ]
    objects = [dict(zip(schema.STORED_OBJECTS.columns, row)) for row in inventory]
    recommendations_df = recommend(
        create_df(spark, schema.STORED_OBJECTS, objects),
        create_df(spark, schema.OBJECT_SCANS, scans * 2),
        create_df(spark, schema.STATEMENT_LOG, statement_log * 2),
    )
    assert tuples(
        recommendations_df.select("action", "ms_at_stake", "bytes_at_stake", "command")
    ) == [
        (
            "add_summary",
            1_250,
            None,
            'CREATE MATERIALIZED VIEW "s"."busy_stored" AS TABLE "s"."busy"',
        ),
        ("add_index", 1_000, None, 'CREATE INDEX ON "s"."bins" ("zone")'),
        ("vacuum", None, 900, 'VACUUM (ANALYZE) "s"."bins"'),
        ("drop_index", None, 200, 'DROP INDEX "s"."bins_stage_idx"'),
        ("drop_summary", None, 70, 'DROP MATERIALIZED VIEW "s"."id""le"'),
    ]


def test_sample_keeps_ten_percent_of_customers_with_all_related_rows(
    spark, large_shop, target
):
    sql = """
        SELECT customer_id, count(DISTINCT order_id), count(order_item_id)
        FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
        LEFT JOIN shop_order_items USING (order_id) GROUP BY ALL ORDER BY ALL
    """
    population = tuples(run_duckdb_query(large_shop, sql))
    sample = set(tuples(sample_shop_database(spark, large_shop, target)))
    assert sample <= set(population)
    for half in (
        population[: len(population) // 2],
        population[len(population) // 2 :],
    ):
        assert abs(len(sample.intersection(half)) - len(half) / 10) < 4 * math.sqrt(
            len(half) * 0.09
        )
    assert orphan_rows(spark, target).filter("column_name != 'product_id'").isEmpty()


def test_sample_is_independent_of_row_order_and_partitioning(spark, awkward, tmp_path):
    shop_tables = awkward_shop.tables()
    for partition in range(3):
        source = write_tables(
            tmp_path,
            {
                spec: shop_tables[spec][::-1][partition::3]
                for spec in schema.SHOP_TABLES
            },
        )
    assert_same_rows(
        sample_shop_database(spark, source), sample_shop_database(spark, awkward)
    )
    with pytest.raises(ValueError, match="would replace"):
        sample_shop_database(spark, source, source)
