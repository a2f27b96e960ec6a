"""Test the generic operators against brute-force implementations and on skewed keys."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import assert_same_rows, create_df, collect_records, settings, tuples
from tillbook.operators import joins, ordered, pairs, paths
from tillbook.operators.components import connected_components
from tillbook.operators.constraints import ConstraintError, count_constraint_violations
from tillbook.operators.inserts import append_rows, apply_defaults
from tillbook.operators.joins import lookup_join
from tillbook.operators.mutations import get_changed_rows, delete_where, update_where
from tillbook.operators.ordered import RunningAggregate
from tillbook.sources.schema import CUSTOMERS, PRODUCTS
from tillbook.sources.scratch import create_local_df
from tillbook.sources.warehouse import Warehouse

NOW = datetime(2024, 3, 31, 8)
FIXED_PARTITION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in tuples(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def create_edges_df(spark, edges, columns=("source", "target")):
    return create_local_df(
        spark, sorted(set(edges)), ", ".join(f"{name} bigint" for name in columns)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = [1] * 40 + [None] * 20 + [9] * 20 + [2, 3]
    fact_df = create_local_df(spark, list(enumerate(keys)), "id bigint, key bigint")
    dim_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, v string"
    )
    salted_df = lookup_join(fact_df, dim_df, "key", how, spread_by="id")
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", how))


def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    fact_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    dim_df = spark.range(60_000).toDF("key")
    with settings(spark, FIXED_PARTITION_CONF):
        assert max_partition_fraction(fact_df.join(dim_df, "key")) > 1 / 3
        assert (
            max_partition_fraction(lookup_join(fact_df, dim_df, "key", spread_by="id"))
            < 0.15
        )


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    def create_skewed_df(id_column: str, hot_key: int):
        key = when(col(id_column) % 3 == 0, hot_key).otherwise(col(id_column))
        return spark.range(60_000).toDF(id_column).withColumn("key", key)

    left_df = create_skewed_df("a", 1)
    right_df = create_skewed_df("b", 2)
    with settings(spark, FIXED_PARTITION_CONF):
        joined_df = joins.many_to_many_join(
            left_df, right_df, "key", spread_by=("a", "b")
        )
        assert max_partition_fraction(joined_df) < 0.15
        assert sorted(tuples(joined_df)) == sorted(
            tuples(left_df.join(right_df, "key"))
        )


def test_lookup_join_matches_hot_keys_beyond_salting_limit(spark, as_if_large):
    fact_df = spark.range(1_000).withColumn("key", col("id") % 100)
    assert (
        lookup_join(
            fact_df, spark.range(100).toDF("key"), "key", spread_by="id"
        ).count()
        == 1_000
    )


def test_running_totals_and_lead_values_span_partition_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", "hot", f"g{i % 50}"]),
            i,
            rng.choice([None, -1, 5]),
        )
        for i in range(3_000)
    ]
    expected_rows, groups = [], defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    for group_rows in groups.values():
        total = None
        for row, next_row in zip(group_rows, [*group_rows[1:], None]):
            expected_rows.append((*row, total, next_row and next_row[1]))
            total = total if row[2] is None else (total or 0) + row[2]

    rng.shuffle(rows)
    actual_df = ordered.add_running_aggregates(
        create_local_df(spark, rows, "group string, id bigint, value bigint"),
        {"total": RunningAggregate("sum", col("value"))},
        following={"next_id": col("id")},
        group_by=["group"],
        order_by=["id"],
    )
    assert_same_rows(actual_df, expected_rows)


def test_row_numbering_balances_partitions_despite_large_id_gaps(spark):
    df = spark.range(40_000).withColumn(
        "key", col("id") + (col("id") > 39_990).cast("bigint") * 2**60
    )
    with settings(spark, FIXED_PARTITION_CONF):
        numbered_df = ordered.add_row_numbers(
            df, "number", order_by=["key"], start=2**40
        )
        assert max_partition_fraction(numbered_df) < 0.2
        assert numbered_df.filter(col("number") != col("id") + 2**40).isEmpty()


@pytest.mark.parametrize("tied", [5_000, None])
def test_preceding_aggregates_distribute_tied_rows_across_partitions(spark, tied):
    position = when(col("id") % 2 == 0, lit(tied)).otherwise(col("id"))
    df = spark.range(40_000).withColumns({"group": lit(1), "position": position})
    with settings(spark, FIXED_PARTITION_CONF):
        counts_df = ordered.add_strictly_preceding_aggregates(
            df,
            {"before": RunningAggregate("sum", lit(1))},
            position=col("position"),
            group_by=["group"],
            spread_by="id",
        )
        assert max_partition_fraction(counts_df) < 0.2
        assert tuples(counts_df.filter("id % 2 = 0").select("before").distinct()) == [
            (tied and 2_500,)
        ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((1_500, leaf) for leaf in range(1_000, 1_400))]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(150)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(create_edges_df(spark, edges, ("node", "other")))
    assert_same_rows(
        actual_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def build_cyclic_graph(length: int) -> list[tuple[int, int]]:
    """Return the edges of a chain with shortcuts, a cycle and a self-loop.

    The cycle branches off the chain's midpoint and has its own downstream nodes.
    """
    chain = [(node, node + 1) for node in range(length)]
    shortcuts = [(node, node + 3) for node in range(0, length - 3, 7)]
    cycle = [
        (length // 2, 900),
        (900, 901),
        (901, 902),
        (902, 900),
        (902, 903),
        (903, 904),
    ]
    return [*chain, *shortcuts, *cycle, (950, 950), (950, 951)]


@pytest.fixture(params=["doubling", "fixed stride"])
def graph(request, monkeypatch):
    if request.param == "doubling":
        return build_cyclic_graph(300)
    monkeypatch.setattr(paths, "JUMPS_PER_EDGE", 0)
    monkeypatch.setattr(paths, "JUMP_ALLOWANCE", 0)
    return build_cyclic_graph(12)


def test_reachable_nodes_match_breadth_first_search(spark, graph):
    roots, expected_rows = [0, 5, 901, 999], []
    for root in roots:
        visited, frontier, distance = set(), {root}, 0
        while frontier:
            expected_rows += [(root, node, distance) for node in frontier]
            visited |= frontier
            frontier, distance = {
                dst for src, dst in graph if src in frontier
            } - visited, distance + 1

    roots_df = create_local_df(spark, [(root,) for root in roots], "root bigint")
    assert_same_rows(
        paths.find_reachable_nodes(create_edges_df(spark, graph), roots_df),
        expected_rows,
    )


def test_node_depths_exclude_cycles_and_downstream_nodes(spark, graph):
    nodes = {node for edge in graph for node in edge} | {999}
    nodes_df = create_local_df(spark, [(node,) for node in nodes], "node bigint")
    expected_rows = [(node, node) for node in nodes if node < 900] + [(999, 0)]
    assert_same_rows(
        paths.compute_node_depths(create_edges_df(spark, graph), nodes_df),
        expected_rows,
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_frequent_pairs_match_brute_force_counts(spark, block_size):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(60), size) for size in [60, 35, 35, 20, *[4] * 30, *[1] * 5]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected_rows = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]

    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    basket_items = create_local_df(spark, basket_items, "basket bigint, item bigint")
    assert_same_rows(pairs.find_frequent_pairs(basket_items, block_size), expected_rows)


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(300_000).select(
        lit(0).cast("bigint").alias("basket"), col("id").alias("item")
    )
    basket_items_df = large_basket_df.union(
        create_local_df(spark, [(1, 5), (1, 6)], "basket bigint, item bigint")
    )
    assert tuples(pairs.find_frequent_pairs(basket_items_df)) == [(5, 6, 2, 2, 2, 2)]


def test_mutations_use_original_values_and_skip_null_conditions(spark):
    df = create_local_df(
        spark,
        [(1, 2, True), (3, 4, None), (None, None, True)],
        "a int, b int, c boolean",
    )
    swap = {"a": col("b"), "b": col("a")}
    assert tuples(update_where(df, col("c"), swap))[:2] == [(2, 1, True), (3, 4, None)]
    assert tuples(get_changed_rows(df, col("c"), swap)) == [(1, 2, True)]
    assert tuples(delete_where(df, col("c"))) == [(3, 4, None)]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    df = create_local_df(
        spark, [("Ada", None)], "customer_name string, created_at timestamp_ntz"
    )
    (row,) = collect_records(apply_defaults(df, CUSTOMERS, NOW))
    assert (row["country"], row["created_at"], row["updated_at"]) == ("USA", None, NOW)


def test_nulls_violate_primary_key_but_not_unique_constraint(spark):
    products_df = create_df(spark, PRODUCTS, [{"product_id": 1}, {"product_id": 1}, {}])
    violations_df = count_constraint_violations(products_df, PRODUCTS).filter(
        "violations > 0"
    )
    expected_rows = [
        ("primary_key", "product_id", 2),
        ("not_null", "product_name", 3),
        ("not_null", "price", 3),
    ]
    assert_same_rows(violations_df, expected_rows)


def test_constraint_violation_rejects_entire_insert(spark, target):
    warehouse = Warehouse(spark, target)

    def insert_customers(*emails: str) -> None:
        df = create_local_df(
            spark,
            [("Ada", email) for email in emails],
            "customer_name string, email string",
        )
        with warehouse.transaction():
            warehouse.create(CUSTOMERS)
            append_rows(warehouse, CUSTOMERS, df, order_by=["email"], now=NOW)

    insert_customers("b@example.com", "a@example.com")
    with pytest.raises(ConstraintError, match="unique on email"):
        insert_customers("c@example.com", "a@example.com")
    stored_df = Warehouse(spark, target).read(CUSTOMERS).select("customer_id", "email")
    assert_same_rows(stored_df, [(1, "a@example.com"), (2, "b@example.com")])
    assert warehouse.next_id(CUSTOMERS) == 3
