"""Connected components, for grouping records that are transitively linked by shared keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

# Later iterations are tiny and would otherwise launch as many tasks as the first.
EDGES_PER_TASK = 250_000
_ORDERED_PASSES = 2


def build_edges_by_key(node_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key has multiple ``node`` values, adding the minimum node as ``other``.

    Linking all nodes that share a key to one of them takes O(n) edges instead of O(n^2).
    """
    shared_keys = (
        node_keys.groupBy(*keys)
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter(col("other") != col("last"))
        .drop("last")
    )
    return lookup_join(node_keys, shared_keys, keys, spread_by="node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked node's ``component`` and its ``size``, given edges (``node``, ``other``).

    The component ID is its minimum node. Uses randomised contraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020): in every iteration each
    node merges into its neighbour with the lowest hash. The graph shrinks by a constant factor each
    time, so a chain of n nodes takes about log n iterations, each smaller than the previous one.
    """
    merge_mappings: list[DataFrame] = []
    edges = stage(_deduplicate_edges(edges))
    max_partitions = 1
    while num_partitions := -(-edges.count() // EDGES_PER_TASK):
        edges = edges.coalesce(num_partitions)
        max_partitions = max(max_partitions, num_partitions)
        merge_mappings.append(
            _coalesce_and_stage(
                num_partitions, _select_merge_targets(edges, seed=len(merge_mappings))
            )
        )
        edges = _coalesce_and_stage(
            num_partitions,
            _deduplicate_edges(_relabel_edges(edges, merge_mappings[-1])),
        )

    roots = (
        merge_mappings.pop()
        if merge_mappings
        else edges.withColumnRenamed("other", "target")
    )
    for mapping in reversed(merge_mappings):
        target_roots = roots.select(
            col("node").alias("target"), col("target").alias("root")
        )
        resolved_df = lookup_join(
            mapping, target_roots, "target", "left", spread_by="node"
        )
        roots = resolved_df.select("node", coalesce("root", "target").alias("target"))

    roots = _coalesce_and_stage(max_partitions, roots)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots, components, "target", spread_by="node").drop("target")


def _coalesce_and_stage(num_partitions: int, df: DataFrame) -> DataFrame:
    return stage(df.coalesce(num_partitions)).coalesce(num_partitions)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's merge ``target``: itself or a neighbour, whichever has the lowest hash.

    The first iterations compare node IDs instead of hashes, which fully contracts any star graph
    centred on its minimum node.
    """

    def priority(column: str):
        return col(column) if seed < _ORDERED_PASSES else xxhash64(lit(seed), column)

    preferred_node = when(priority("node") < priority("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), preferred_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", priority("target")).alias("target")
    )


def _relabel_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    joined_df = edges
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        new_labels = targets.toDF(endpoint, f"new_{endpoint}")
        joined_df = lookup_join(
            joined_df, new_labels, endpoint, spread_by=opposite, keys_like=edges
        )
    return joined_df.selectExpr("new_node AS node", "new_other AS other")
