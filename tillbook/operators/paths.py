"""Shortest and longest paths in a directed graph, with support for cycles and unbounded depth.

Both algorithms traverse the edges (``source``, ``target``) by path doubling. A jump table holds
the node pairs exactly n hops apart (the stride), and self-joining it gives the pairs 2n hops
apart. A path of length n therefore takes about log n passes instead of n.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from tillbook.operators.joins import many_to_many_join, lookup_join
from tillbook.sources.scratch import stage

# The self-join can be quadratic around high-degree nodes, so its size is computed first. Each pass
# adds JUMPS_PER_EDGE rows per edge, or at least JUMP_ALLOWANCE rows, to a budget. The stride only
# doubles once the join fits within that budget.
JUMPS_PER_EDGE = 8
JUMP_ALLOWANCE = 4_000_000
# Materialize the accumulated results every this many passes to keep the query plan small.
PASSES_PER_STAGE = 8


def find_reachable_nodes(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from each ``root``, with its shortest ``distance``.

    Every root is included at distance 0 from itself.
    """
    distance = col("distance")
    visited = roots.select("root", col("root").alias("node"), lit(0).alias("distance"))
    for pass_number, (hop_limit, stride, jumps) in enumerate(
        _iter_strides(edges), start=1
    ):
        frontier = visited.filter(distance >= hop_limit - stride).withColumnRenamed(
            "node", "source"
        )
        discovered = stage(
            many_to_many_join(frontier, jumps, "source", spread_by=("root", "target"))
            .groupBy("root", col("target").alias("node"))
            .agg((F.min(distance) + stride).alias("distance"))
            .join(visited, ["root", "node"], "left_anti")
        )
        visited = _accumulate_results(visited, discovered, pass_number)
        if discovered.filter(distance == hop_limit + stride - 1).isEmpty():
            break
    return visited


def compute_node_depths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``depth``, the length of the longest path ending at it.

    Nodes on or downstream of a cycle have unbounded depth and are omitted.
    """
    depth = col("depth")
    # A node's depth is exact once it is below the hop limit; until then it is capped at the limit.
    targets = edges.select(
        col("target").alias("node"), lit(1).alias("depth")
    ).distinct()
    current = stage(
        nodes.select("node").join(targets, "node", "left").fillna({"depth": 0})
    )
    final = current.filter(depth == 0)
    for pass_number, (hop_limit, stride, jumps) in enumerate(
        _iter_strides(edges), start=1
    ):
        frontier = final.filter(depth >= hop_limit - stride).union(
            current.filter(depth == hop_limit)
        )
        current = stage(
            lookup_join(
                jumps, frontier.toDF("source", "depth"), "source", spread_by="target"
            )
            .groupBy(col("target").alias("node"))
            .agg((F.max(depth) + stride).alias("depth"))
        )
        final = _accumulate_results(
            final, current.filter(depth < hop_limit + stride), pass_number
        )
        # Finite depths are contiguous, so nodes past an empty level are on or downstream of cycles.
        if current.filter(depth == hop_limit + stride - 1).isEmpty():
            break
    return final


def _accumulate_results(
    accumulated: DataFrame, new: DataFrame, pass_number: int
) -> DataFrame:
    combined = accumulated.unionByName(new)
    return combined if pass_number % PASSES_PER_STAGE else stage(combined)


def _iter_strides(edges: DataFrame) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield the current hop limit, the next stride and its jump table per pass, indefinitely."""
    jumps = edges.select("source", "target")
    hop_limit = 1
    stride = 1
    budget_per_pass = max(JUMPS_PER_EDGE * edges.count(), JUMP_ALLOWANCE)
    budget, join_size = 0, None
    while True:
        yield hop_limit, stride, jumps
        hop_limit = hop_limit + stride
        budget = budget + budget_per_pass
        join_size = _estimate_self_join_size(jumps) if join_size is None else join_size
        if join_size <= budget:
            left = jumps.toDF("source", "via")
            right = jumps.toDF("via", "target")
            joined = many_to_many_join(
                left, right, "via", spread_by=("source", "target")
            )
            jumps = stage(joined.select("source", "target").distinct())
            stride = 2 * stride
            budget, join_size = 0, None


def _estimate_self_join_size(jumps: DataFrame) -> float:
    """Estimate the jump table's self-join row count from each node's in-degree and out-degree."""
    endpoints = jumps.select(
        posexplode(array("source", "target")).alias("arrives", "node")
    )
    pairs = F.sum("arrives").cast("double") * F.sum(1 - col("arrives"))
    return (
        endpoints.groupBy("node")
        .agg(pairs.alias("walks"))
        .agg(F.sum("walks"))
        .first()[0]
        or 0
    )
