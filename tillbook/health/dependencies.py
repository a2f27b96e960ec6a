"""Dependency graph analysis for database objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.money import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.mutations import update_where
from tillbook.operators.paths import compute_node_depths, find_reachable_nodes
from tillbook.sources.scratch import stage

DERIVED_KINDS = ("view", "summary")


def build_dependency_edges(objects: DataFrame) -> DataFrame:
    """Return distinct edges within ``objects``, from upstream ``source`` to ``target`` id."""
    full_name = concat("schemaname", lit("."), "object_name")
    sources = objects.select(full_name.alias("name"), col("object_id").alias("source"))
    targets = objects.select(
        explode("depends_on").alias("name"), col("object_id").alias("target")
    )
    return (
        lookup_join(targets, sources, "name", spread_by="target")
        .select("source", "target")
        .distinct()
    )


def drop_cascade_impact(objects: DataFrame) -> DataFrame:
    """Return the count, size and maximum distance of each table's transitive dependents.

    Enumerating every table's dependents would be quadratic when many tables lead to one hub node.
    To avoid that, leaves are collapsed into their parents, and tables with the same direct
    dependents share one traversal.
    """
    by_target = build_dependency_edges(objects).groupBy(
        col("target").alias("object_id")
    )
    nodes = objects.join(
        by_target.agg(collect_list("source").alias("needs")), "object_id", "left"
    )
    nodes = nodes.select(
        col("object_id").alias("node"),
        "needs",
        (col("object_kind") == "table").alias("is_table"),
        lit(1).cast("bigint").alias("objects"),
        col("object_kind").isin(*DERIVED_KINDS).cast("bigint").alias("views"),
        coalesce_zero("size_bytes").alias("bytes"),
        lit(0).alias("height"),
    )
    # Collapse twice to cover indexes on table partitions. The remaining nodes are traversed.
    nodes = _collapse_leaves(_collapse_leaves(stage(nodes)))
    edges = nodes.select(explode("needs").alias("source"), col("node").alias("target"))
    tables = stage(_with_shared_root(nodes.filter("is_table"), edges))

    reachable = find_reachable_nodes(edges, tables.filter("node = root")).filter(
        "distance > 0"
    )
    node_metrics = lookup_join(reachable, nodes, "node", spread_by="root")
    impact = node_metrics.withColumn("height", col("height") + col("distance")).groupBy(
        "root"
    )
    impact = impact.agg(struct(*_impact_aggregates()).alias("walk"))
    return lookup_join(tables, impact, "root", "left", spread_by="node").select(
        col("node").alias("object_id"),
        (col("objects") - 1 + coalesce_zero("walk.objects")).alias("dependent_count"),
        (col("views") + coalesce_zero("walk.views")).alias("view_count"),
        (col("bytes") + coalesce_zero("walk.bytes")).alias("freed_bytes"),
        greatest("height", "walk.height").alias("max_distance"),
    )


def view_refresh_order(objects: DataFrame) -> DataFrame:
    """Assign each view and materialized view a refresh ``wave`` in topological order.

    An object's wave is one more than the highest wave among its dependencies. Objects in or
    downstream of a cycle are marked ``blocked``.
    """
    views = objects.filter(col("object_kind").isin(*DERIVED_KINDS))
    nodes = views.withColumn("node", col("object_id"))
    return nodes.join(
        compute_node_depths(stage(build_dependency_edges(views)), nodes), "node", "left"
    ).select(
        "object_id",
        "schemaname",
        "object_name",
        (col("depth") + 1).alias("wave"),
        col("depth").isNull().alias("blocked"),
    )


def _impact_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("objects", "views", "bytes")]
    return [*sums, F.max("height").alias("height")]


def _collapse_leaves(nodes: DataFrame) -> DataFrame:
    """Merge each non-table leaf that has a single parent into that parent, combining metrics."""
    parents = nodes.select(
        explode("needs").alias("node"), lit(True).alias("needed")
    ).distinct()
    is_leaf = isnull("needed") & ~col("is_table") & (array_size("needs") == 1)
    leaf_updates = {
        "node": get("needs", 0),
        "needs": lit(None),
        "height": col("height") + 1,
    }
    grouped = update_where(
        nodes.join(parents, "node", "left"), is_leaf, leaf_updates
    ).groupBy("node")
    parent_attrs = F.max("needs").alias("needs"), bool_or("is_table").alias("is_table")
    return stage(grouped.agg(*parent_attrs, *_impact_aggregates()))


def _with_shared_root(tables: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the traversal ``root``: the lowest id among tables with the same direct dependents.

    A table that has dependencies may be part of a cycle, so it is always its own root.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "target")) for seed in (0, 1))
    digests = edges.groupBy(col("source").alias("node")).agg(
        array(*hashes).alias("digest")
    )
    solo_key = when(isnotnull("needs"), col("node"))
    keyed = tables.join(digests, "node", "left").withColumn(
        "alike", struct("digest", solo_key)
    )
    roots = keyed.groupBy("alike").agg(F.min("node").alias("root"))
    return lookup_join(keyed, roots, "alike", spread_by="node").select(
        *tables.columns, "root"
    )
