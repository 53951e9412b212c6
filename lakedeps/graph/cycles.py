"""Strongly connected components (SCCs): groups of mutually reachable nodes."""

from itertools import count
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.components import name_groups
from lakedeps.graph.edges import both_directions, degrees, induced_subgraph
from lakedeps.graph.paths import connected_pairs
from lakedeps.graph.propagate import PropagationRule, propagate
from lakedeps.operators.frames import union_all
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import MaterializedFrame, materialize_with_stats

# Keep trimming while each pass retains less than this fraction of the edges.
_TRIM_THRESHOLD = 0.5

# Abandon the transitive closure if any step joins more rows than the larger of these two limits allows.
_PAIRS_PER_EDGE = 10
_PAIRS_ALWAYS_AFFORDABLE = 10_000_000


def cyclic_groups(edges: MaterializedFrame) -> DataFrame:
    """Return ``node``, ``group_name`` and ``group_size`` for each node in an SCC of two or more nodes.

    Cheap passes first trim nodes with no incoming or no outgoing edges, which removes most of a lineage graph.
    If the remaining transitive closure is small, SCCs are derived from it. If it is large, as with a hub or a
    long cycle, fall back to label propagation, which takes more passes but only linear space.
    """
    core = _trim_acyclic_nodes(edges, few_enough=isqrt(_PAIRS_ALWAYS_AFFORDABLE))
    closure = connected_pairs(
        core.rows, max(_PAIRS_ALWAYS_AFFORDABLE, _PAIRS_PER_EDGE * edges.count)
    )
    if closure is None:
        return _group_by_labels(core)
    pair_counts = both_directions(closure).groupBy("source", "target").count()
    return (
        pair_counts.filter("count = 2")
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.expr("min(least(source, target)) AS group_name"),
            F.expr("count(*) + 1 AS group_size"),
        )
    )


def sparse_cyclic_groups(edges: MaterializedFrame) -> DataFrame:
    """Compute ``cyclic_groups`` without the transitive closure, for nearly acyclic graphs that are small once trimmed."""
    return _group_by_labels(_trim_acyclic_nodes(edges))


def with_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges between different SCCs, adding ``source_group`` and ``target_group``.

    Nodes missing from ``groups`` are treated as singleton components. The components and these edges form a DAG.
    """
    for endpoint in ("source", "target"):
        joined = join_skewed(
            edges,
            groups.selectExpr(f"node AS {endpoint}", "group_name"),
            endpoint,
            "left",
        )
        edges = joined.withColumn(
            f"{endpoint}_group", F.coalesce("group_name", endpoint)
        ).drop("group_name")
    return edges.filter("source_group != target_group")


def _trim_acyclic_nodes(
    edges: MaterializedFrame, few_enough: int = 0
) -> MaterializedFrame:
    for step in count(1):
        core = edges.rows.filter("source != target")
        internal_nodes = (
            degrees(core).filter("entering > 0 AND leaving > 0").select("node")
        )
        previous_count = edges.count
        edges = materialize_with_stats(
            induced_subgraph(core, edges.join_side(internal_nodes)), step=step
        )
        if edges.count >= _TRIM_THRESHOLD * previous_count or edges.count <= few_enough:
            return edges


def _group_by_labels(core: MaterializedFrame) -> DataFrame:
    """Find SCCs by forward and backward label propagation.

    Each node is labelled with its minimum ancestor and minimum descendant in a pseudorandom order.
    If both are the same node, it belongs to that node's SCC. Members of an SCC share both labels, so only
    edges whose endpoints have matching labels are kept for the next pass.
    """
    assignments = [core.rows.selectExpr("source AS node", "source AS label").limit(0)]
    while core.count:
        labels = _min_ancestor_and_descendant(core.rows, shuffle=len(assignments) - 1)
        assignments.append(
            labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS label"
            )
        )
        core = _trim_acyclic_nodes(
            materialize_with_stats(_unresolved_edges(core.rows, labels), written=True)
        )
    return name_groups(union_all(*assignments)).filter("group_size > 1")


def _min_ancestor_and_descendant(edges: DataFrame, shuffle: int) -> DataFrame:
    bidirectional_edges = both_directions(edges)
    nodes = bidirectional_edges.selectExpr(
        "forward", "explode(array(source, target)) AS node"
    ).distinct()
    seeds = nodes.withColumn(
        "value",
        F.struct(F.xxhash64("node", F.lit(str(shuffle))).alias("place"), "node"),
    )
    return (
        propagate(seeds, bidirectional_edges, PropagationRule(), within=["forward"])
        .groupBy("node")
        .agg(
            F.max_by("value.node", "forward").alias("ancestor"),
            F.min_by("value.node", "forward").alias("descendant"),
        )
    )


def _unresolved_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    unresolved_nodes = labels.filter("ancestor != descendant")
    labelled_edges = join_skewed(
        edges, unresolved_nodes.withColumnRenamed("node", "source"), "source"
    )
    join_keys = ["target", "ancestor", "descendant"]
    matching_edges = join_skewed(
        labelled_edges,
        unresolved_nodes.withColumnRenamed("node", "target"),
        join_keys,
        "left_semi",
    )
    return matching_edges.select("source", "target")
