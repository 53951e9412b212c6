"""Find the transitive edges of a DAG: those implied by longer paths and removed by transitive reduction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.edges import degrees
from lakedeps.graph.paths import longest_paths
from lakedeps.graph.propagate import PropagationRule, propagate
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import MaterializedFrame, materialize, materialize_with_stats

_HUB_DEGREE = 64


def find_transitive_edges(edges: MaterializedFrame) -> DataFrame:
    """Return each distinct edge implied by longer paths, with their smallest intermediate node as ``witness``.

    Every edge points to a later topological level (``wave``), so only edges that skip a level can be transitive, and
    a search can stop at the target's level. To avoid the cross product of a hub's ancestors and descendants, a search
    also stops at the first hub. Each such hub is searched once, and path segments are joined only for candidate edges.
    """
    node_stats = degrees(edges.rows).join(longest_paths(edges.rows), "node")
    is_hub_expr = f"greatest(entering, leaving) > {_HUB_DEGREE} AS is_hub"
    node_expr = "struct(node AS name, cost AS wave) AS node"
    nodes = materialize_with_stats(
        node_stats.selectExpr(
            "node", f"struct({node_expr}, entering, leaving, {is_hub_expr})"
        )
    )
    edges_with_stats = edges.rows
    for endpoint_col, stats_col in (("source", "tail"), ("target", "head")):
        edges_with_stats = join_skewed(
            edges_with_stats,
            nodes.join_side().toDF(endpoint_col, stats_col),
            endpoint_col,
        )
    annotated_edges = materialize(
        edges_with_stats.selectExpr(
            "tail.node AS source",
            "head.node AS target",
            "tail.is_hub AS from_hub",
            "tail.leaving > 1 AND head.entering > 1 AND head.node.wave > tail.node.wave + 1 AS in_doubt",
        )
    )
    candidates = annotated_edges.filter("in_doubt").withColumn(
        "horizon", F.col("target.wave")
    )
    non_hub_paths = _min_intermediate_nodes(
        candidates.filter("NOT from_hub"), annotated_edges.filter("NOT from_hub")
    )
    hubs = annotated_edges.filter("from_hub").selectExpr("source AS target").distinct()
    paths_to_hubs = join_skewed(
        non_hub_paths.filter("target.wave < horizon"), hubs, "target", "left_semi"
    )
    hub_searches = (
        candidates.filter("from_hub")
        .select("source", "horizon")
        .union(paths_to_hubs.select("target", "horizon"))
    )
    paths = non_hub_paths.union(
        _min_intermediate_nodes(hub_searches, annotated_edges)
    ).selectExpr("source AS start", "target", "witness")

    hub_prefixes = paths_to_hubs.selectExpr(
        "source", "target AS start", "least(witness, target.name) AS so_far"
    )
    empty_prefixes = candidates.selectExpr(
        "source", "target", "source AS start", "NULL AS so_far"
    )
    prefixes = empty_prefixes.unionByName(
        join_skewed(candidates.select("source", "target"), hub_prefixes, "source")
    )
    witnesses = join_skewed(prefixes, paths, ["start", "target"]).selectExpr(
        "source.name AS source",
        "target.name AS target",
        "least(so_far, witness) AS witness",
    )
    return (
        witnesses.filter("witness IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.min("witness").alias("witness"))
    )


def _min_intermediate_nodes(searches: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the smallest intermediate node, or null, between each ``source`` and ``target`` within its ``horizon``."""
    origins = searches.groupBy("source").agg(F.max("horizon").alias("horizon"))
    seeds = join_skewed(edges, origins, "source").selectExpr(
        "source AS origin",
        "horizon",
        "target AS node",
        "IF(false, source.name, NULL) AS value",
    )
    min_node_rule = PropagationRule(
        "least(value, cost)",
        stride="min(least(first_cost, cost))",
        only="target.wave <= horizon",
    )
    weighted_edges = edges.withColumn("cost", F.col("source.name"))
    witnesses = propagate(
        materialize(seeds), weighted_edges, min_node_rule, per=["origin", "horizon"]
    )
    return witnesses.selectExpr(
        "origin AS source", "horizon", "node AS target", "value AS witness"
    )
