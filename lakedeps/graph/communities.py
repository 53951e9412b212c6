"""Modularity-based community detection that merges adjacent clusters in parallel at each level."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.components import resolve_labels
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import (
    MaterializedFrame,
    materialize,
    materialize_with_metric,
    materialize_with_stats,
)

# Maximum number of hops to follow when resolving a cluster's merge partner transitively.
_MAX_PARTNER_HOPS = 3


class Communities(NamedTuple):
    """Community assignments (``node``, ``degree``, ``label``) for non-isolated nodes, and the final modularity."""

    members: DataFrame
    modularity: float


def find_communities(edges: DataFrame, min_gain: float = 0.002) -> Communities:
    """Detect communities in an undirected graph. Each edge must appear once, with ``source`` sorting before ``target``.

    At each level, every cluster selects the neighbour whose edge weight most exceeds the expected weight, and
    the merged clusters become the nodes of a graph about a third the size. Iteration stops when the estimated
    gain is below ``min_gain`` or modularity stops improving. Ties are broken by hashing the node
    names, so the result does not depend on partitioning.
    """
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    singletons = materialize_with_stats(
        endpoints.groupBy("node").agg(
            F.expr("count(*) AS degree"), F.expr("node AS label")
        ),
        "sum(degree)",
    )
    total_degree = singletons.metric
    if not total_degree:
        return Communities(singletons.rows, 0.0)

    levels = []
    graph, modularity = materialize_with_metric(
        _contract(edges.withColumn("weight", F.lit(1)), singletons),
        _modularity(total_degree),
    )
    while True:
        proposals = materialize_with_stats(
            _choose_partners(graph, total_degree), "sum(surplus)"
        )
        if 2 * proposals.metric / total_degree < min_gain:
            break
        clusters = _merge_partners(proposals, total_degree)
        graph, new_modularity = materialize_with_metric(
            _contract(graph, clusters), _modularity(total_degree), written=True
        )
        if new_modularity <= modularity:
            break
        levels.append(clusters.rows.select("node", "label"))
        modularity = new_modularity
    members = (
        singletons.rows.drop("label").join(resolve_labels(levels), "node")
        if levels
        else singletons.rows
    )
    return Communities(members, modularity)


def _contract(graph: DataFrame, clusters: MaterializedFrame) -> DataFrame:
    """Aggregate the graph into weighted inter- and intra-cluster edges, each with its endpoint degrees."""
    for endpoint, alias in (("source", "one"), ("target", "other")):
        cluster_lookup = clusters.rows.selectExpr(
            f"node AS {endpoint}", f"struct(label AS node, degree) AS {alias}"
        )
        graph = join_skewed(graph, clusters.join_side(cluster_lookup), endpoint)
    canonical_edges = graph.selectExpr(
        "least(one, other).node AS source",
        "least(one, other).degree AS source_degree",
        "greatest(one, other).node AS target",
        "greatest(one, other).degree AS target_degree",
        "weight",
    )
    return canonical_edges.groupBy(
        "source", "source_degree", "target", "target_degree"
    ).agg(F.expr("sum(weight) AS weight"))


def _modularity(total_degree: int) -> Column:
    """Build the modularity aggregate for a contracted graph whose degrees sum to ``total_degree``."""
    return F.expr(
        f"sum(weight * (IF(source = target, 2, 0) - (source_degree + target_degree) / {total_degree})) / {total_degree}"
    )


def _choose_partners(graph: DataFrame, total_degree: int) -> DataFrame:
    """Select each node's merge ``partner`` by highest normalized ``surplus`` weight, or itself if none is positive."""
    neighbours = graph.selectExpr(
        """stack(2, source, source_degree, target, target_degree, target, target_degree, source, source_degree)
           AS (node, degree, neighbour, neighbour_degree)""",
        f"IF(source = target, 0, greatest(0, weight - source_degree / {total_degree} * target_degree)) AS surplus",
        "xxhash64(source, target) AS tie_break",
    )
    candidate_expr = """struct(
        surplus / sqrt(double(degree) * neighbour_degree) AS significance,
        tie_break,
        IF(surplus > 0, neighbour, node) AS partner,
        surplus)"""
    best_candidates = neighbours.groupBy("node", "degree").agg(
        F.expr(f"max({candidate_expr}) AS best")
    )
    return best_candidates.select("node", "degree", "best.partner", "best.surplus")


def _merge_partners(
    proposals: MaterializedFrame, total_degree: int
) -> MaterializedFrame:
    """Apply merge proposals, returning each ``node`` with its new cluster's ``label`` and total ``degree``.

    A merge is accepted only if its gain stays positive after accounting for all other nodes with the same partner.
    This prevents a widely read hub table from collapsing the whole lake into one cluster.
    """
    contributions = proposals.rows.selectExpr(
        "stack(2, partner, degree, NULL, node, 0L, partner) AS (partner, pull, answer)"
    )
    partner_stats = contributions.groupBy("partner").agg(
        F.expr("sum(pull) AS crowd"), F.expr("max(answer) AS answer")
    )
    label_expr = f"""CASE
        WHEN answer = node THEN least(node, partner)
        WHEN surplus > degree / {total_degree} * (crowd - degree) THEN partner
        ELSE node
    END AS label"""
    proposals_with_stats = join_skewed(
        proposals.rows, proposals.join_side(partner_stats), "partner"
    )
    labels = parents = materialize(
        proposals_with_stats.selectExpr("node", "degree", label_expr)
    )
    for _ in range(_MAX_PARTNER_HOPS - 1):
        joined = join_skewed(
            labels,
            proposals.join_side(parents.selectExpr("node AS label", "label AS next")),
            "label",
        )
        labels = joined.selectExpr("node", "degree", "next AS label")
    cluster_degrees = labels.groupBy("label").agg(F.expr("sum(degree) AS degree"))
    return materialize_with_stats(
        join_skewed(
            labels.drop("degree"), proposals.join_side(cluster_degrees), "label"
        )
    )
