"""Reachability, shortest paths and longest paths, with no depth limit."""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.edges import reverse
from lakedeps.graph.propagate import PropagationRule, propagate
from lakedeps.operators.skew import join_skewed, tiled_join
from lakedeps.scratch import materialize, delete_materialized, materialize_with_stats
from lakedeps.session import prefer_hash_joins

_ROUTE_SEPARATOR = " > "

# If a single join key would produce more pairs than this in one iteration, split the join across tasks.
_PAIRS_PER_TASK = 5_000_000


def reachable(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``starts``, including the start nodes."""
    return propagate(
        starts.withColumn("value", F.lit(0)), edges, PropagationRule()
    ).select("node")


def edges_leading_to(edges: DataFrame, target_condition: Column) -> DataFrame:
    """Filter materialized edges to those on a path to a ``target`` that matches ``target_condition``.

    The traversal uses hashes, which are much cheaper to shuffle than names. A hash collision can retain extra edges
    (those into a non-matching node and everything upstream of it), but never drops a required edge.
    """
    source_hash = F.xxhash64("source")
    target_hash = F.xxhash64("target")
    hashed_edges = edges.select(
        source_hash.alias("source"), target_hash.alias("target")
    )
    upstream_nodes = reachable(
        edges.filter(target_condition).select(target_hash.alias("node")).distinct(),
        reverse(hashed_edges),
    )
    with prefer_hash_joins(edges.sparkSession):
        return materialize(
            join_skewed(
                edges.withColumn("node", target_hash),
                upstream_nodes,
                "node",
                "left_semi",
            ).drop("node")
        )


def distances(
    starts: DataFrame, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``hops`` from each start node (``origin``) to every reachable ``node``, including itself."""
    seeds = starts.selectExpr(*within, "node", "node AS origin", "0 AS value")
    min_hops = propagate(
        seeds, edges, PropagationRule("value + cost"), within=within, per=["origin"]
    )
    return min_hops.withColumnRenamed("value", "hops")


def nearest_origins(
    starts: DataFrame, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the nearest ``origin`` and its ``hops`` for each reachable ``node``. Ties go to the smallest origin."""
    nearest_origin_rule = PropagationRule(
        "struct(value.hops + cost AS hops, value.origin AS origin)"
    )
    seeds = starts.selectExpr(
        *within, "node", "struct(0 AS hops, node AS origin) AS value"
    )
    return propagate(seeds, edges, nearest_origin_rule, within=within).select(
        *within, "node", "value.*"
    )


def longest_paths(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the maximum total ``cost`` of a path ending at each ``node`` of a DAG."""
    seeds = edges.selectExpr(*within, "source AS node", "0L AS value").distinct()
    longest_path_rule = PropagationRule(
        "value + cost", merge="max({0})", stride="max(first_cost + cost)"
    )
    return propagate(seeds, edges, longest_path_rule, within=within).withColumnRenamed(
        "value", "cost"
    )


def shortest_paths_from(start: str, edges: DataFrame) -> DataFrame:
    """Return ``hops``, the predecessor ``via`` and the ``route`` for every other ``node`` reachable from ``start``.

    Ties between predecessors go to the smallest. Routes are reconstructed by pointer jumping: each iteration
    doubles a route's known suffix by prepending the known suffix of the route to its ``head``.
    """
    starts = edges.sparkSession.range(0, 1, 1, 1).select(F.lit(start).alias("node"))
    node_distances = distances(starts, edges)
    reachable_edges = join_skewed(
        edges, node_distances.selectExpr("node AS source", "hops"), "source"
    )
    predecessors = (
        reachable_edges.filter(F.col("target") != start)
        .groupBy("target")
        .agg(F.expr("min(struct(hops + 1 AS hops, source AS via)) AS best"))
    )
    routes = materialize_with_stats(
        predecessors.selectExpr(
            "target AS node", "best.*", "best.via AS head", "target AS route"
        ),
        "max(hops)",
    )
    for step in range(1, ((routes.metric or 1) - 1).bit_length() + 1):
        prefixes = routes.rows.selectExpr(
            "node AS head", "head AS earlier_head", "route AS earlier_route"
        )
        extended_routes = join_skewed(
            routes.rows, routes.join_side(prefixes), "head", "left"
        ).selectExpr(
            "node",
            "hops",
            "via",
            "earlier_head AS head",
            f"concat_ws('{_ROUTE_SEPARATOR}', earlier_route, route) AS route",
        )
        previous_routes = routes
        routes = materialize_with_stats(extended_routes, step=step)
        delete_materialized(previous_routes.rows)
    return routes.rows.select(
        "node",
        "hops",
        "via",
        F.concat_ws(_ROUTE_SEPARATOR, F.lit(start), "route").alias("route"),
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``upstream`` to every other ``downstream`` node, given distinct edges."""
    return connected_pairs(edges).selectExpr(
        "source AS upstream", "target AS downstream", "hops"
    )


def connected_pairs(
    edges: DataFrame, max_join_rows: float = math.inf
) -> DataFrame | None:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``, given distinct edges.

    Each iteration doubles the maximum path length. Only pairs at exactly the current maximum are extended,
    so each path is built once rather than once per possible split point.
    Returns None before running a join that would exceed ``max_join_rows``, so the caller can use a fallback.
    """
    direct_pairs = edges.filter("source != target").selectExpr(
        "source", "target", "1 AS hops"
    )
    pairs = materialize_with_stats(direct_pairs, "count(*)")
    max_hops = 1
    for step in count(1):
        if not pairs.metric:
            return pairs.rows
        frontier = pairs.rows.filter(f"hops = {max_hops}").selectExpr(
            "source", "target AS middle"
        )
        suffixes = pairs.rows.selectExpr("source AS middle", "target", "hops")
        skip_size_check = pairs.is_small and pairs.metric * pairs.count <= max_join_rows
        total_rows, max_rows_per_key = (
            (0, 0) if skip_size_check else _join_sizes(frontier, suffixes, "middle")
        )
        if total_rows > max_join_rows:
            return None
        if max_rows_per_key > _PAIRS_PER_TASK:
            extended_pairs = tiled_join(frontier, suffixes, "middle")
        else:
            extended_pairs = join_skewed(frontier, pairs.join_side(suffixes), "middle")
        candidates = pairs.rows.union(
            extended_pairs.filter("source != target").selectExpr(
                "source", "target", f"{max_hops} + hops"
            )
        )
        max_hops *= 2
        shortest = candidates.groupBy("source", "target").agg(
            F.min("hops").alias("hops")
        )
        previous_pairs = pairs
        pairs = materialize_with_stats(shortest, f"count_if(hops = {max_hops})", step)
        delete_materialized(previous_pairs.rows)


def _join_sizes(left: DataFrame, right: DataFrame, key: str) -> tuple[float, float]:
    """Return the total row count an inner join would produce and the maximum for a single join key."""
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    rows_per_key = tagged_keys.groupBy(key).agg(
        F.expr("double(count_if(is_left)) * count_if(NOT is_left) AS joined")
    )
    return rows_per_key.agg(F.sum("joined"), F.max("joined")).first()
