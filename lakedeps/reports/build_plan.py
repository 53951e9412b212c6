"""Build order and critical path analysis for the lake. Tables in a cycle are built as one group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.names import script_table
from lakedeps.graph import paths
from lakedeps.graph.cycles import cyclic_groups, with_groups
from lakedeps.graph.edges import both_directions
from lakedeps.graph.shortcuts import find_transitive_edges
from lakedeps.operators import activity, lineage
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import (
    materialize,
    materialize_with_metric,
    materialize_with_stats,
)


def lineage_cycles(edges: DataFrame) -> DataFrame:
    """Return each node in a cycle, including self-loops, with its strongly connected component."""
    graph = materialize_with_stats(edges)
    self_loops = graph.rows.filter("source = target").selectExpr(
        "source AS node", "true AS self_loop"
    )
    return (
        cyclic_groups(graph)
        .join(self_loops, "node", "full")
        .selectExpr(
            "node",
            "coalesce(group_name, node) AS group_name",
            "coalesce(group_size, 1) AS group_size",
            "self_loop IS NOT NULL AS self_loop",
        )
    )


def build_order(scripts: DataFrame) -> DataFrame:
    """Assign each node a topological level (``wave``). A wave can be built once all earlier waves have finished."""
    nodes, group_edges = condense_graph(scripts)
    waves = paths.longest_paths(group_edges.withColumn("cost", F.lit(1))).toDF(
        "group_name", "wave"
    )
    node_waves = join_skewed(nodes, waves, "group_name", "left")
    return node_waves.selectExpr("node", "group_name", "int(coalesce(wave, 0)) AS wave")


def critical_path(scripts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each node's start, finish and slack in a full rebuild, using its longest recorded load duration."""
    nodes, group_edges = condense_graph(scripts)
    max_durations = (
        activity.completed_loads(runs)
        .groupBy(F.col("full_name").alias("node"))
        .agg(F.expr("max(micros) DIV 1000000 AS load_seconds"))
    )
    node_durations = materialize(
        nodes.join(max_durations, "node", "left").fillna(0, ["load_seconds"])
    )
    group_durations = node_durations.groupBy("group_name").agg(
        F.sum("load_seconds").alias("seconds")
    )

    # The longest upstream path sets a group's start time; the longest downstream path also limits its slack.
    weighted_edges = materialize(
        join_skewed(
            both_directions(group_edges),
            group_durations.toDF("source", "cost"),
            "source",
        )
    )
    path_costs = (
        paths.longest_paths(weighted_edges, within=["forward"])
        .groupBy(F.col("node").alias("group_name"))
        .agg(
            F.expr("max(IF(forward, cost, 0)) AS before"),
            F.expr("max(IF(forward, 0, cost)) AS after"),
        )
    )
    path_seconds = F.expr("before + seconds + after")
    schedule, total_seconds = materialize_with_metric(
        group_durations.join(path_costs, "group_name", "left").fillna(
            0, ["before", "after"]
        ),
        F.max(path_seconds),
    )
    return join_skewed(node_durations, schedule, "group_name").select(
        "node",
        "load_seconds",
        F.expr("before AS start_second"),
        F.expr("before + seconds AS finish_second"),
        ((total_seconds or 0) - path_seconds).alias("slack_seconds"),
    )


def shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return transitive edges (those implied by a longer path), each with the smallest ``witness`` on such a path."""
    graph = materialize_with_stats(edges)
    cross_group_edges = materialize(
        with_groups(
            graph.rows, materialize_with_stats(cyclic_groups(graph)).join_side()
        )
    )
    join_keys = ["source_group", "target_group"]
    witnesses = find_transitive_edges(
        materialize_with_stats(_inter_group_edges(cross_group_edges))
    ).toDF(*join_keys, "witness")
    return join_skewed(cross_group_edges, witnesses, join_keys).select(
        "source", "target", "witness"
    )


def condense_graph(scripts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse cycles into groups, returning each ``node`` with its ``group_name`` and the edges between groups."""
    edges = materialize_with_stats(lineage.lineage_edges(scripts))
    groups = materialize_with_stats(cyclic_groups(edges)).join_side()
    names = edges.rows.selectExpr("explode(array(source, target)) AS node").union(
        scripts.select(script_table())
    )
    nodes = (
        names.distinct()
        .join(groups, "node", "left")
        .selectExpr("node", "coalesce(group_name, node) AS group_name")
    )
    return nodes, materialize(_inter_group_edges(with_groups(edges.rows, groups)))


def _inter_group_edges(cross_group_edges: DataFrame) -> DataFrame:
    return cross_group_edges.selectExpr(
        "source_group AS source", "target_group AS target"
    ).distinct()
