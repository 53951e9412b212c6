"""Run-level lineage and allocation of run costs to downstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.times import MICROS_PER_SECOND, epoch_micros
from lakedeps.graph.propagate import PropagationRule, propagate
from lakedeps.graph.shares import allocate_downstream
from lakedeps.operators import activity, lineage
from lakedeps.operators.ordered import join_as_of
from lakedeps.operators.skew import join_skewed, tiled_join
from lakedeps.reports.build_plan import condense_graph
from lakedeps.scratch import materialize


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return deduplicated runs that ended at or after their start time, with ``full_name`` lowercased."""
    return (
        activity.normalize_run_names(runs).filter("ended_at >= started_at").distinct()
    )


def match_consumed_loads(edges: DataFrame, loads: DataFrame) -> DataFrame:
    """Match each ``run_id`` to the latest completed load (``consumed_run_id``) of each ``input`` as of its start.

    Inputs that had not been loaded by then are omitted.
    """
    starts = loads.selectExpr("run_id", "full_name", "started_at AS moment")
    ends = loads.selectExpr(
        "full_name AS input", "ended_at AS moment", "struct(ended_at, run_id) AS event"
    )
    loaded_inputs = join_skewed(
        lineage.table_inputs(edges),
        ends.select("input").distinct(),
        "input",
        "left_semi",
    )
    consumed = join_as_of(
        tiled_join(starts, loaded_inputs, "full_name"), ends, ["input"]
    )
    return consumed.selectExpr(
        "run_id", "full_name", "input", "event.run_id AS consumed_run_id"
    )


def load_provenance(
    edges: DataFrame, loads: DataFrame, consumed: DataFrame
) -> DataFrame:
    """Return each load's ``consumed`` and ``missing`` input counts and the oldest load in its lineage."""
    seeds = loads.selectExpr("run_id AS node", "struct(started_at, run_id) AS value")
    oldest = propagate(
        seeds,
        consumed.selectExpr("consumed_run_id AS source", "run_id AS target"),
        PropagationRule(),
    )
    input_counts = (
        lineage.table_inputs(edges)
        .groupBy("full_name")
        .agg(F.count("input").alias("inputs"))
    )
    loads_with_counts = (
        join_skewed(loads, input_counts, "full_name", "left")
        .join(
            consumed.groupBy("run_id").agg(F.count("input").alias("consumed")),
            "run_id",
            "left",
        )
        .fillna(0, ["inputs", "consumed"])
    )
    return loads_with_counts.join(
        oldest.withColumnRenamed("node", "run_id"), "run_id"
    ).selectExpr(
        "run_id",
        "full_name",
        "consumed",
        "inputs - consumed AS missing",
        "value.run_id AS oldest_run_id",
        "value.started_at AS data_as_of",
    )


def load_cost_allocation(scripts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each build group's runtime (``own_seconds``) and ``total_seconds`` including allocated upstream cost."""
    nodes, group_edges = condense_graph(scripts)
    duration_micros = epoch_micros("ended_at") - epoch_micros("started_at")
    runs_by_node = (
        finished_runs(runs)
        .withColumn("micros", duration_micros)
        .groupBy(F.col("full_name").alias("node"))
    )
    runtimes = runs_by_node.agg(
        F.expr(f"sum(micros DIV {MICROS_PER_SECOND}) AS seconds")
    )
    owners = lineage.table_owners(scripts).toDF("node", "team")
    members = nodes.join(runtimes, "node", "left").join(owners, "node", "left")
    direct_costs = members.groupBy("group_name").agg(
        F.expr("max(IF(node = group_name, team, NULL)) AS owner_team"),
        F.expr("nvl(sum(seconds), 0) AS own_seconds"),
    )
    consumers = group_edges.groupBy("source").agg(F.count("target").alias("consumers"))
    groups = materialize(
        direct_costs.join(
            consumers.toDF("group_name", "consumers"), "group_name", "left"
        ).fillna(0)
    )
    weighted_edges = join_skewed(group_edges, consumers, "source").withColumn(
        "share", 1 / F.col("consumers")
    )
    total_costs = allocate_downstream(
        groups.selectExpr("group_name AS node", "own_seconds AS amount"), weighted_edges
    )
    return groups.join(total_costs.toDF("group_name", "total_seconds"), "group_name")
