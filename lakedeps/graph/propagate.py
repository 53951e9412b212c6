"""Propagate values along edges until convergence. Most of the graph algorithms build on this loop."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.edges import degrees
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import (
    materialize_with_metric,
    delete_materialized,
    materialize_with_stats,
)
from lakedeps.session import prefer_hash_joins

# Number of hops chained into one Spark query between checkpoints.
_HOPS_PER_STEP = 4

# A graph that has not converged after this many iterations has long chains, so add strides (multi-hop shortcut edges).
_STEPS_BEFORE_DOUBLING = 5

# Stop doubling once the strides outnumber the graph's own edges by more than this factor.
_STRIDE_GROWTH = 4


@dataclass(frozen=True)
class PropagationRule:
    """SQL expressions that define propagation. By default, values pass unchanged and each node keeps the minimum.

    Attributes:
        extend: the new ``value`` after traversing an edge or path with a given ``cost``.
        merge: the aggregate over the values ``{0}`` arriving at a node. Must be idempotent.
        stride: the aggregate that selects the best two-segment path, given segment costs ``first_cost`` and ``cost``.
        only: the predicate for propagating to a ``target``. If false there, it must be false for all downstream nodes.
    """

    extend: str = "value"
    merge: str = "min({0})"
    stride: str = "min(first_cost + cost)"
    only: str = "true"


def with_self_loops(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the weighted edges plus a self-loop for each target, with a null ``cost`` and ``stay`` set to true.

    Self-loops preserve values between hops in a single chain of joins. A union with the previous
    hop would instead double the query plan each time.
    """
    self_loops = (
        edges.select(*within, "target")
        .distinct()
        .selectExpr(*within, "target", "target", "NULL", "true")
    )
    return edges.selectExpr(*within, "source", "target", "cost", "false AS stay").union(
        self_loops
    )


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    rule: PropagationRule,
    *,
    within: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the converged ``value`` of every ``node`` reachable from the seeds, including the seeds themselves.

    Only values that changed in the last hop are propagated, and they are pre-aggregated before each shuffle.

    Args:
        seeds: the initial ``value`` of each start node. Evaluated twice, so it should be cheap to compute.
        edges: ``source``, ``target`` and an optional ``cost`` that defaults to 1. Also evaluated twice.
        rule: how values are updated and merged.
        within: columns in both seeds and edges that identify independent graphs.
        per: seed columns that identify independent propagations over the same graph.
    """
    graph = materialize_with_stats(
        with_self_loops(
            edges if "cost" in edges.columns else edges.withColumn("cost", F.lit(1)),
            within,
        )
    )
    links, strides = graph, graph
    step_sql = _build_step_sql(rule, within, per)
    state = seeds.selectExpr(*within, *per, "node", "value", "true AS fresh")
    for step in count(1):
        next_state = seeds.sparkSession.sql(
            step_sql, state=state, links=links.join_side()
        )
        # A sort-merge join would re-sort all edges on every hop, even when few values are still changing.
        with prefer_hash_joins(seeds.sparkSession):
            previous_state, (state, changed_count) = state, materialize_with_metric(
                next_state, F.count_if("fresh"), step
            )
        delete_materialized(previous_state)
        if not changed_count:
            return state.drop("fresh")
        if (
            step >= _STEPS_BEFORE_DOUBLING
            and 0 < strides.count <= _STRIDE_GROWTH * graph.count
        ):
            strides = materialize_with_stats(
                _double_strides(strides.rows.filter("NOT stay"), rule, within),
                step=step,
            )
            links = materialize_with_stats(links.rows.union(strides.rows))


def _build_step_sql(
    rule: PropagationRule, within: Sequence[str], per: Sequence[str]
) -> str:
    """Build SQL that propagates changed ``{state}`` rows several hops over ``{links}`` and merges in the full state.

    Spark analyzes one statement much faster than the equivalent chained calls. Keys are hashed as in ``join_skewed``.
    """
    group_cols = "".join(f"{name}, " for name in (*within, *per))
    qualified_group_cols = "".join(f"held.{name}, " for name in (*within, *per))
    same_graph_condition = "".join(f" AND held.{name} = link.{name}" for name in within)
    merged_value = rule.merge.format("sent")
    previous_value = rule.merge.format("IF(stay, sent, NULL)")
    query = "(SELECT * FROM {state} WHERE fresh)"
    for hop in range(1, _HOPS_PER_STEP + 1):
        state_union = (
            f"UNION ALL SELECT {group_cols}node, value, true FROM {{state}}"
            if hop == _HOPS_PER_STEP
            else ""
        )
        query = f"""(
            SELECT {group_cols}target AS node, {merged_value} AS value, NOT {merged_value} <=> {previous_value} AS fresh
            FROM (
                SELECT {qualified_group_cols}target, IF(stay, value, {rule.extend}) AS sent, stay
                FROM {query} held
                JOIN {{links}} link ON xxhash64(node) = xxhash64(source) AND node = source{same_graph_condition}
                WHERE (fresh AND {rule.only}) OR stay
                {state_union})
            GROUP BY {group_cols}target)"""
    return query


def _double_strides(
    strides: DataFrame, rule: PropagationRule, within: Sequence[str]
) -> DataFrame:
    """Combine pairs of consecutive strides (path doubling), so a chain converges in O(log n) iterations.

    Strides are only an optimization. None is built through a hub, where the join would fan out; values
    propagate through hubs along the original edges.
    """
    join_keys = [*within, "node"]
    low_degree_nodes = degrees(strides, *within).filter(
        F.least("entering", "leaving").between(1, _STRIDE_GROWTH)
    )
    incoming = strides.selectExpr(
        *within, "source", "target AS node", "cost AS first_cost"
    )
    outgoing = strides.selectExpr(*within, "source AS node", "target", "cost")
    stride_pairs = join_skewed(
        join_skewed(incoming, low_degree_nodes, join_keys, "left_semi"),
        outgoing,
        join_keys,
    )
    return stride_pairs.groupBy(*within, "source", "target").agg(
        F.expr(f"{rule.stride} AS cost"), F.expr("false AS stay")
    )
