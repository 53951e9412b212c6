"""Estimate each node's descendant count with theta sketches, without computing the transitive closure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.edges import reverse
from lakedeps.graph.propagate import PropagationRule, propagate
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize

# One hub per bit of a BIGINT bitmask.
_NUM_HUBS = 64

# Each value holds a node sketch and a hub bitmask. Edges with a nonzero cost propagate only the bitmask.
_UPSTREAM_RULE = PropagationRule(
    extend="struct(IF(cost = 0, value.sketch, NULL) AS sketch, value.hubs AS hubs)",
    merge="struct(theta_union_agg({0}.sketch) AS sketch, bit_or({0}.hubs) AS hubs)",
)


def estimate_reach(edges: DataFrame) -> DataFrame:
    """Return exact out-degree (``readers``) and estimated descendants (``reach``) per ``node``, given distinct edges.

    Each node starts with a theta sketch of itself and its readers, and sketches propagate upstream until convergence.
    A sketch is exact up to 4,096 nodes; beyond that it takes 32 KB and has a standard error of 1.6%.

    Every ancestor of a hub (a high-degree node) would carry a full sketch on every hop, so hub sketches are not
    propagated. Ancestors track their hubs in a bitmask instead, and merge those sketches once at the end.
    """
    edges = materialize(edges)
    nodes = materialize(_sketch_neighbourhoods(edges))
    nodes_with_readers = nodes.filter("readers > 0")
    hub_rows = (
        nodes_with_readers.orderBy(F.expr("double(readers) * inputs").desc(), "node")
        .select("node")
        .take(_NUM_HUBS)
    )
    hubs = F.lit([row.node for row in hub_rows]).cast("array<string>")
    hub_bit = F.nullif(F.array_position(hubs, F.col("node")), F.lit(0)).cast("int") - 1

    seed_value = F.expr("struct(sketch, nvl(shiftleft(1L, bit), 0) AS hubs)")
    reversed_edges = join_skewed(
        reverse(edges),
        nodes_with_readers.selectExpr("node AS source"),
        "source",
        "left_semi",
    )
    weighted_edges = reversed_edges.withColumn(
        "cost", F.array_contains(hubs, F.col("source")).cast("int")
    )
    downstream_sketches = propagate(
        nodes_with_readers.withColumn("bit", hub_bit).withColumn("value", seed_value),
        weighted_edges,
        _UPSTREAM_RULE,
    )

    sizes = _sizes_with_hubs(
        downstream_sketches.select("node", "value.*", hub_bit.alias("bit"))
    )
    return nodes.join(sizes, "node", "left").selectExpr(
        "node", "readers", "greatest(readers, size - 1) AS reach"
    )


def _sketch_neighbourhoods(edges: DataFrame) -> DataFrame:
    members_expr = "stack(3, source, target, 0, source, source, 0, target, target, 1) AS (node, member, inputs)"
    return (
        edges.selectExpr(members_expr)
        .groupBy("node")
        .agg(
            F.expr("count_if(member != node) AS readers"),
            F.sum("inputs").alias("inputs"),
            F.theta_sketch_agg("member").alias("sketch"),
        )
    )


def _sizes_with_hubs(nodes: DataFrame) -> DataFrame:
    """Estimate the ``size`` of each node's ``sketch`` unioned with those of its ``hubs``, merging each hub set once."""
    # Small enough to broadcast: at most 64 sketches of 32 KB each.
    hub_sketches = F.broadcast(nodes.filter("bit IS NOT NULL").select("bit", "sketch"))
    masks = nodes.select("hubs").filter("hubs != 0").distinct()
    set_bits = masks.selectExpr(
        "hubs", f"explode(sequence(0, {_NUM_HUBS - 1})) AS bit"
    ).filter("bit_get(hubs, bit) = 1")
    sketches_by_mask = (
        set_bits.join(hub_sketches, "bit")
        .groupBy("hubs")
        .agg(F.theta_union_agg("sketch").alias("shared"))
    )
    size_expr = (
        "theta_sketch_estimate(coalesce(theta_union(sketch, shared), sketch)) AS size"
    )
    return join_skewed(nodes, sketches_by_mask, "hubs", "left").selectExpr(
        "node", size_expr
    )
