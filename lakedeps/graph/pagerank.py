"""PageRank for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.propagate import with_self_loops
from lakedeps.operators.frames import union_all
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize_with_metric, materialize_with_stats

_HOPS_PER_STEP = 5

# Extend the longest walks by one edge and carry the rest forward. See ``join_skewed`` for why the join keys are hashed.
_HOP_SQL = """(
    SELECT target AS node, IF(stay, length, length + 1) AS length, sum(IF(stay, mass, mass * cost)) AS mass,
        NOT stay AS is_longest
    FROM {walks} JOIN {links} ON xxhash64(node) = xxhash64(source) AND node = source
    WHERE is_longest OR stay
    GROUP BY ALL)"""


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` after exactly ``iterations``, starting from uniform scores.

    Edges must be distinct. Self-loops carry no score, and dangling nodes distribute their score across all nodes.

    In each iteration every node receives the same base score, which then propagates along the edges.
    The final score is therefore a weighted sum, over walk lengths, of the mass reaching a node when every
    node starts with unit mass. This only processes nodes at the end of long walks, which are rare in a
    lineage graph, whereas standard power iteration shuffles every edge in every iteration.
    """
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node",
        "0 AS length",
        "1D AS mass",
        "true AS is_longest",
    )
    latest_walks, num_nodes = materialize_with_metric(
        endpoints.distinct(), F.count("node")
    )
    if not num_nodes:
        return latest_walks.selectExpr("node", "mass AS score")
    non_loop_edges = edges.filter("source != target")
    transition_weights = non_loop_edges.groupBy("source").agg(
        (damping / F.count("target")).alias("cost")
    )
    transitions = materialize_with_stats(
        with_self_loops(join_skewed(non_loop_edges, transition_weights, "source"))
    )

    walks = [latest_walks]
    mass_totals = [float(num_nodes)]
    while len(mass_totals) <= iterations and mass_totals[-1]:
        lengths = range(
            len(mass_totals), min(len(mass_totals) + _HOPS_PER_STEP, iterations + 1)
        )
        if len(walks) > 1 and not transitions.is_small:
            # A longer walk can only end where a shorter one does, so prune edges that start outside the frontier.
            frontier = latest_walks.filter("is_longest").selectExpr("node AS source")
            transitions = materialize_with_stats(
                join_skewed(transitions.rows, frontier, "source", "left_semi")
            )
        query = "(SELECT * FROM {latest} WHERE is_longest)"
        for _ in lengths:
            query = _HOP_SQL.replace("{walks}", query)
        extended_walks = edges.sparkSession.sql(
            query, latest=latest_walks, links=transitions.join_side()
        )
        sum_exprs = ", ".join(
            f"sum(IF(length = {length}, mass, 0))" for length in lengths
        )
        latest_walks, masses = materialize_with_metric(
            extended_walks.filter(f"length >= {lengths[0]}"),
            F.expr(f"array({sum_exprs})"),
        )
        walks.append(latest_walks)
        mass_totals += [mass or 0.0 for mass in masses]

    weight = F.get(F.lit(_base_scores(mass_totals, iterations)), "length")
    return (
        union_all(*walks)
        .groupBy("node")
        .agg(F.sum(weight * F.col("mass")).alias("score"))
    )


def _base_scores(mass_totals: list[float], iterations: int) -> list[float]:
    """Compute the base score that makes all scores sum to 1 in each iteration, latest first."""
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * total
            for base, total in zip(base_scores, mass_totals[1:], strict=False)
        )
        base_scores.insert(0, (1 - propagated_mass) / mass_totals[0])
    return base_scores
