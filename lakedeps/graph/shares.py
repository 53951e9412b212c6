"""Allocate amounts through a DAG, splitting each node's own and received amounts across its outgoing edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import delete_materialized, materialize_with_stats

# Substitute only equations with at most this many unknowns. The limit is 1 while the term count has more than doubled.
_UNKNOWNS_THRESHOLD = 8


def allocate_downstream(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``total``: its ``amount`` plus each incoming edge's ``share`` of the source's total.

    Each node has a linear equation, stored as one row per term. Each iteration substitutes the equations with few
    unknowns into the others. This resolves at least one more level and halves every chain, while avoiding the cross
    product of a hub's inputs and readers.
    """
    constant_terms = amounts.selectExpr(
        "NULL AS source", "node AS target", "double(amount) AS weight"
    )
    variable_terms = edges.selectExpr("source", "target", "double(share) AS weight")
    terms = initial_terms = materialize_with_stats(
        variable_terms.union(constant_terms), "count(source)"
    )
    for step in count(1):
        if not terms.metric:
            return terms.rows.selectExpr("target AS node", "weight AS total")
        unknown_counts = terms.rows.groupBy("target").agg(
            F.count("source").alias("unknowns")
        )
        eligible_targets = unknown_counts.filter(
            F.col("unknowns")
            <= (_UNKNOWNS_THRESHOLD if terms.count <= 2 * initial_terms.count else 1)
        )
        equations = join_skewed(
            terms.rows, terms.join_side(eligible_targets), "target", "left_semi"
        )
        substitutions = terms.join_side(
            equations.toDF("inner_source", "source", "factor")
        )
        substituted = join_skewed(
            terms.rows.filter("source IS NOT NULL"), substitutions, "source", "left"
        ).selectExpr(
            "IF(factor IS NULL, source, inner_source) AS source",
            "target",
            "weight * nvl(factor, 1) AS weight",
        )
        like_terms = substituted.union(terms.rows.filter("source IS NULL")).groupBy(
            "source", "target"
        )
        previous_terms = terms
        terms = materialize_with_stats(
            like_terms.agg(F.sum("weight").alias("weight")), "count(source)", step
        )
        delete_materialized(previous_terms.rows)
