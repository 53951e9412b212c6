"""Edge table transformations. Nodes may be of any orderable type, including structs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import MaterializedFrame, materialize_with_stats


def reverse(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def both_directions(edges: DataFrame) -> DataFrame:
    """Return the original and reversed edges in one DataFrame, distinguished by the ``forward`` flag."""
    return edges.selectExpr(
        """inline(array(
        struct(true AS forward, source, target), struct(false AS forward, target AS source, source AS target)))"""
    )


def undirected(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction, with the smaller node as ``source``."""
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def degrees(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Return each ``node`` with its in-degree (``entering``) and out-degree (``leaving``)."""
    endpoints = edges.selectExpr(
        *group_cols, "posexplode(array(source, target)) AS (end, node)"
    )
    return endpoints.groupBy(*group_cols, "node").agg(
        F.expr("sum(end) AS entering"), F.expr("sum(1 - end) AS leaving")
    )


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``, a single-column DataFrame."""
    for endpoint in ("source", "target"):
        edges = join_skewed(edges, nodes.toDF(endpoint), endpoint, "left_semi")
    return edges


def numbered_nodes(edges: DataFrame) -> MaterializedFrame:
    """Return ``degrees`` with a unique, order-preserving numeric ID (``number``) for each node.

    Iterative algorithms with many rows per node should ``relabel`` them with these IDs, which are several times
    cheaper to shuffle and compare than names.
    """
    return materialize_with_stats(
        degrees(edges)
        .orderBy("node")
        .withColumn("number", F.monotonically_increasing_id())
    )


def relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` using ``mapping``, a DataFrame of (old, new) values."""
    for column in columns:
        df = (
            join_skewed(df, mapping.toDF(column, "label"), column)
            .withColumn(column, F.col("label"))
            .drop("label")
        )
    return df
