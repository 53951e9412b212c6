"""Usage reports built from the statement log, using the same keyword scan as for scripts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.edges import reverse
from lakedeps.graph.paths import reachable
from lakedeps.operators import activity, lineage
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize


def table_usage(scripts: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the number of successful ``reads``, distinct ``users`` and the last read time per script table."""
    usage = (
        activity.table_reads(statements)
        .groupBy(F.col("ref").alias("full_name"))
        .agg(
            F.count("ref").alias("reads"),
            F.count_distinct("user_name").alias("users"),
            F.max("started_at").alias("last_read_at"),
        )
    )
    return (
        lineage.script_tables(scripts)
        .join(usage, "full_name", "left")
        .fillna(0, ["reads", "users"])
    )


def observed_lineage(statements: DataFrame) -> DataFrame:
    """Return the edges of executed loads, with their number of ``statements`` and first and last seen times."""
    load_edges = (
        activity.statement_edges(statements).filter("target IS NOT NULL").distinct()
    )
    return load_edges.groupBy("source", "target").agg(
        F.count("statement_id").alias("statements"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def declared_vs_observed(scripts: DataFrame, statements: DataFrame) -> DataFrame:
    """Classify each edge as declared, observed or both, for silver and gold tables with an observed load."""
    silver_and_gold = scripts.filter("layer IN ('silver', 'gold')")
    target_tables = lineage.script_tables(silver_and_gold).toDF("target")
    observed = materialize(
        join_skewed(observed_lineage(statements), target_tables, "target", "left_semi")
    )
    declared = join_skewed(
        lineage.lineage_edges(silver_and_gold),
        observed.select("target").distinct(),
        "target",
        "left_semi",
    )
    return (
        declared.withColumn("declared", F.lit(True))
        .join(observed, ["source", "target"], "full")
        .selectExpr(
            "source",
            "target",
            "CASE WHEN statements IS NULL THEN 'declared_only' WHEN declared THEN 'both' ELSE 'observed_only' END"
            " AS verdict",
            "coalesce(statements, 0) AS statements",
            "last_seen",
        )
    )


def retirable_tables(
    scripts: DataFrame, statements: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return script tables that are neither queried nor upstream of a queried table, with reader and run counts.

    Loads do not count as usage, so tables that only feed each other are still considered unused.
    """
    edges = materialize(lineage.lineage_edges(scripts))
    queries = activity.statement_edges(statements).filter("target IS NULL")
    used_nodes = reachable(
        materialize(queries.selectExpr("source AS node").distinct()), reverse(edges)
    )
    run_counts = (
        activity.normalize_run_names(runs)
        .groupBy("full_name")
        .agg(F.count_distinct("run_id").alias("runs"))
    )
    return (
        lineage.script_tables(scripts)
        .join(used_nodes.toDF("full_name"), "full_name", "left_anti")
        .join(lineage.reader_counts(edges), "full_name", "left")
        .join(run_counts, "full_name", "left")
        .fillna(0, ["readers", "runs"])
    )
