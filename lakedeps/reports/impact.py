"""Impact analysis over transitive dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.times import epoch_micros
from lakedeps.graph import paths
from lakedeps.graph.cycles import sparse_cyclic_groups
from lakedeps.graph.edges import reverse
from lakedeps.graph.pagerank import pagerank
from lakedeps.graph.propagate import PropagationRule, propagate
from lakedeps.operators import activity, lineage
from lakedeps.operators.frames import latest_per_key
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize, materialize_with_stats


def downstream_impact(scripts: DataFrame, start: str) -> DataFrame:
    """Return every node affected by a failure of ``start``, with a shortest ``route`` and its ``owner_team``."""
    shortest_paths = paths.shortest_paths_from(
        start, materialize(lineage.lineage_edges(scripts))
    )
    return shortest_paths.join(
        lineage.table_owners(scripts).toDF("node", "owner_team"), "node", "left"
    )


def gold_source_systems(scripts: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Return each gold table's upstream source systems, the number retired and the hop count to the nearest."""
    edges = paths.edges_leading_to(
        materialize(lineage.lineage_edges(scripts)), F.col("target").startswith("gold.")
    )
    systems = (
        edges.filter("NOT contains(source, '.')")
        .selectExpr("source AS node")
        .distinct()
    )
    distances = paths.distances(systems, edges).filter("startswith(node, 'gold.')")
    retired_systems = source_systems.filter("retired").selectExpr(
        "source_name AS origin", "retired"
    )
    source_stats = (
        join_skewed(distances, retired_systems, "origin", "left")
        .groupBy(F.col("node").alias("full_name"))
        .agg(
            F.count("origin").alias("source_count"),
            F.expr("array_join(sort_array(collect_list(origin)), ' ') AS sources"),
            F.count("retired").alias("retired_count"),
            F.min("hops").alias("nearest_hops"),
        )
    )
    gold = lineage.script_tables(scripts.filter("layer = 'gold'"))
    return gold.join(source_stats, "full_name", "left").fillna(
        {"source_count": 0, "sources": "", "retired_count": 0}
    )


def table_importance(edges: DataFrame) -> DataFrame:
    """Score each node by how much of the lake depends on it, using PageRank on the reversed lineage graph."""
    return pagerank(materialize(reverse(edges)))


def stale_tables(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Return tables whose latest load predates an upstream load, with the ``newest_upstream`` table."""
    succeeded = (
        activity.normalize_run_names(runs)
        .filter(activity.IS_SUCCEEDED)
        .filter("ended_at IS NOT NULL")
    )
    last_loads = materialize(
        succeeded.groupBy(F.col("full_name").alias("node")).agg(
            F.max("ended_at").alias("loaded_at")
        )
    )
    newest_first = F.struct(
        (-epoch_micros("loaded_at")).alias("age"), "node", "loaded_at"
    )
    newest_upstream = propagate(
        last_loads.withColumn("value", newest_first),
        materialize(edges),
        PropagationRule(),
    )
    return (
        last_loads.join(newest_upstream, "node")
        .filter("value.loaded_at > loaded_at")
        .selectExpr(
            "node AS full_name",
            "loaded_at",
            "value.node AS newest_upstream",
            "value.loaded_at AS upstream_loaded_at",
        )
    )


def failure_root_causes(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each day's failed tables that have no failed input, with the downstream impact of each failure."""
    daily_runs = activity.normalize_run_names(runs).selectExpr(
        "date(started_at) AS run_date",
        "full_name AS node",
        "started_at",
        "run_id",
        "status",
    )
    last_runs = latest_per_key(
        daily_runs, ["run_date", "node"], ["started_at", "run_id"]
    )
    failed = materialize(
        last_runs.filter("status = 'failed'").select("run_date", "node")
    )
    edges_to_failed = join_skewed(
        edges.filter("source != target"), failed.toDF("run_date", "target"), "target"
    )
    failed_sources = failed.toDF("run_date", "source")
    failure_edges = materialize(
        join_skewed(
            edges_to_failed, failed_sources, ["run_date", "source"], "left_semi"
        )
    )
    cascading_failures = failure_edges.selectExpr(
        "run_date", "target AS node"
    ).distinct()
    roots = failed.join(cascading_failures, ["run_date", "node"], "left_anti")
    return _add_failure_impact(roots, failed, failure_edges).withColumnRenamed(
        "node", "root"
    )


def _add_failure_impact(
    roots: DataFrame, failed: DataFrame, failure_edges: DataFrame
) -> DataFrame:
    """Add ``affected`` and ``depth`` to the roots, minimizing the number of graph traversals.

    A table that has one failed reader and is not in a cycle reaches only that reader and its descendants. Each root
    is therefore first followed along such chains to a branch point or leaf. Chain ends with the same readers then
    share one traversal.
    """
    join_keys = ["run_date", "node"]
    distinct_edges = materialize_with_stats(
        failure_edges.select("source", "target").distinct()
    )
    cyclic_nodes = sparse_cyclic_groups(distinct_edges).selectExpr(
        "node", "node AS itself"
    )
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "target")) for seed in (1, 2))
    reader_stats = failure_edges.groupBy("run_date", F.col("source").alias("node")).agg(
        F.array(*hashes).alias("readers"),
        F.count("target").alias("count"),
        F.min("target").alias("reader"),
    )
    tables = join_skewed(
        failed.join(reader_stats, join_keys, "left"), cyclic_nodes, "node", "left"
    )
    tables = materialize(
        tables.withColumn("passes_on", F.expr("count <=> 1 AND itself IS NULL"))
    )
    chain_ends = tables.filter("NOT passes_on").selectExpr(
        *join_keys, "struct(readers, itself) AS search"
    )
    reversed_edges = tables.filter("passes_on").selectExpr(
        "run_date", "reader AS source", "node AS target"
    )
    chains = paths.nearest_origins(
        chain_ends, reversed_edges, within=["run_date"]
    ).join(roots, join_keys)
    roots = materialize(
        join_skewed(
            chains,
            chain_ends.withColumnRenamed("node", "origin"),
            ["run_date", "origin"],
        )
    )

    start_nodes = materialize(
        roots.groupBy("run_date", "search").agg(F.min("origin").alias("node"))
    )
    downstream_stats = (
        paths.distances(start_nodes, failure_edges, within=["run_date"])
        .groupBy("run_date", F.col("origin").alias("node"))
        .agg(F.expr("count_if(hops > 0) AS affected"), F.max("hops").alias("depth"))
    )
    traversal_results = start_nodes.join(downstream_stats, join_keys).drop("node")
    return join_skewed(roots, traversal_results, ["run_date", "search"]).selectExpr(
        *join_keys, "hops + affected AS affected", "hops + depth AS depth"
    )
