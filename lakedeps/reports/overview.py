"""Summary reports on the lineage graph: nodes, most-read tables, layers and owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.names import node_kind, script_table
from lakedeps.operators import extract, lineage
from lakedeps.operators.frames import top_n_per_group, union_all
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize


def edge_evidence(scripts: DataFrame) -> DataFrame:
    """Return the mention count and first position of each edge in each script that produces it."""
    ref = F.col("ref")
    mentions = extract.numbered_refs(
        scripts.withColumn("full_name", script_table())
    ).filter(lineage.gives_edge(ref))
    return (
        lineage.with_edge_ends(mentions.withColumn("ref", lineage.edge_ref(ref)))
        .groupBy("source", "target", "path", "owner_team")
        .agg(
            F.count("position").alias("mentions"),
            F.min("position").alias("first_position"),
        )
    )


def lineage_nodes(scripts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every script table and edge endpoint with its kind, owner, degrees and list of ``inputs``."""
    node_records = union_all(
        scripts.select(
            script_table().alias("node"), F.lit(True).alias("scripted"), "owner_team"
        ),
        edges.selectExpr(
            "stack(2, target, source, NULL, source, NULL, true) AS (node, input, is_read)"
        ),
    )
    nodes = node_records.groupBy("node").agg(
        F.expr("count(scripted) > 0 AS has_script"),
        F.expr("min(owner_team) AS owner_team"),
        F.expr("count(input) AS in_degree"),
        F.expr("count(is_read) AS out_degree"),
        F.expr("array_join(sort_array(collect_list(input)), ' ') AS inputs"),
    )
    return nodes.select(
        "node", node_kind(F.col("node")).alias("kind"), *nodes.columns[1:]
    )


def top_dependencies(edges: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` nodes of each kind by reader count, with their ``share`` of that kind's total."""
    reader_counts = materialize(
        lineage.reader_counts(edges)
        .toDF("node", "readers")
        .withColumn("kind", node_kind(F.col("node")))
    )
    totals = reader_counts.groupBy("kind").agg(F.sum("readers").alias("total"))
    top_nodes = top_n_per_group(reader_counts, "kind", [F.desc("readers"), "node"], n)
    return top_nodes.join(totals, "kind").selectExpr(
        "kind", "position", "node", "readers", "readers / total AS share"
    )


def layer_flow_matrix(edges: DataFrame) -> DataFrame:
    """Count edges, distinct sources and distinct targets by source and target kind, with totals under ``all``."""
    kinds = edges.withColumns(
        {
            "source_kind": node_kind(F.col("source")),
            "target_kind": node_kind(F.col("target")),
        }
    )
    # Pre-aggregate so the cube processes one row per node and pair of kinds instead of one per edge.
    endpoints = kinds.selectExpr(
        "source_kind",
        "target_kind",
        "stack(2, true, source, false, target) AS (is_source, node)",
    )
    nodes = endpoints.groupBy("source_kind", "target_kind", "is_source", "node").agg(
        F.count("node").alias("edges")
    )
    matrix = nodes.cube("source_kind", "target_kind").agg(
        F.expr("sum(IF(is_source, edges, 0)) AS edges"),
        F.expr("count(DISTINCT IF(is_source, node, NULL)) AS sources"),
        F.expr("count(DISTINCT IF(is_source, NULL, node)) AS targets"),
    )
    return matrix.fillna("all", ["source_kind", "target_kind"])


def source_system_summary(
    bronze_sources: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Count the bronze tables fed by each referenced or registered source system, and those shared with others."""
    feeds = materialize(
        bronze_sources.groupBy("source", "bronze_table").agg(
            F.count("source").alias("mentions")
        )
    )
    shared_tables = (
        feeds.groupBy("bronze_table")
        .agg(F.count("source").alias("feeders"))
        .filter("feeders > 1")
    )
    source_stats = (
        join_skewed(feeds, shared_tables, "bronze_table", "left")
        .groupBy("source")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("bronze_table").alias("fed_tables"),
            F.count("feeders").alias("shared_tables"),
        )
    )
    registry = source_systems.selectExpr(
        "source_name AS source", "true AS registered", "kind", "retired"
    )
    defaults = {"registered": False, "mentions": 0, "fed_tables": 0, "shared_tables": 0}
    return registry.join(source_stats, "source", "full").fillna(defaults)


def owner_dependencies(scripts: DataFrame) -> DataFrame:
    """Count cross-team edges per provider and consumer, and flag ``mutual`` dependencies."""
    owners = lineage.table_owners(scripts.filter("owner_team IS NOT NULL"))
    with_provider = join_skewed(
        lineage.lineage_edges(scripts), owners.toDF("source", "provider"), "source"
    )
    cross_team = join_skewed(
        with_provider, owners.toDF("target", "consumer"), "target"
    ).filter("provider != consumer")
    team_pairs = cross_team.groupBy("provider", "consumer").agg(
        F.count("source").alias("edges"),
        F.count_distinct("source").alias("provided_tables"),
        F.count_distinct("target").alias("consuming_tables"),
    )
    direction_count = "count(*) OVER (PARTITION BY least(provider, consumer), greatest(provider, consumer))"
    return team_pairs.withColumn("mutual", F.expr(f"{direction_count} = 2"))
