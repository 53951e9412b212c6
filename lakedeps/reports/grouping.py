"""Reports that group tables by shared inputs, shared readers, schema similarity or connectivity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.communities import find_communities
from lakedeps.graph.components import connected_components, name_groups
from lakedeps.graph.edges import induced_subgraph, undirected
from lakedeps.operators import inventory, lineage
from lakedeps.operators.frames import with_column_computed_once
from lakedeps.operators.similarity import jaccard_self_join
from lakedeps.operators.skew import join_skewed, tiled_self_join
from lakedeps.reports.assessed import ResultWithMetrics
from lakedeps.scratch import materialize


def tables_with_same_inputs(scripts: DataFrame) -> DataFrame:
    """Group silver and gold tables that are built from the same set of two or more inputs.

    Each input set is identified by its size and a 128-bit digest (the XOR of its input hashes), so no
    task has to hold a whole set in memory.
    """
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "source")).alias(half)
            for half in ("high", "low")
        )
    )
    targets = (
        _silver_and_gold_edges(scripts)
        .groupBy("target")
        .agg(F.count("source").alias("inputs"), digest.alias("digest"))
    )
    labels = targets.filter("inputs > 1").selectExpr(
        "target AS node", "inputs", "struct(inputs, digest) AS label"
    )
    groups = name_groups(labels).filter("group_size > 1")
    return groups.selectExpr(
        "node AS full_name", "group_name", "group_size", "inputs AS input_count"
    )


def tables_read_together(scripts: DataFrame) -> DataFrame:
    """Return table pairs with at least two shared readers, and the ``jaccard`` similarity of their reader sets.

    A table's widest reader is the one with the most inputs. Of any two shared readers, at least one is not the
    widest reader of either table. Pair generation can therefore exclude each table's widest reader, and one
    lookup per pair corrects the count. This limits pair explosion: a script with many inputs only generates
    pairs among those that an even wider script also reads.
    """
    edges = materialize(_silver_and_gold_edges(scripts))
    input_counts = edges.groupBy("target").agg(F.count("source").alias("width"))
    reader_stats = (
        join_skewed(edges, input_counts, "target")
        .groupBy("source")
        .agg(
            F.count("target").alias("readers"),
            F.max(F.struct("width", "target")).alias("widest"),
        )
    )
    pruned_edges = join_skewed(
        edges, reader_stats.filter("readers > 1"), "source"
    ).filter("target != widest.target")
    inputs = materialize(
        pruned_edges.selectExpr("target", "struct(source, readers, widest) AS input")
    )
    pairs = (
        tiled_self_join(inputs, "target", "input").groupBy("first", "second").count()
    )

    # Of the two excluded readers, only the narrower one can read both tables.
    lookups = pairs.selectExpr(
        "*",
        "IF(first.widest < second.widest, second.source, first.source) AS source",
        "least(first.widest, second.widest).target AS target",
    )
    pair_counts = join_skewed(
        lookups, edges.withColumn("restored", F.lit(1)), ["source", "target"], "left"
    )
    return (
        pair_counts.withColumn(
            "shared_readers", F.expr("count + coalesce(restored, 0)")
        )
        .filter("shared_readers > 1")
        .selectExpr(
            "first.source AS table_a",
            "second.source AS table_b",
            "shared_readers",
            "shared_readers / (first.readers + second.readers - shared_readers) AS jaccard",
        )
    )


def similar_schemas(
    listing: DataFrame, edges: DataFrame, threshold: float = 0.8, min_columns: int = 8
) -> DataFrame:
    """Return table pairs with similar sets of column names, flagged as ``linked`` if an edge connects them."""
    column_names = F.map_keys("columns")
    tables = with_column_computed_once(
        inventory.table_columns(listing), "items", column_names
    ).selectExpr("full_name AS id", "items")
    pairs = jaccard_self_join(
        tables.filter(F.size("items") >= min_columns), threshold
    ).toDF("table_a", "table_b", "jaccard")
    links = (
        undirected(edges).toDF("table_a", "table_b").withColumn("linked", F.lit(True))
    )
    return pairs.join(links, ["table_a", "table_b"], "left").fillna(False, ["linked"])


def migration_groups(scripts: DataFrame, max_readers: int = 15) -> DataFrame:
    """Group tables into connected components that can be migrated independently.

    A table with more than ``max_readers`` readers is flagged as ``shared`` and forms its own group.
    """
    edges = materialize(lineage.lineage_edges(scripts))
    reader_counts = lineage.script_tables(scripts).join(
        lineage.reader_counts(edges), "full_name", "left"
    )
    is_shared = F.coalesce("readers", F.lit(0)) > max_readers
    tables = materialize(reader_counts.select("full_name", is_shared.alias("shared")))
    components = connected_components(
        induced_subgraph(edges, tables.filter("NOT shared").drop("shared"))
    )
    return tables.join(
        components.withColumnRenamed("node", "full_name"), "full_name", "left"
    ).selectExpr(
        "full_name",
        "shared",
        "coalesce(group_name, full_name) AS group_name",
        "coalesce(group_size, 1) AS group_size",
    )


def subject_areas(scripts: DataFrame) -> ResultWithMetrics:
    """Cluster tables into subject areas using community detection, and report the resulting ``modularity``."""
    tables = materialize(lineage.script_tables(scripts))
    communities = find_communities(
        materialize(
            undirected(induced_subgraph(_silver_and_gold_edges(scripts), tables))
        )
    )
    areas = name_groups(communities.members).withColumnRenamed("node", "full_name")
    table_areas = tables.join(areas, "full_name", "left").selectExpr(
        "full_name",
        "coalesce(degree, 0) AS links",
        "coalesce(group_name, full_name) AS area",
        "coalesce(group_size, 1) AS area_size",
    )
    return ResultWithMetrics(table_areas, {"modularity": communities.modularity})


def _silver_and_gold_edges(scripts: DataFrame) -> DataFrame:
    return lineage.lineage_edges(scripts.filter("layer != 'bronze'")).filter(
        "source != target"
    )
