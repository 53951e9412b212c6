"""Summaries of direct dependencies: evidence, rankings, layer flows, ownership and similar tables."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.operators import lineage
from lakedeps.plans.exports import export_graph
from lakedeps.reports import grouping, overview
from lakedeps.scratch import new_folder
from lakedeps.sources.snapshot import read_scripts, read_table


def edge_evidence(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each edge to the scripts that produce it, so that it can be verified.

    Returns one row per edge and script, with the owner, the reference count and the first reference's position.
    """
    return overview.edge_evidence(read_scripts(spark, snapshot))


def lineage_graph_export(
    spark: SparkSession, snapshot: str, folder: str | None = None
) -> DataFrame:
    """Export the lineage as JSON node and edge folders that graph tools can load.

    Returns the saved nodes with their layer, owner, degrees and inputs. Scripts without edges are included as
    isolated nodes.
    """
    return export_graph(
        read_scripts(spark, snapshot), folder or new_folder(spark, "graph")
    )


def top_dependencies(spark: SparkSession, snapshot: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` nodes of each kind by direct reader count, to show where changes are riskiest.

    ``share`` is the node's fraction of all reads of its kind.
    """
    return overview.top_dependencies(
        lineage.lineage_edges(read_scripts(spark, snapshot)), n
    )


def layer_flow_matrix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cross-tabulate edges by source and target layer to show how well the lake follows its layered architecture.

    Totals are labeled ``all``. Source and target counts are distinct within each cell, so they are not additive.
    """
    return overview.layer_flow_matrix(
        lineage.lineage_edges(read_scripts(spark, snapshot))
    )


def source_system_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile referenced source systems with the registry to find unregistered, unused and retired systems.

    Returns one row per system. ``shared_tables`` counts its bronze tables that are also fed by another system,
    usually because of a name collision.
    """
    sources = lineage.bronze_sources(
        lineage.bronze_tables(read_scripts(spark, snapshot))
    )
    return overview.source_system_summary(
        sources, read_table(spark, snapshot, "source_systems")
    )


def owner_dependencies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate lineage by team, with one row per ``provider`` and other team that reads its tables.

    Shows which teams a change affects. ``mutual`` flags teams that depend on each other.
    """
    return overview.owner_dependencies(read_scripts(spark, snapshot))


def tables_with_same_inputs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group silver and gold tables with identical input sets, which may indicate duplicated work.

    Returns one row per group member. Single-input sets are too common to be meaningful and are excluded.
    """
    return grouping.tables_with_same_inputs(read_scripts(spark, snapshot))


def tables_read_together(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the shared readers of each table pair, keeping pairs with at least two.

    A high count or ``jaccard`` score suggests a join that could be precomputed and reused.
    """
    return grouping.tables_read_together(read_scripts(spark, snapshot))
