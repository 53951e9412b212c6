"""Queries over the full lineage graph: impact analysis, origins, cycles, scheduling and clustering."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.graph.paths import transitive_closure
from lakedeps.operators.lineage import lineage_edges
from lakedeps.reports import build_plan, grouping, impact
from lakedeps.scratch import new_folder
from lakedeps.sources.catalog import save_table, scratch_database
from lakedeps.sources.snapshot import read_scripts, read_table


def lineage_closure(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save the transitive closure with shortest path lengths, to support impact analysis in plain SQL.

    The closure can be much larger than the edge list. For a single table, ``downstream_impact`` is much cheaper.
    """
    # Sorting lets lookups skip nearly all pages using Parquet statistics.
    closure = transitive_closure(_read_edges(spark, snapshot)).sortWithinPartitions(
        "upstream"
    )
    return save_table(closure, database or scratch_database(spark), "lineage_closure")


def downstream_impact(
    spark: SparkSession, snapshot: str, start: str = "bronze.calendar"
) -> DataFrame:
    """List the direct and transitive dependents of ``start``, to assess the impact of late or incorrect data.

    Each row has a shortest path from ``start`` and the team to notify.
    """
    return impact.downstream_impact(read_scripts(spark, snapshot), start)


def gold_source_systems(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the source systems upstream of each gold table, at any depth.

    A ``retired_count`` above zero means that the table will stop updating when those systems are decommissioned.
    """
    return impact.gold_source_systems(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "source_systems")
    )


def table_importance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank all nodes by PageRank on the reversed lineage graph, so that tables with more dependents score higher.

    The scores sum to one. Unlike a direct reader count, they also credit a table that feeds the lake through a
    single hub.
    """
    return impact.table_importance(_read_edges(spark, snapshot))


def stale_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the tables whose last successful load is older than that of an upstream table.

    Each row includes the most recently loaded upstream table.
    """
    return impact.stale_tables(
        _read_edges(spark, snapshot), read_table(spark, snapshot, "load_runs")
    )


def failure_root_causes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find each day's root-cause failures: failed tables with no failed inputs.

    Each row includes the number and depth of its downstream failures.
    """
    return impact.failure_root_causes(
        _read_edges(spark, snapshot), read_table(spark, snapshot, "load_runs")
    )


def lineage_cycles(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the tables in dependency cycles, which no load order can bring fully up to date.

    Each group is a strongly connected component. A table whose only cycle is a self-loop is a group of one.
    """
    return build_plan.lineage_cycles(_read_edges(spark, snapshot))


def build_order(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign each table a topological level (``wave``) so that its inputs are in earlier waves.

    A scheduler can run the tables in a wave in parallel. Tables in the same cycle share a wave.
    """
    return build_plan.build_order(read_scripts(spark, snapshot))


def critical_path(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each table's start, finish and slack in a full rebuild, using its longest recorded load duration.

    Only speeding up tables with zero slack shortens the rebuild. The schedule assumes unlimited
    parallelism.
    """
    return build_plan.critical_path(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "load_runs")
    )


def shortcut_edges(spark: SparkSession, snapshot: str) -> DataFrame:
    """List transitive edges, which are implied by a longer path and are redundant in a schedule or diagram.

    ``witness`` is a table on such a path. Removing all of these edges preserves reachability.
    """
    return build_plan.shortcut_edges(_read_edges(spark, snapshot))


def migration_groups(
    spark: SparkSession, snapshot: str, max_readers: int = 15
) -> DataFrame:
    """Split the lake into connected components that can be migrated independently.

    Tables with more than ``max_readers`` readers would connect all components, so each is marked ``shared`` and
    placed in its own group.
    """
    return grouping.migration_groups(read_scripts(spark, snapshot), max_readers)


def subject_areas(
    spark: SparkSession, snapshot: str, folder: str | None = None
) -> DataFrame:
    """Identify the lake's data domains using community detection on the lineage edges alone.

    Returns one row per table. The modularity score is logged and saved under ``folder``.
    """
    areas = grouping.subject_areas(read_scripts(spark, snapshot))
    return areas.report("Subject areas", folder or new_folder(spark, "areas"))


def _read_edges(spark: SparkSession, snapshot: str) -> DataFrame:
    return lineage_edges(read_scripts(spark, snapshot))
