"""Load run queries: provenance, cost, failure causes and user impact."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.operators.activity import IS_SUCCEEDED
from lakedeps.operators.lineage import lineage_edges
from lakedeps.reports import incidents, loads
from lakedeps.scratch import materialize
from lakedeps.sources.catalog import save_table, scratch_database
from lakedeps.sources.snapshot import read_scripts, read_table, read_text_table


def loads_before_inputs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find loads that started while an input was still loading, indicating a dependency missing from the schedule.

    Returns one row per run and unfinished input, with the time the input became ready.
    """
    edges = lineage_edges(read_scripts(spark, snapshot))
    return incidents.loads_before_inputs(
        edges, read_table(spark, snapshot, "load_runs")
    )


def reads_after_failed_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the reads and users exposed to stale or partial data by each failed load.

    Each read is attributed to the latest run of its table that had succeeded or failed as of the read time.
    """
    statements = read_text_table(spark, snapshot, "statement_log")
    return incidents.reads_after_failed_load(
        statements, read_table(spark, snapshot, "load_runs")
    )


def failure_suspects(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the changes to a table and its inputs between its last successful load and its first failed load.

    Returns one row per failed run, changed table and change type. Failures with no matching change are excluded.
    """
    feeds = (
        read_table(spark, snapshot, name)
        for name in ("load_runs", "script_changes", "schema_changes")
    )
    return incidents.failure_suspects(
        lineage_edges(read_scripts(spark, snapshot)), *feeds
    )


def load_provenance(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Compute the age of the oldest upstream data in each successful load by tracing the loads it consumed.

    A load consumes the latest completed load of each input. These pairs are saved to the ``consumed_loads`` table.
    """
    edges = materialize(lineage_edges(read_scripts(spark, snapshot)))
    successful_runs = materialize(
        loads.finished_runs(_read_all_runs(spark, snapshot).filter(IS_SUCCEEDED))
    )
    consumed_loads = save_table(
        loads.match_consumed_loads(edges, successful_runs),
        database or scratch_database(spark),
        "consumed_loads",
    )
    return loads.load_provenance(edges, successful_runs, consumed_loads)


def load_cost_allocation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Allocate the duration of all runs downstream to show the total cost of each leaf table to its team.

    Each table, or cycle of tables, splits its accumulated cost equally among its consumers.
    """
    return loads.load_cost_allocation(
        read_scripts(spark, snapshot), _read_all_runs(spark, snapshot)
    )


def _read_all_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "load_runs").union(
        read_table(spark, snapshot, "manual_runs")
    )
