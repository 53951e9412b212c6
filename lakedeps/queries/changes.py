"""Queries for the script change feed and its impact on lineage."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.plans import incremental
from lakedeps.plans.release import check_release
from lakedeps.reports import changes
from lakedeps.scratch import new_folder
from lakedeps.sources.catalog import save_table, scratch_database
from lakedeps.sources.keyed_tables import MergeFolder
from lakedeps.sources.snapshot import (
    read_listing,
    read_scripts,
    read_table,
    read_text_table,
)


def merge_script_changes(
    spark: SparkSession, snapshot: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge upserts and deletes from the change feed into a stored script table and return the non-deleted scripts.

    The latest change per path wins, even with late or duplicate deliveries. Reuse the same ``folder`` across runs
    to merge only new changes.
    """
    merge_folder = _merge_folder(spark, snapshot, folder)
    return incremental.merge_script_changes(
        *_read_scripts_and_changes(spark, snapshot), merge_folder, batches
    )


def incremental_lineage(
    spark: SparkSession, snapshot: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply the script change feed to the saved lineage without rescanning unchanged scripts.

    Each edge tracks the number of scripts that produce it and is removed when that count reaches zero. Reuse the same
    ``folder`` across runs.
    """
    merge_folder = _merge_folder(spark, snapshot, folder)
    return incremental.incremental_lineage(
        *_read_scripts_and_changes(spark, snapshot), merge_folder, batches
    )


def lineage_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize a release by comparing the lineage before and after all script changes.

    Returns one row per added or removed edge. Edges that exist only in intermediate states are excluded.
    """
    return changes.lineage_diff(*_read_scripts_and_changes(spark, snapshot))


def lineage_history(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save the history of each edge, with one row per continuous validity interval.

    A null bound is open-ended. Use ``reports.changes.lineage_as_of`` on the result for point-in-time lineage.
    """
    history = changes.lineage_history(*_read_scripts_and_changes(spark, snapshot))
    return save_table(history, database or scratch_database(spark), "lineage_history")


def classify_script_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each change by impact, from ``unchanged`` and ``cosmetic`` to ``logic`` and ``rewired``.

    Each change is compared with the previous version. Only the last two categories, and created or deleted
    scripts, need careful review.
    """
    return changes.classify_script_changes(*_read_scripts_and_changes(spark, snapshot))


def deleted_tables_still_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """List scripts that still read a table whose last defining script was deleted.

    Returns one row per deleted table and reader, with the deletion timestamp and the reader's owner.
    """
    return changes.deleted_tables_still_read(
        *_read_scripts_and_changes(spark, snapshot)
    )


def tables_to_rebuild(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the minimal set of tables to rebuild: those whose SQL changed and all their downstream tables.

    Comment and formatting edits are ignored. Each row gives the nearest changed table as its ``cause``.
    """
    return changes.tables_to_rebuild(*_read_scripts_and_changes(spark, snapshot))


def release_check_job(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Validate all script and schema changes as one release, reporting new, fixed and unchanged faults.

    Returns one row per fault. The release fails if it introduces any faults. The outcome is logged and saved to
    ``release_status``.
    """
    source_systems = read_table(spark, snapshot, "source_systems")
    deployed_state = (
        read_scripts(spark, snapshot),
        read_listing(spark, snapshot),
        source_systems,
    )
    change_feeds = (
        read_text_table(spark, snapshot, name)
        for name in ("script_changes", "schema_changes")
    )
    return check_release(
        *deployed_state, *change_feeds, database or scratch_database(spark)
    ).faults


def _merge_folder(
    spark: SparkSession, snapshot: str, folder: str | None
) -> MergeFolder:
    return MergeFolder(spark, folder or new_folder(spark, "merged"))


def _read_scripts_and_changes(
    spark: SparkSession, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    return read_scripts(spark, snapshot), read_text_table(
        spark, snapshot, "script_changes"
    )
