"""Jobs that update saved tables incrementally from change feeds instead of rebuilding them.

Each job performs an initial load on its first run against a folder. After that it merges only changes
whose IDs it has not yet recorded, including late arrivals. A job can be safely stopped at any point and rerun.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.names import script_table
from lakedeps.operators import inventory, lineage, versions
from lakedeps.operators.frames import latest_per_key
from lakedeps.operators.versions import CHANGE_ORDER
from lakedeps.scratch import materialize, materialize_with_stats
from lakedeps.sources.keyed_tables import (
    CounterTable,
    KeyedTable,
    UpsertTable,
    MergeFolder,
)

SCRIPTS = UpsertTable("scripts", ("path",), CHANGE_ORDER, inherited=("owner_team",))
SCRIPT_REFS = UpsertTable("script_refs", ("path",), CHANGE_ORDER)
EDGES = CounterTable("edges", ("source", "target"), ("script_count",))
COLUMNS = UpsertTable("columns", ("full_name",), CHANGE_ORDER)
UNREADABLE_CHANGES = UpsertTable("unreadable_changes", ("change_id",), ("changed_at",))
MERGED_CHANGES = KeyedTable("merged_changes", ("change_id",))


def split_by_arrival_time(
    feed: DataFrame, batches: int, arrival_col: str = "logged_at"
) -> Iterator[DataFrame]:
    """Split a feed into batches covering equal arrival-time intervals. An empty feed yields no batches."""
    min_arrival, max_arrival = feed.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival is None:
        return
    for batch_number in range(1, batches + 1):
        batch_end = min_arrival + (max_arrival - min_arrival) * batch_number / batches
        in_batch = F.expr(f"{arrival_col} <= TIMESTAMP_NTZ '{batch_end}'")
        yield feed.filter(in_batch)
        feed = feed.filter(~in_batch)


def merge_script_changes(
    scripts: DataFrame, changes: DataFrame, saved: MergeFolder, batches: int = 2
) -> DataFrame:
    """Merge upserts and deletes into the stored script table and return the non-deleted scripts."""
    columns = (
        "path",
        "layer",
        "op",
        "IF(op = 'put', query, NULL) AS query",
        *CHANGE_ORDER,
    )
    if not saved.merges:
        saved.merge(
            {
                SCRIPTS: versions.as_initial_version(scripts).selectExpr(
                    *columns, "owner_team"
                )
            }
        )

    def build_updates(batch: DataFrame) -> dict:
        return {
            SCRIPTS: latest_per_key(batch.selectExpr(*columns), ["path"], CHANGE_ORDER)
        }

    _merge_new_changes(changes, saved, batches, build_updates)
    active_scripts = saved.read(SCRIPTS).filter("op = 'put'")
    return active_scripts.selectExpr(
        "path", "layer", "query", "owner_team", "change_id AS last_change_id"
    )


def incremental_lineage(
    scripts: DataFrame, changes: DataFrame, saved: MergeFolder, batches: int = 2
) -> DataFrame:
    """Update and return the saved edges, each with the number of scripts that produce it (``script_count``).

    Each script's references are stored alongside the edges. A batch scans only its own scripts, compares
    the new references with the stored ones and applies the deltas to the edge counts.
    """
    if not saved.merges:
        initial_refs = materialize(
            versions.with_edge_refs(versions.as_initial_version(scripts))
        )
        edges = lineage.explode_edges(
            initial_refs.withColumn("full_name", script_table()), "refs"
        )
        counts = edges.groupBy(*EDGES.keys).agg(F.count("path").alias("script_count"))
        saved.merge({SCRIPT_REFS: initial_refs, EDGES: counts})

    def build_updates(batch: DataFrame) -> dict:
        latest_refs = materialize_with_stats(
            latest_per_key(versions.with_edge_refs(batch), ["path"], CHANGE_ORDER)
        )
        stored_refs = saved.read(
            SCRIPT_REFS, latest_refs.join_side(latest_refs.rows.select("path"))
        )
        previous_refs = stored_refs.selectExpr(
            "path", "refs AS before", "struct(changed_at, change_id) AS known"
        )
        ref_changes = (
            latest_refs.rows.join(previous_refs, "path", "left")
            .filter("known IS NULL OR struct(changed_at, change_id) > known")
            .select(
                "layer",
                script_table().alias("full_name"),
                "before",
                F.col("refs").alias("after"),
            )
        )
        deltas = (
            lineage.edge_deltas(ref_changes)
            .groupBy(*EDGES.keys)
            .agg(F.sum("delta").alias("script_count"))
        )
        return {SCRIPT_REFS: latest_refs.rows, EDGES: deltas}

    _merge_new_changes(changes, saved, batches, build_updates)
    return saved.read(EDGES)


def merge_column_inventory(
    listing: DataFrame, changes: DataFrame, saved: MergeFolder, batches: int = 2
) -> DataFrame:
    """Merge schema changes into the saved column inventory and return it.

    The inventory is stored as one row per table, holding its leaf columns or null if it was dropped. A ``put``
    with an unparseable schema is not applied and is quarantined in ``UNREADABLE_CHANGES``.
    """
    if not saved.merges:
        saved.merge(
            {
                COLUMNS: versions.as_initial_version(
                    inventory.parse_listing(listing)
                ).drop("op")
            }
        )

    def build_updates(batch: DataFrame) -> dict:
        parsed_changes = materialize(versions.parse_schema_changes(batch))
        unparseable_changes = (
            parsed_changes.filter(versions.UNPARSEABLE_PUT).drop("leaves").distinct()
        )
        return {
            COLUMNS: versions.latest_valid_schema_changes(parsed_changes),
            UNREADABLE_CHANGES: unparseable_changes,
        }

    _merge_new_changes(changes, saved, batches, build_updates)
    return inventory.as_inventory(inventory.flatten_columns(saved.read(COLUMNS)))


def _merge_new_changes(
    changes: DataFrame,
    saved: MergeFolder,
    batches: int,
    build_updates: Callable[[DataFrame], dict],
) -> None:
    """Merge unprocessed changes in batches, recording each batch's change IDs in the same merge as a checkpoint."""
    if saved.has(MERGED_CHANGES):
        new_ids = materialize_with_stats(
            changes.select("change_id")
            .distinct()
            .join(saved.read(MERGED_CHANGES), "change_id", "left_anti")
        )
        changes = changes.join(new_ids.join_side(), "change_id", "left_semi")
    for batch in split_by_arrival_time(changes, batches):
        updates_by_table = {
            **build_updates(batch),
            MERGED_CHANGES: batch.select("change_id"),
        }
        saved.merge(updates_by_table)
        for table in updates_by_table:
            saved.compact(table)
