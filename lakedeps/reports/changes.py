"""Reports on how the script change feed affects lineage. Each SQL text is scanned once and never shuffled."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import script_table
from lakedeps.graph.paths import nearest_origins
from lakedeps.operators import lineage
from lakedeps.operators.frames import latest_per_key
from lakedeps.operators.ordered import OrderedGroups, scan_groups
from lakedeps.operators.skew import join_skewed
from lakedeps.operators.versions import (
    CHANGE_ORDER,
    summarize_before_and_after,
    build_script_versions,
)
from lakedeps.scratch import materialize, materialize_with_stats


def lineage_diff(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the net added and removed edges after all changes, with the scripts that produce or produced them."""
    script_states = summarize_before_and_after(scripts, changes, lineage.edge_refs())
    unpivoted_refs = script_states.selectExpr(
        "path",
        "layer",
        "full_name",
        "stack(2, false, before, true, after) AS (is_new, refs)",
    )
    edges = (
        lineage.explode_edges(unpivoted_refs, "refs")
        .groupBy("source", "target")
        .agg(
            F.count_if("is_new").alias("new"),
            F.count("path").alias("script_count"),
            F.min("path").alias("path"),
        )
    )
    return edges.filter("new IN (0, script_count)").selectExpr(
        "source",
        "target",
        "IF(new = 0, 'removed', 'added') AS diff",
        "script_count",
        "path",
    )


def lineage_history(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each edge's continuous validity periods across all scripts. Null bounds are open-ended."""
    versions = build_script_versions(scripts, changes, lineage.edge_refs()).selectExpr(
        "path", "layer", *CHANGE_ORDER, "coalesce(state, array()) AS after"
    )
    transitions = scan_groups(
        versions, ["path"], ["changed_at"], _script_transitions
    ).withColumn("full_name", script_table())
    deltas = lineage.edge_deltas(transitions).selectExpr(
        "source",
        "target",
        "changed_at",
        "delta",
        "delta < 0 AS is_loss",
        "xxhash64(path) AS tie_break",
    )
    # Sort additions before removals at the same timestamp, so an edge that moves between scripts has no validity gap.
    # The tiebreaker allows a timestamp with many contributing scripts to be split across slices.
    return scan_groups(
        deltas,
        ["source", "target"],
        ["changed_at", "is_loss", "tie_break"],
        _edge_validity_periods,
    )


def lineage_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the edges from ``lineage_history`` that were valid at the timezone-naive timestamp ``as_of``."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from") <= as_of_ts
    has_ended = F.col("valid_to") <= as_of_ts
    return history.filter(
        F.coalesce(has_started, F.lit(True)) & ~F.coalesce(has_ended, F.lit(False))
    ).select("source", "target")


def classify_script_changes(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each change by ``kind`` (e.g. cosmetic or rewired) and count its script's added and removed edges."""
    summary = F.struct(
        F.sha2("query", 256).alias("text"),
        sql_text.token_fingerprint("query").alias("tokens"),
        lineage.edge_refs().alias("refs"),
    )
    changed_paths = materialize_with_stats(changes.select("path").distinct())
    if changed_paths.is_small:
        # Unchanged scripts produce no rows, but scanning them is cheaper than filtering them out with a shuffle.
        scripts = scripts.join(changed_paths.join_side(), "path", "left_semi")
    versions = build_script_versions(scripts, changes, summary).selectExpr(
        "path", *CHANGE_ORDER, "struct(state) AS version"
    )
    per_path = OrderedGroups(["path"], CHANGE_ORDER)
    transitions = per_path.previous(
        per_path.slice(versions.dropDuplicates(["path", "change_id"])),
        "version",
        into="earlier",
    )
    version_pairs = transitions.filter("change_id IS NOT NULL").selectExpr(
        "change_id", "path", "earlier.state AS old", "version.state AS new"
    )
    old_refs = "coalesce(old.refs, array())"
    new_refs = "coalesce(new.refs, array())"
    with_edge_counts = version_pairs.selectExpr(
        "*",
        f"size(array_except({new_refs}, {old_refs})) AS edges_added",
        f"size(array_except({old_refs}, {new_refs})) AS edges_removed",
    )
    kind_expr = """CASE
        WHEN new IS NULL THEN IF(old IS NULL, 'ignored', 'deleted')
        WHEN old IS NULL THEN 'created'
        WHEN old.text <=> new.text THEN 'unchanged'
        WHEN old.tokens = new.tokens THEN 'cosmetic'
        WHEN edges_added + edges_removed = 0 THEN 'logic'
        ELSE 'rewired'
    END AS kind"""
    return with_edge_counts.selectExpr(
        "change_id", "path", kind_expr, "edges_added", "edges_removed"
    )


def deleted_tables_still_read(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Find remaining scripts that read a table whose defining scripts have all been deleted."""
    script_states = materialize(
        summarize_before_and_after(scripts, changes, lineage.edge_refs()).drop("before")
    )
    tables = script_states.groupBy(F.col("full_name").alias("gone_table")).agg(
        F.max("deleted_at").alias("deleted_at"),
        F.expr("bool_or(existed) AND count(after) = 0 AS gone"),
    )
    reads = lineage.explode_edges(script_states, "after").selectExpr(
        "source AS gone_table", "path", "owner_team"
    )
    broken_reads = join_skewed(reads, tables.filter("gone"), "gone_table")
    return broken_reads.select("gone_table", "deleted_at", "path", "owner_team")


def tables_to_rebuild(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return tables with non-cosmetic SQL changes and all their dependents. ``cause`` is the nearest changed table."""
    summary = F.struct(
        sql_text.token_fingerprint("query").alias("tokens"),
        lineage.edge_refs().alias("refs"),
    )
    remaining_scripts = summarize_before_and_after(scripts, changes, summary).filter(
        "after IS NOT NULL"
    )
    changed_expr = "after.tokens IS DISTINCT FROM before.tokens AS changed"
    script_states = materialize(
        remaining_scripts.selectExpr("layer", "full_name", "after.refs", changed_expr)
    )
    changed_tables = (
        script_states.filter("changed").selectExpr("full_name AS node").distinct()
    )
    edges = (
        lineage.explode_edges(script_states, "refs")
        .select("source", "target")
        .distinct()
    )
    return nearest_origins(changed_tables, edges).toDF("full_name", "hops", "cause")


def _script_transitions(per_path: OrderedGroups, versions: DataFrame) -> DataFrame:
    """Return one row per path and timestamp, with the references ``before`` and ``after`` all changes at that time."""
    latest_versions = per_path.slice(
        latest_per_key(versions, ["path", "changed_at"], ["change_id"])
    )
    return per_path.previous(latest_versions, "after", into="before")


def _edge_validity_periods(per_edge: OrderedGroups, deltas: DataFrame) -> DataFrame:
    """Build validity periods that start when an edge's script count becomes positive and end when it drops to zero."""
    script_counts = per_edge.running_total(
        per_edge.slice(deltas), "delta", into="givers"
    )
    boundaries = script_counts.filter("givers IN (0, delta)").withColumn(
        "opens", F.expr("int(givers > 0)")
    )
    numbered_boundaries = per_edge.running_total(boundaries, "opens", into="period_no")
    periods = per_edge.following(
        numbered_boundaries, "changed_at", into="valid_to"
    ).filter("opens = 1")
    return periods.selectExpr(
        "source",
        "target",
        "int(period_no) AS period_no",
        "changed_at AS valid_from",
        "valid_to",
    )
