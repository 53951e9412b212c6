"""Validate a release by comparing faults in the deployed lake with faults after a batch of changes."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.names import script_table
from lakedeps.graph.cycles import cyclic_groups
from lakedeps.operators import inventory, lineage, versions
from lakedeps.operators.frames import latest_per_key, union_all
from lakedeps.operators.skew import join_skewed
from lakedeps.reports.columns import dropped_column_impact, schema_drift
from lakedeps.reports.quality import layer_violations
from lakedeps.scratch import materialize, materialize_with_stats
from lakedeps.session import run_concurrently
from lakedeps.sources.catalog import save_table

log = logging.getLogger(__name__)

VERDICTS = ("introduced", "mended", "standing")


class ReleaseCheckResult(NamedTuple):
    """The saved fault report and the number of faults the release would introduce."""

    faults: DataFrame
    introduced: int

    @property
    def failed(self) -> bool:
        return self.introduced > 0


def check_release(
    scripts: DataFrame,
    listing: DataFrame,
    source_systems: DataFrame,
    script_changes: DataFrame,
    schema_changes: DataFrame,
    database: str,
) -> ReleaseCheckResult:
    """Overwrite ``release_faults`` with all pre- and post-release faults, and ``release_status`` with the outcome.

    Each row has a ``fault`` type (``dangling``, ``cycle``, ``layer``, ``collision`` or ``lost_column``), the affected
    table's ``full_name``, a ``detail`` and a ``verdict``: ``introduced`` (new), ``mended`` (fixed) or ``standing``
    (unchanged). Intermediate states are ignored. A failed release is logged but does not raise an exception.
    """
    released_scripts = materialize(
        _apply_script_changes(scripts, script_changes), written=True
    )
    deployed_tables, released_tables = _tables_with_columns(listing, schema_changes)
    before, after = run_concurrently(
        scripts.sparkSession,
        lambda state: _find_faults(*state, source_systems),
        [(scripts, deployed_tables), (released_scripts, released_tables)],
    )
    dropped_columns = schema_drift(listing, schema_changes).filter("drift = 'removed'")
    impacted_readers = dropped_column_impact(
        released_scripts.withColumn("owner_team", F.lit("")), dropped_columns
    )
    after = after.union(
        impacted_readers.selectExpr(
            "'lost_column'", "reader_table", "full_name || '.' || column_name"
        )
    )

    all_faults = before.withColumn("is_after", F.lit(False)).union(
        after.withColumn("is_after", F.lit(True))
    )
    verdict_expr = "CASE WHEN every(is_after) THEN 'introduced' WHEN some(is_after) THEN 'standing' ELSE 'mended' END"
    classified_faults = all_faults.groupBy("fault", "full_name", "detail").agg(
        F.expr(verdict_expr).alias("verdict")
    )
    faults = save_table(classified_faults, database, "release_faults")
    counts = faults.selectExpr(
        *(f"count_if(verdict = '{name}') AS {name}" for name in VERDICTS)
    )
    status = save_table(
        counts.selectExpr("introduced > 0 AS failed", "*"), database, "release_status"
    ).first()
    if status.failed:
        log.error(
            "The release failed: it introduces %d faults; see %s.release_faults",
            status.introduced,
            database,
        )
    else:
        log.info(
            "The release passed: it introduces no fault and mends %d", status.mended
        )
    return ReleaseCheckResult(faults, status.introduced)


def _apply_script_changes(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    latest_changes = materialize(
        latest_per_key(changes, ["path"], versions.CHANGE_ORDER)
    )
    unchanged = scripts.join(
        materialize_with_stats(latest_changes.select("path")).join_side(),
        "path",
        "left_anti",
    )
    return union_all(
        *(
            df.select("path", "layer", "query")
            for df in (unchanged, latest_changes.filter("op = 'put'"))
        )
    )


def _tables_with_columns(
    listing: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``full_name`` of each table in the column inventory, before and after the changes."""
    before = materialize(
        inventory.parse_listing(listing)
        .filter(F.size("leaves") > 0)
        .select("full_name")
    )
    latest_changes = materialize(
        versions.latest_valid_schema_changes(versions.parse_schema_changes(changes))
    )
    unchanged = before.join(latest_changes, "full_name", "left_anti")
    return before, unchanged.union(
        latest_changes.filter(F.size("leaves") > 0).select("full_name")
    )


def _find_faults(
    scripts: DataFrame, tables: DataFrame, source_systems: DataFrame
) -> DataFrame:
    edges = materialize_with_stats(lineage.lineage_edges(scripts))
    script_targets = scripts.select(script_table().alias("full_name"), "path")
    defined_tables = (
        script_targets.select("full_name").union(tables).toDF("source").distinct()
    )
    dangling_edges = join_skewed(
        edges.rows.filter("contains(source, '.')"),
        defined_tables,
        "source",
        "left_anti",
    )

    groups = materialize_with_stats(
        cyclic_groups(edges).select("node", "group_name")
    ).join_side()
    edges_with_group = join_skewed(
        edges.rows.filter("source != target"),
        groups.toDF("source", "group_name"),
        "source",
    )
    cyclic_edges = join_skewed(
        edges_with_group,
        groups.toDF("target", "group_name"),
        ["target", "group_name"],
        "left_semi",
    )

    duplicate_targets = script_targets.groupBy("full_name").count().filter("count > 1")
    faults_by_type = {
        "dangling": dangling_edges.select("target", "source"),
        "cycle": cyclic_edges.select("target", "source"),
        "layer": layer_violations(scripts, source_systems).select(
            script_table(), "ref"
        ),
        "collision": join_skewed(
            script_targets, duplicate_targets, "full_name", "left_semi"
        ),
    }
    fault_dfs = (
        df.select(F.lit(fault), "*").toDF("fault", "full_name", "detail")
        for fault, df in faults_by_type.items()
    )
    return union_all(*fault_dfs)
