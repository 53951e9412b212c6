"""Build script and schema versions from change feeds.

Changes are applied in order of ``changed_at`` and then ``change_id``, never in arrival order.
Rows that predate the feed have null in both columns, so they sort first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.names import script_table
from lakedeps.functions.schema_json import schema_leaves
from lakedeps.operators import inventory, lineage
from lakedeps.operators.frames import (
    latest_per_key,
    union_all,
    with_column_computed_once,
)

CHANGE_ORDER = ("changed_at", "change_id")
UNPARSEABLE_PUT = "op = 'put' AND leaves IS NULL"


def as_initial_version(df: DataFrame) -> DataFrame:
    """Convert existing rows to ``put`` records that sort before every change."""
    return df.selectExpr(
        "*",
        "'put' AS op",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
    )


def with_edge_refs(script_changes: DataFrame) -> DataFrame:
    """Return each version's path, layer, ordering columns and ``edge_refs`` as ``refs`` (null for deletes)."""
    refs = F.when(F.col("op") == "put", lineage.edge_refs())
    return script_changes.select("path", "layer", *CHANGE_ORDER, refs.alias("refs"))


def build_script_versions(
    scripts: DataFrame, changes: DataFrame, summary: Column
) -> DataFrame:
    """Return every script version, with ``state`` set to the ``summary`` of its SQL text (null for deletes).

    The summary must be non-null. It replaces the full text in all downstream shuffles.
    """
    all_versions = union_all(
        as_initial_version(scripts.select("path", "layer", "query", "owner_team")),
        changes,
    )
    state = F.when(F.col("op") == "put", summary)
    return all_versions.select(
        "path", "layer", "owner_team", "op", *CHANGE_ORDER, state.alias("state")
    )


def summarize_before_and_after(
    scripts: DataFrame, changes: DataFrame, summary: Column
) -> DataFrame:
    """Return one row per path with the script's ``summary`` ``before`` and ``after`` all changes (null if absent).

    Each row also includes ``full_name``, ``owner_team``, whether the script ever ``existed``, and
    ``deleted_at``, the timestamp of the path's latest delete.
    """
    path_summaries = (
        build_script_versions(scripts, changes, summary)
        .groupBy("path", "layer")
        .agg(
            F.expr("first(IF(change_id IS NULL, state, NULL), true) AS before"),
            F.max_by("state", F.struct(*CHANGE_ORDER)).alias("after"),
            F.expr("max(owner_team) AS owner_team"),
            F.expr("bool_or(op = 'put') AS existed"),
            F.expr("max(IF(op = 'delete', changed_at, NULL)) AS deleted_at"),
        )
    )
    return path_summaries.withColumn("full_name", script_table())


def parse_schema_changes(changes: DataFrame) -> DataFrame:
    """Filter changes to lake tables, adding ``full_name`` and the ``leaves`` of each parseable ``put``."""
    leaves = F.when(F.col("op") == "put", schema_leaves("schema_json"))
    return with_column_computed_once(
        inventory.filter_lake_tables(changes), "leaves", leaves
    )


def latest_valid_schema_changes(parsed_changes: DataFrame) -> DataFrame:
    """Return the latest change for each table, ignoring ``put`` records with an unparseable schema."""
    valid_changes = parsed_changes.filter(f"NOT ({UNPARSEABLE_PUT})")
    schemas = valid_changes.select(
        "full_name", "db_name", "table_name", "leaves", *CHANGE_ORDER
    )
    return latest_per_key(schemas, ["full_name"], CHANGE_ORDER)
