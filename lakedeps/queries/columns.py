"""Column-level queries: inventory, lineage, usage and schema changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.operators.inventory import table_columns
from lakedeps.operators.lineage import lineage_edges
from lakedeps.plans import incremental
from lakedeps.reports import column_flow, columns, grouping, parsed
from lakedeps.scratch import materialize, new_folder
from lakedeps.sources.keyed_tables import MergeFolder
from lakedeps.sources.snapshot import (
    read_listing,
    read_scripts,
    read_table,
    read_text_table,
)


def column_dictionary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each column name across the catalog to find names that are used inconsistently.

    Each row has the table, database and type counts, the most common type, and the number of tables that use a
    different type.
    """
    return columns.column_dictionary(read_listing(spark, snapshot))


def column_lineage_by_name(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer column lineage by matching catalog column names between the source and target of each edge.

    Returns one row per edge and shared column, with the source and target types.
    """
    tables = materialize(table_columns(read_listing(spark, snapshot)))
    return columns.column_lineage_by_name(
        lineage_edges(read_scripts(spark, snapshot)), tables
    )


def column_expression_lineage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse each script's SQL to map its output columns to the input columns they derive from.

    Returns one row per output and input column. ``derivation`` distinguishes direct copies from expressions, and
    ``in_catalog`` indicates whether the input exists in the catalog.
    """
    return parsed.column_expression_lineage(
        read_scripts(spark, snapshot), read_listing(spark, snapshot)
    )


def job_column_lineage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return column lineage for backfill, repair and extract jobs, which script lineage does not cover.

    The schema matches ``column_expression_lineage``. Jobs have no implicit target table, so a bare SELECT has a
    null target.
    """
    jobs = read_text_table(spark, snapshot, "job_scripts").withColumn(
        "layer", F.lit(None).cast("string")
    )
    return parsed.column_expression_lineage(jobs, read_listing(spark, snapshot))


def column_condition_lineage(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the input columns used in each script's join and filter conditions.

    Returns one row per script, clause type and input column. Dropping one of these columns breaks the script even
    if it does not appear in the output.
    """
    return parsed.column_condition_lineage(
        read_scripts(spark, snapshot), read_listing(spark, snapshot)
    )


def join_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the column pairs used as join keys, to document keys that the catalog does not declare.

    Returns one row per pair, with the number of scripts that use it.
    """
    return parsed.join_keys(
        read_scripts(spark, snapshot), read_listing(spark, snapshot)
    )


def column_origins(
    spark: SparkSession, snapshot: str, prefix: str = "gold."
) -> DataFrame:
    """Trace columns upstream across all scripts to their root source columns.

    Covers tables whose names start with ``prefix``; an empty prefix matches all tables. Returns one row per column
    and origin, with the number of scripts on the shortest path between them.
    """
    return column_flow.column_origins(
        column_expression_lineage(spark, snapshot), prefix
    )


def derived_sensitive_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find columns derived from PII, including those with a different name."""
    reviews = read_table(spark, snapshot, "column_reviews")
    return column_flow.derived_sensitive_columns(
        column_expression_lineage(spark, snapshot), reviews
    )


def missing_input_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find scripts that will fail because they select a column missing from their input."""
    return column_flow.missing_input_columns(
        column_expression_lineage(spark, snapshot), read_listing(spark, snapshot)
    )


def column_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """For each column, count the readers of its table that reference it and those that use ``SELECT *``.

    A column with neither can be dropped without changing any script. Any matching word counts as a reference, so
    the result is conservative.
    """
    return columns.column_usage(
        read_scripts(spark, snapshot), read_listing(spark, snapshot)
    )


def merge_column_inventory(
    spark: SparkSession, snapshot: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the schema change feed into the saved column inventory, avoiding a full catalog crawl.

    The latest change per table takes precedence, regardless of arrival order. Changes with an unparseable schema
    are quarantined. Use the same ``folder`` across runs.
    """
    listing = read_listing(spark, snapshot)
    changes = read_text_table(spark, snapshot, "schema_changes")
    merge_target = MergeFolder(spark, folder or new_folder(spark, "inventory"))
    return incremental.merge_column_inventory(listing, changes, merge_target, batches)


def schema_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare the catalog before and after the schema changes, column by column.

    Returns one row per column that was added, dropped or changed type. A rename appears as one dropped column and
    one added column.
    """
    return columns.schema_drift(
        read_listing(spark, snapshot),
        read_text_table(spark, snapshot, "schema_changes"),
    )


def dropped_column_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find scripts that reference an input column that was dropped or changed type in ``schema_drift``.

    Returns one row per column and script, with the script's owner.
    """
    return columns.dropped_column_impact(
        read_scripts(spark, snapshot), schema_drift(spark, snapshot)
    )


def sensitive_column_spread(spark: SparkSession, snapshot: str) -> DataFrame:
    """Propagate PII labels through the lineage to all reachable downstream columns with the same name.

    Returns one row per labeled or reached column, with the nearest labeled table as its ``origin``.
    """
    edges = lineage_edges(read_scripts(spark, snapshot))
    reviews = read_table(spark, snapshot, "column_reviews")
    return columns.sensitive_column_spread(
        edges, read_listing(spark, snapshot), reviews
    )


def sensitive_data_access(spark: SparkSession, snapshot: str) -> DataFrame:
    """Audit PII access by user and column, with read counts and the latest access time.

    A statement counts as a read if it references the column or uses ``SELECT *`` on its table.
    """
    statements = read_text_table(spark, snapshot, "statement_log")
    return columns.sensitive_data_access(
        sensitive_column_spread(spark, snapshot), statements
    )


def similar_schemas(
    spark: SparkSession, snapshot: str, threshold: float = 0.8, min_columns: int = 8
) -> DataFrame:
    """Find table pairs whose column names have a Jaccard similarity of at least ``threshold``.

    A pair that is not ``linked`` by an edge is likely an untracked copy. Tables with fewer than ``min_columns``
    columns are excluded because they tend to match by chance.
    """
    edges = lineage_edges(read_scripts(spark, snapshot))
    return grouping.similar_schemas(
        read_listing(spark, snapshot), edges, threshold, min_columns
    )
