"""Build the column inventory from a catalog listing with the schema of a snapshot's ``table_schemas``."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import lists
from lakedeps.functions.names import qualified
from lakedeps.functions.schema_json import schema_leaves
from lakedeps.sources.catalog import EXCLUDED_DATABASES


def filter_lake_tables(
    tables: DataFrame, exclude: Collection[str] = EXCLUDED_DATABASES
) -> DataFrame:
    """Filter out the excluded databases and add a lowercase ``full_name``."""
    return tables.filter(~F.col("db_name").isin(*exclude)).withColumn(
        "full_name", qualified("db_name", "table_name")
    )


def permanent_tables(
    listing: DataFrame, exclude: Collection[str] = EXCLUDED_DATABASES
) -> DataFrame:
    """Filter the listing to the lake's permanent tables and views. Duplicates are kept."""
    return filter_lake_tables(
        listing.filter("NOT is_temporary").drop("is_temporary"), exclude
    )


def with_leaves(tables: DataFrame) -> DataFrame:
    """Add ``leaves``: the leaf columns of ``schema_json``, or null if it cannot be parsed."""
    return tables.withColumn("leaves", schema_leaves("schema_json"))


def parse_listing(
    listing: DataFrame, exclude: Collection[str] = EXCLUDED_DATABASES
) -> DataFrame:
    """Return one row per permanent table with its ``leaves``. The much larger JSON is dropped before the shuffle."""
    return (
        with_leaves(permanent_tables(listing, exclude))
        .drop("schema_json")
        .dropDuplicates(["db_name", "table_name"])
    )


def catalog_tables(
    listing: DataFrame, exclude: Collection[str] = EXCLUDED_DATABASES
) -> DataFrame:
    """Return one row per permanent table or view, with its leaf column count and maximum nesting depth."""
    table_stats = with_leaves(permanent_tables(listing, exclude)).selectExpr(
        "db_name",
        "table_name",
        "full_name",
        "leaves IS NOT NULL AS readable",
        "array_size(leaves) AS column_count",
        "array_max(array_append(leaves.depth, 0)) AS max_depth",
    )
    return table_stats.distinct()


def flatten_columns(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``leaves`` into one row per leaf, with its lowercase ``column_name``, ``type`` and ``depth``.

    With ``keep_empty``, a table without leaves keeps one row with nulls in these columns.
    """
    # An inner explode would make Catalyst infer a filter on the array, which would parse every schema again.
    leaves = parsed.select(
        "*", F.inline_outer("leaves").alias("leaf_name", "type", "depth")
    ).drop("leaves")
    if not keep_empty:
        leaves = leaves.filter("leaf_name IS NOT NULL")
    return leaves.withColumn("column_name", F.lower("leaf_name")).drop("leaf_name")


def as_inventory(columns: DataFrame) -> DataFrame:
    """Project flattened columns to the published inventory schema, with all values in lowercase."""
    inventory = columns.select(
        F.lower("db_name"), F.lower("table_name"), "column_name", "full_name"
    )
    return inventory.toDF("Database", "TableName", "ColumnName", "TableMapping")


def all_columns(
    listing: DataFrame, exclude: Collection[str] = EXCLUDED_DATABASES
) -> DataFrame:
    """Return one row per leaf column of every permanent table whose schema can be parsed."""
    return as_inventory(flatten_columns(parse_listing(listing, exclude)))


def merge_case_variants(listing: DataFrame) -> DataFrame:
    """Merge the ``leaves`` of tables whose names differ only in case into one row per ``full_name``.

    Each leaf has a lowercase ``column_name`` and ``database``, and a ``type``. Among leaves with the same name,
    ``decides`` flags the one whose type sorts first. Columns are shuffled as one array per table, not exploded.
    """
    normalized_sql = "transform(leaves, f -> struct(lower(f.name) AS column_name, f.type, lower(db_name) AS database))"
    grouped = with_leaves(permanent_tables(listing)).groupBy("full_name")
    merged = grouped.agg(
        F.expr(f"sort_array(flatten(collect_set({normalized_sql}))) AS sorted")
    )
    leaves_sql = """transform(sorted, (f, i) -> struct(
        f.column_name, f.type, f.database, i = 0 OR f.column_name != sorted[i - 1].column_name AS decides))"""
    return merged.selectExpr("full_name", f"{leaves_sql} AS leaves")


def table_columns(listing: DataFrame) -> DataFrame:
    """Return one row per ``full_name``, with ``columns``: a map from each distinct column name to its type."""
    entries_sql = "transform(filter(leaves, leaf -> leaf.decides), leaf -> struct(leaf.column_name, leaf.type))"
    return merge_case_variants(listing).selectExpr(
        "full_name", f"map_from_entries({entries_sql}) AS columns"
    )


def serialize_columns(tables: DataFrame) -> DataFrame:
    """Replace the ``columns`` map with ``names`` and ``types``, each serialized to a string in the same order."""
    serialized = {
        "names": lists.serialize_list(F.map_keys("columns")),
        "types": lists.serialize_list(F.map_values("columns")),
    }
    return tables.withColumns(serialized).drop("columns")


def explode_columns(tables: DataFrame) -> DataFrame:
    """Explode the ``columns`` map into one row per column, with its ``column_name`` and ``type``."""
    exploded = tables.selectExpr("*", "explode_outer(columns) AS (column_name, type)")
    return exploded.filter("column_name IS NOT NULL").drop("columns")
