"""Queries for the core outputs: layer tables, lineage edges, dependency tables and the column inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.operators import extract, inventory, lineage, manifest
from lakedeps.operators.frames import union_all
from lakedeps.plans import exports, lineage_build
from lakedeps.sources.catalog import load_table, save_table, scratch_database
from lakedeps.sources.snapshot import read_listing, read_scripts, read_table


def table_lineage(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Build and save table-level lineage, with one row per ``Source`` to ``Target`` edge.

    Lineage runs from source systems through bronze and silver to gold. Self-loops, cycles and references that no
    script defines are retained so that other queries can detect them.
    """
    edges = lineage.table_lineage(read_scripts(spark, snapshot))
    return save_table(
        edges, database or scratch_database(spark), lineage_build.LINEAGE_TABLE
    )


def bronze_tables(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save the bronze scripts' inputs: one row per reference, with the script's path, table and SQL text.

    References are unfiltered, which helps diagnose a source system missing from the lineage. A script
    with no references still produces one row.
    """
    df = lineage.bronze_tables(read_scripts(spark, snapshot))
    return save_table(df, database or scratch_database(spark), "bronze_tables")


def bronze_sources(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save the source system of each bronze table, with one row per ``system.table`` reference.

    The bronze table name is derived from the source table, not from the script's file name.
    """
    df = lineage.bronze_sources(lineage.bronze_tables(read_scripts(spark, snapshot)))
    return save_table(df, database or scratch_database(spark), "bronze_sources")


def silver_tables(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save each silver script's inputs: one row per distinct lake table, with the script's path, table and SQL text.

    A script that reads no lake tables still produces one row.
    """
    df = lineage.silver_tables(read_scripts(spark, snapshot))
    return save_table(df, database or scratch_database(spark), "silver_tables")


def gold_tables(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save each gold script's inputs: one row per distinct lake table, with the script's path, table and SQL text.

    A script that reads no lake tables still produces one row.
    """
    df = lineage.gold_tables(read_scripts(spark, snapshot))
    return save_table(df, database or scratch_database(spark), "gold_tables")


def all_columns(
    spark: SparkSession, snapshot: str, database: str | None = None, live: bool = False
) -> DataFrame:
    """Save a searchable column inventory of the snapshot's catalog, or of the live catalog if ``live`` is set.

    Structs are flattened to one row per leaf field, with dot-separated names. Tables with an unparseable schema are
    recorded in ``unreadable_schemas`` and do not fail the job.
    """
    listing = None if live else read_listing(spark, snapshot)
    return lineage_build.save_column_inventory(
        spark, database or scratch_database(spark), listing
    )


def lineage_restart(
    spark: SparkSession, snapshot: str, stop_after: str = "silver_tables"
) -> DataFrame:
    """Simulate a restart: stop a build after the ``stop_after`` table, resume it and report which run saved each table.

    Returns one row for each of the six tables. The second run relies only on the inputs and the state persisted
    by the first.
    """
    scripts = read_scripts(spark, snapshot)
    listing = read_listing(spark, snapshot)
    database = scratch_database(spark)
    run_by_table = {}
    for name in lineage_build.run_build_steps(scripts, listing, database):
        run_by_table[name] = 1
        if name == stop_after:
            break
    for name in lineage_build.run_build_steps(scripts, listing, database, resume=True):
        run_by_table[name] = 2
    counts = [
        load_table(spark, database, name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", f"{run} AS saved_by_run"
        )
        for name, run in run_by_table.items()
    ]
    return union_all(*counts)


def wide_dependencies(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save dependencies in wide format: one table per layer, one row per script and one column per input.

    Each table's width is set by its layer's longest dependency list. Returns a summary of each saved row.
    """
    tables = exports.save_wide_tables(
        read_scripts(spark, snapshot), database or scratch_database(spark)
    )
    layer_dfs = [
        wide_df.select(
            F.lit(layer),
            "name",
            F.lit(len(wide_df.columns) - 1),
            manifest.non_null_refs(wide_df),
        )
        for layer, wide_df in tables.items()
    ]
    combined_df = union_all(
        *(df.toDF("layer", "name", "width", "refs") for df in layer_dfs)
    )
    return combined_df.selectExpr(
        "layer",
        "name",
        "width",
        "size(refs) AS filled",
        "array_join(refs, ' ') AS cells",
    )


def preview_dependencies(spark: SparkSession, snapshot: str, n: int = 5) -> DataFrame:
    """Preview dependencies for the first ``n`` script names in each layer without building the wide tables.

    Only the SQL text of those scripts is scanned.
    """
    preview_df = manifest.preview_scripts(read_table(spark, snapshot, "scripts"), n)
    return preview_df.selectExpr(
        "layer", "position", "name", "array_join(refs, ' ') AS cells"
    )


def script_refs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the raw keyword scan results: one row per identifier after FROM or JOIN, in order of appearance.

    ``is_source`` is false for stop words, and ``is_lake`` is true for identifiers that contain a layer name.
    """
    ref = F.col("ref")
    return extract.numbered_refs(read_scripts(spark, snapshot)).select(
        "path",
        "layer",
        "position",
        "ref",
        (~ref.isin(*sql_text.STOP_WORDS)).alias("is_source"),
        sql_text.is_lake_reference(ref).alias("is_lake"),
    )


def clean_scripts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Normalize every script so that its SQL can be searched and compared regardless of formatting.

    Strips comments, normalizes case and collapses whitespace. Each row also includes the script's tokens and
    token count.
    """
    cleaned = (
        read_scripts(spark, snapshot)
        .transform(extract.clean_scripts)
        .transform(extract.tokenize_scripts)
    )
    return cleaned.selectExpr(
        "path",
        "clean_text",
        "IF(query IS NULL, NULL, array_join(tokens, ' ')) AS tokens",
        "size(tokens) AS token_count",
    )


def audit_scripts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each layer's paths, names and SQL texts to detect unreadable files before they cause missing edges.

    ``names`` minus ``distinct_names`` is the number of files a manifest would omit because of duplicate names.
    """
    return extract.audit_scripts(read_table(spark, snapshot, "scripts"))


def drop_empty_columns(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save one script table per layer, dropping columns that are entirely empty in that layer.

    Returns, per layer and column, the non-empty value count and whether the column was kept.
    """
    return exports.save_trimmed_scripts(
        read_scripts(spark, snapshot), database or scratch_database(spark)
    )


def catalog_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the leaf column count and nesting depth of each deployed table or view.

    Temporary views and the ``default`` and ``staging`` databases are excluded. Tables with an unparseable
    schema are listed without metrics.
    """
    return inventory.catalog_tables(read_listing(spark, snapshot))
