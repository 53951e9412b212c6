"""Intermediate build results, for debugging which step produced an incorrect name or edge.

Arrays are returned as space-delimited strings, since tokens never contain spaces.
"""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.operators import extract, frames, inventory, lineage, manifest
from lakedeps.sources.snapshot import read_listing, read_scripts, read_table

_JOINED_REFS = "array_join(refs, ' ') AS refs"


def name_scripts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each script's name, derived from its file name."""
    return extract.name_scripts(read_table(spark, snapshot, "scripts")).select(
        "path", "layer", "name"
    )


def qualify_names(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each script's layer-qualified name, preserving case."""
    return extract.qualify_names(name_scripts(spark, snapshot))


def lower_strings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the scripts with all strings lowercased, as stored in the layer tables."""
    return frames.lower_strings(read_table(spark, snapshot, "scripts"))


def tokenize_scripts(spark: SparkSession, snapshot: str) -> DataFrame:
    """List each script's tokens with their positions."""
    tokens = extract.tokenize_scripts(read_scripts(spark, snapshot)).selectExpr(
        "path", "posexplode_outer(tokens)"
    )
    return tokens.filter("pos IS NOT NULL").selectExpr(
        "path", "pos + 1 AS position", "col AS token"
    )


def extract_refs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each script's references in order, including duplicates."""
    return extract.extract_refs(read_scripts(spark, snapshot)).selectExpr(
        "path", _JOINED_REFS
    )


def extract_source_refs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each script's references, excluding stop words."""
    return extract.extract_source_refs(read_scripts(spark, snapshot)).selectExpr(
        "path", _JOINED_REFS
    )


def extract_lake_refs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each script's lake references, deduplicated and sorted."""
    return extract.extract_lake_refs(read_scripts(spark, snapshot)).selectExpr(
        "path", _JOINED_REFS
    )


def explode_refs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per script and lake reference, with a null ``ref`` for scripts that have none."""
    return extract.explode_refs(
        extract.extract_lake_refs(read_scripts(spark, snapshot))
    ).select("path", "layer", "ref")


def manifest_refs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each script's dependencies as they would appear in a manifest."""
    return manifest.manifest_refs(read_scripts(spark, snapshot)).selectExpr(
        "path", _JOINED_REFS
    )


def build_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the manifest record for each layer and script name."""
    records = manifest.build_manifest(read_scripts(spark, snapshot))
    return records.selectExpr("layer", "name", "path", "query", _JOINED_REFS)


def union_edges(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the edges of all three layers before deduplication."""
    scripts = read_scripts(spark, snapshot)
    sources = lineage.bronze_sources(lineage.bronze_tables(scripts))
    return lineage.union_edges(
        sources, lineage.silver_tables(scripts), lineage.gold_tables(scripts)
    )


def flatten_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the leaf columns of each permanent table with their types and nesting depths."""
    leaf_columns = inventory.flatten_columns(
        inventory.parse_listing(read_listing(spark, snapshot))
    )
    return leaf_columns.select("db_name", "table_name", "column_name", "type", "depth")
