"""Jobs that export scripts and lineage as manifests, wide tables, graphs and snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import LAYERS
from lakedeps.operators import extract, frames, lineage
from lakedeps.operators.manifest import build_manifest, widen_manifest
from lakedeps.reports.overview import lineage_nodes
from lakedeps.scratch import materialize, materialize_with_metric
from lakedeps.session import run_concurrently
from lakedeps.sources.catalog import list_catalog, save_table
from lakedeps.sources.objects import scan_scripts
from lakedeps.sources.snapshot import write_table

MANIFEST_SCHEMA = (
    "name STRING, path STRING, query STRING, refs ARRAY<STRING>, layer STRING"
)


def run_manifest_job(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    *,
    root: str = "",
    file_list: DataFrame | None = None,
) -> DataFrame:
    """Write a manifest of the scripts in the per-layer ``folders`` under ``output`` and read it back."""
    write_manifest(
        build_manifest(scan_scripts(spark, folders, root, file_list)), output
    )
    return read_manifest(spark, output)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/manifests`` with UTF-8 JSON Lines, partitioned by layer.

    Other contents of ``folder`` are not modified.
    """
    writer = manifest.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("layer").json(f"{folder}/manifests")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_manifest``."""
    records = spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/manifests", mode="FAILFAST"
    )
    return records.select("layer", "name", "path", "query", "refs")


def save_wide_tables(scripts: DataFrame, database: str) -> dict[str, DataFrame]:
    """Overwrite ``<layer>_dependencies`` for each layer, with enough columns for its longest dependency list."""
    max_ref_counts = [
        F.max(F.when(F.col("layer") == layer, F.size("refs"))) for layer in LAYERS
    ]
    manifest, widths = materialize_with_metric(
        build_manifest(scripts, keep=()).drop("path"), F.array(*max_ref_counts)
    )

    def save_layer(layer: str) -> DataFrame:
        wide_df = widen_manifest(
            manifest.filter(F.col("layer") == layer), widths[LAYERS.index(layer)] or 0
        )
        return save_table(wide_df, database, f"{layer}_dependencies")

    return dict(
        zip(
            LAYERS,
            run_concurrently(scripts.sparkSession, save_layer, LAYERS),
            strict=True,
        )
    )


def save_trimmed_scripts(scripts: DataFrame, database: str) -> DataFrame:
    """Overwrite ``<layer>_scripts`` for each layer that has scripts, dropping its empty columns.

    Each table also lists its scripts' inputs in ``tables_from``. Returns, per layer and column, the
    non-empty row count (``filled_rows``) and whether the column was ``kept``.
    """
    tables_from = F.when(F.col("layer") == "bronze", F.col("refs")).otherwise(
        sql_text.lake_references("refs")
    )
    extracted = (
        extract.extract_refs(scripts)
        .withColumn("tables_from", tables_from)
        .drop("refs")
    )
    extracted = materialize(extracted, partition_by=["layer"])
    counts = materialize(
        extracted.groupBy("layer").agg(
            *frames.non_empty_counts(extracted.drop("layer"))
        )
    )

    def save_layer(counts_row: Row) -> None:
        layer_df = extracted.filter(F.col("layer") == counts_row.layer).drop("layer")
        save_table(
            frames.drop_empty_columns(layer_df, counts_row.asDict()),
            database,
            f"{counts_row.layer}_scripts",
        )

    run_concurrently(
        scripts.sparkSession,
        save_layer,
        counts.filter(F.col("layer").isin(*LAYERS)).take(len(LAYERS)),
    )
    return counts.unpivot("layer", None, "column_name", "filled_rows").withColumn(
        "kept", F.col("filled_rows") > 0
    )


def export_graph(scripts: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``nodes`` and ``edges`` JSON datasets under ``folder`` and return the saved nodes."""
    edges = materialize(lineage.lineage_edges(scripts))
    nodes = lineage_nodes(scripts, edges)
    edges.write.mode("overwrite").json(f"{folder}/edges")
    nodes.write.mode("overwrite").json(f"{folder}/nodes")
    return scripts.sparkSession.read.schema(nodes.schema).json(
        f"{folder}/nodes", mode="FAILFAST"
    )


def create_snapshot(
    scripts: DataFrame, snapshot: str, owners: DataFrame | None = None
) -> None:
    """Create a snapshot from the scanned ``scripts`` and a listing of the live catalog.

    ``owners`` maps each ``path`` to an ``owner_team``. If a path has several, the minimum value is used.
    """
    if owners is not None:
        scripts = scripts.join(
            owners.groupBy("path").agg(F.min("owner_team").alias("owner_team")),
            "path",
            "left",
        )
    write_table(scripts, snapshot, "scripts")
    write_table(list_catalog(scripts.sparkSession), snapshot, "table_schemas")
