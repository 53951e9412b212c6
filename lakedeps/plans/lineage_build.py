"""Build and save the six lineage tables from the scripts and the catalog."""

import logging
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.functions.names import LAYERS
from lakedeps.operators import extract, inventory, lineage
from lakedeps.scratch import materialize_with_metric
from lakedeps.sources import catalog
from lakedeps.sources.folders import Folder
from lakedeps.sources.objects import scan_scripts

log = logging.getLogger(__name__)

LINEAGE_TABLE = "dl_table_lineage"
BUILD_TABLES = ("all_columns", *catalog.LAYER_TABLES, LINEAGE_TABLE)


def run_lineage_job(
    spark: SparkSession,
    folders: Mapping[str, str],
    database: str,
    *,
    root: str = "",
    listing: DataFrame | None = None,
    file_list: DataFrame | None = None,
    resume: bool = False,
) -> DataFrame:
    """Read the scripts in the per-layer ``folders``, save the six tables in ``database`` and return the edges.

    The column inventory comes from ``listing`` if provided, otherwise from the live catalog. ``root`` and
    ``file_list`` are passed to ``scan_scripts``. Any read or write error fails the job; rerun with ``resume`` to
    continue after the last completed table.
    """
    catalog.create_database(spark, database)
    completed_tables = _start_or_resume_build(spark, database, resume)
    pending_folders = {
        layer: folder
        for layer, folder in folders.items()
        if f"{layer}_tables" not in completed_tables
    }
    if pending_folders:
        scripts = stage_scripts(scan_scripts(spark, pending_folders, root, file_list))
    else:
        scripts = spark.createDataFrame([], "layer STRING, path STRING, query STRING")
    for name in run_build_steps(scripts, listing, database, resume=True):
        log.info("Saved %s.%s", database, name)
    return catalog.load_table(spark, database, LINEAGE_TABLE)


def stage_scripts(scripts: DataFrame) -> DataFrame:
    """Stage the scripts partitioned by layer, so each file is opened once and each step reads only its partition.

    The same pass counts each layer's non-null paths, names and SQL texts, and raises ``ValueError`` if they differ.
    """

    def non_null_counts(layer: str) -> Column:
        return F.array(
            *(
                F.count(F.when(F.col("layer") == layer, F.col(name)))
                for name in ("path", "name", "query")
            )
        )

    staged, layer_counts = materialize_with_metric(
        extract.name_scripts(scripts),
        F.array(*map(non_null_counts, LAYERS)),
        partition_by=["layer"],
    )
    for layer, (path_count, name_count, text_count) in zip(
        LAYERS, layer_counts, strict=True
    ):
        if not path_count == name_count == text_count:
            raise ValueError(
                f"{layer} has {path_count} paths, {name_count} names and {text_count} texts."
            )
        log.info("Read %d %s scripts", path_count, layer)
    return staged


def run_build_steps(
    scripts: DataFrame,
    listing: DataFrame | None,
    database: str,
    *,
    resume: bool = False,
) -> Iterator[str]:
    """Save the six tables sequentially, yielding each table's name once it is written.

    A table is checkpointed only after its write succeeds, and a new build resets the checkpoint first.
    As a result, ``resume`` never reuses a partially written table or a stale one from an earlier build.
    """
    spark = scripts.sparkSession

    def build_lineage_edges() -> DataFrame:
        tables = catalog.load_tables(spark, database)
        return lineage.lineage_from_layer_tables(
            tables["bronze_sources"], tables["silver_tables"], tables["gold_tables"]
        )

    steps = {
        "all_columns": lambda: _build_validated_inventory(
            spark, database, listing, catalog.EXCLUDED_DATABASES
        ),
        "bronze_tables": lambda: lineage.bronze_tables(scripts),
        "bronze_sources": lambda: lineage.bronze_sources(
            catalog.load_table(spark, database, "bronze_tables")
        ),
        "silver_tables": lambda: lineage.silver_tables(scripts),
        "gold_tables": lambda: lineage.gold_tables(scripts),
        LINEAGE_TABLE: build_lineage_edges,
    }
    completed_tables = _start_or_resume_build(spark, database, resume)
    for name in BUILD_TABLES[len(completed_tables) :]:
        catalog.save_table(steps[name](), database, name)
        completed_tables.append(name)
        _progress_folder(spark, database).append_record(completed_tables)
        yield name


def get_completed_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the tables completed by the latest build, stopping at the first one that no longer exists."""
    completed_tables = []
    for name in _progress_folder(spark, database).last_record()[1] or []:
        if not Folder(spark, catalog.table_folder(spark, database, name)).exists():
            break
        completed_tables.append(name)
    return completed_tables


def save_column_inventory(
    spark: SparkSession,
    database: str,
    listing: DataFrame | None = None,
    exclude: Collection[str] = catalog.EXCLUDED_DATABASES,
) -> DataFrame:
    """Overwrite ``all_columns`` with the columns from ``listing``, or from the live catalog if it is omitted.

    Tables with an unparseable schema are recorded in ``unreadable_schemas`` and do not fail the job.
    """
    return catalog.save_table(
        _build_validated_inventory(spark, database, listing, exclude),
        database,
        "all_columns",
    )


def _build_validated_inventory(
    spark: SparkSession,
    database: str,
    listing: DataFrame | None,
    exclude: Collection[str],
) -> DataFrame:
    if listing is None:
        listing = catalog.list_catalog(spark, {*exclude, database.lower()})
    is_unparseable = F.col("leaves").isNull()
    parsed, unparseable_count = materialize_with_metric(
        inventory.parse_listing(listing, exclude), F.count_if(is_unparseable)
    )
    catalog.save_table(
        parsed.filter(is_unparseable).select("db_name", "table_name"),
        database,
        "unreadable_schemas",
    )
    if unparseable_count:
        log.warning(
            "%d tables have unreadable schemas; see %s.unreadable_schemas",
            unparseable_count,
            database,
        )
    return inventory.as_inventory(inventory.flatten_columns(parsed))


def _start_or_resume_build(
    spark: SparkSession, database: str, resume: bool
) -> list[str]:
    completed_tables = get_completed_tables(spark, database) if resume else []
    _progress_folder(spark, database).append_record(completed_tables)
    return completed_tables


def _progress_folder(spark: SparkSession, database: str) -> Folder:
    return Folder(spark, catalog.table_folder(spark, database, "_build_progress"))
