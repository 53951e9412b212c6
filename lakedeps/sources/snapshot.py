"""Read and write snapshots of a lake's code, catalog and activity, stored as a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakedeps.sources.folders import Folder

_RUNS_SCHEMA = "run_id BIGINT, full_name STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, status STRING"

SCHEMAS = {
    "scripts": "path STRING, layer STRING, query STRING, owner_team STRING, description STRING",
    "job_scripts": "path STRING, query STRING",
    "store_objects": "name STRING, content BINARY, modified_at TIMESTAMP_NTZ",
    "table_schemas": "db_name STRING, table_name STRING, is_temporary BOOLEAN, schema_json STRING",
    "script_changes": (
        "change_id BIGINT, path STRING, layer STRING, op STRING, query STRING, "
        "changed_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "schema_changes": (
        "change_id BIGINT, db_name STRING, table_name STRING, op STRING, schema_json STRING, "
        "changed_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "statement_log": (
        "statement_id BIGINT, user_name STRING, query STRING, status STRING, "
        "started_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "load_runs": _RUNS_SCHEMA,
    "manual_runs": _RUNS_SCHEMA,
    "column_reviews": (
        "review_id BIGINT, full_name STRING, column_name STRING, is_sensitive BOOLEAN, reviewed_at TIMESTAMP_NTZ"
    ),
    "source_systems": "source_name STRING, kind STRING, retired BOOLEAN",
}

# The object store folder that contains each layer's scripts.
LAYER_FOLDERS = {"bronze": "ddl/Bronze", "silver": "ddl/Silver", "gold": "ddl/Gold"}

# Key columns of the tables whose text columns are expensive to scan.
_TEXT_TABLE_KEYS = {
    "scripts": ("path",),
    "job_scripts": ("path",),
    "store_objects": ("name",),
    "table_schemas": ("db_name", "table_name"),
    "script_changes": ("change_id",),
    "schema_changes": ("change_id",),
    "statement_log": ("statement_id",),
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, snapshot_path: str, name: str) -> DataFrame:
    """Read ``<snapshot_path>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{snapshot_path}/{name}.parquet")


def write_table(df: DataFrame, snapshot_path: str, name: str) -> None:
    """Write a snapshot table, which must not already exist. Declared columns missing from ``df`` are null."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
        f"{snapshot_path}/{name}.parquet"
    )


def read_text_table(spark: SparkSession, snapshot_path: str, name: str) -> DataFrame:
    """Read a snapshot table, repartitioning if needed so that text scanning uses every core."""
    return repartition_if_few_row_groups(
        read_table(spark, snapshot_path, name),
        f"{snapshot_path}/{name}.parquet",
        *_TEXT_TABLE_KEYS[name],
    )


def repartition_if_few_row_groups(
    df: DataFrame, location: str, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` if the table is estimated to have fewer row groups than there are cores.

    Parquet reads cannot be split within a row group. Larger tables are returned unchanged to avoid shuffling their text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = Folder(df.sparkSession, location).extent()
    if file_count < parallelism and total_bytes < parallelism * _ROW_GROUP_BYTES:
        return df.repartition(parallelism, *keys)
    return df


def read_scripts(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the lake's SQL scripts, one row per file."""
    return read_text_table(spark, snapshot_path, "scripts")


def read_listing(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the catalog listing of tables and views, each with its schema as JSON."""
    return read_text_table(spark, snapshot_path, "table_schemas")
