"""Spark catalog helpers: save and load result tables, and list the lake's deployed tables and views."""

import logging
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lakedeps.scratch import new_folder
from lakedeps.sources.snapshot import SCHEMAS

log = logging.getLogger(__name__)

# Databases that are not part of the lake and are excluded from the column inventory.
EXCLUDED_DATABASES = ("default", "staging")

LAYER_TABLES = ("bronze_tables", "bronze_sources", "silver_tables", "gold_tables")

_TABLES_PER_PAGE = 5_000
_CONCURRENT_LOOKUPS = 16


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, in ``location`` or by default in the session's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if location:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped_location}'"
    spark.sql(statement)


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the cluster's shared folder and return its name."""
    database = f"lakedeps_{uuid.uuid4().hex}"
    create_database(spark, database, new_folder(spark, "database"))
    return database


def table_folder(spark: SparkSession, database: str, name: str) -> str:
    """Return the location where ``save_table`` writes a table's data files."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def save_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Overwrite a table's data and schema with ``df`` and return the saved table.

    The explicit path lets the write overwrite files left by an earlier run that are not registered in the catalog.
    """
    spark = df.sparkSession
    writer = (
        df.write.format("parquet")
        .mode("overwrite")
        .option("path", table_folder(spark, database, name))
    )
    writer.saveAsTable(_quote_identifier(database, name))
    return spark.table(_quote_identifier(database, name))


def load_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Load a table written by ``save_table``, re-registering it if it is missing from this session's catalog."""
    qualified_name = _quote_identifier(database, name)
    if not spark.catalog.tableExists(qualified_name):
        return spark.catalog.createTable(
            qualified_name, table_folder(spark, database, name), "parquet"
        )
    return spark.table(qualified_name)


def load_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Load the four layer tables, keyed by name. The edges can be rebuilt from them without the scripts."""
    return {name: load_table(spark, database, name) for name in LAYER_TABLES}


def list_catalog(
    spark: SparkSession, exclude: Collection[str] = EXCLUDED_DATABASES
) -> DataFrame:
    """List the live catalog's permanent tables and views, using the schema of a snapshot's ``table_schemas``.

    Executors cannot access the catalog, so schemas are fetched on the driver and written one page at a time.
    A table whose schema cannot be resolved, such as a view over a dropped table, has a null schema.
    """

    def describe_table(table: tuple[str, str]) -> tuple[str, str, bool, str | None]:
        try:
            return (*table, False, spark.table(_quote_identifier(*table)).schema.json())
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "Cannot read the schema of %s: %s", _quote_identifier(*table), error
            )
            return (*table, False, None)

    schema = SCHEMAS["table_schemas"]
    staging_folder = new_folder(spark, "catalog")
    tables = _list_permanent_tables(spark, exclude)
    with ThreadPoolExecutor(_CONCURRENT_LOOKUPS) as pool:
        while True:
            page = list(pool.map(describe_table, islice(tables, _TABLES_PER_PAGE)))
            spark.createDataFrame(page, schema).write.mode("append").parquet(
                staging_folder
            )
            if len(page) < _TABLES_PER_PAGE:
                return spark.read.schema(schema).parquet(staging_folder)


def _list_permanent_tables(
    spark: SparkSession, exclude: Collection[str]
) -> Iterator[tuple[str, str]]:
    for database in spark.catalog.listDatabases():
        if database.name not in exclude:
            tables_df = spark.sql(
                f"SHOW TABLES IN {_quote_identifier(database.name)}"
            ).filter("NOT isTemporary")
            yield from (
                (database.name, table.tableName)
                for table in tables_df.toLocalIterator()
            )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
