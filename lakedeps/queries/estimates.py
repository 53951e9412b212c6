"""Sketch-based approximate queries and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.graph.reach import estimate_reach
from lakedeps.learning import load_seconds, script_layer, sensitive_columns
from lakedeps.operators.lineage import lineage_edges
from lakedeps.reports import estimates
from lakedeps.scratch import new_folder
from lakedeps.sources.catalog import save_table, scratch_database
from lakedeps.sources.snapshot import (
    LAYER_FOLDERS,
    read_listing,
    read_scripts,
    read_table,
    read_text_table,
)


def approx_table_readers(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users of each table, per week and overall.

    The weekly sketches are saved so they can be merged for any set of weeks without rescanning the statement
    log.
    """
    sketches = estimates.weekly_reader_sketches(
        read_text_table(spark, snapshot, "statement_log")
    )
    saved_sketches = save_table(
        sketches, database or scratch_database(spark), "weekly_reader_sketches"
    )
    return estimates.approx_table_readers(saved_sketches)


def approx_downstream_reach(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate each node's downstream node count, at a cost that scales only with the number of edges.

    Counts up to a few thousand are exact; larger counts have an error of a few percent.
    """
    return estimate_reach(lineage_edges(read_scripts(spark, snapshot)))


def approx_hot_references(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find caching candidates: names that account for at least 0.2% of all references in the statement log.

    Counting uses a fixed-size sketch, regardless of the number of distinct names.
    """
    return estimates.approx_hot_references(
        read_text_table(spark, snapshot, "statement_log")
    )


def approx_script_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the p50, p90 and p99 token and reference counts per script, by layer and overall.

    These provide a baseline for identifying unusually long or complex scripts in the lake.
    """
    return estimates.approx_script_profile(read_scripts(spark, snapshot))


def predict_sensitive_columns(
    spark: SparkSession, snapshot: str, folder: str | None = None
) -> DataFrame:
    """Score each column's likelihood of containing PII, using a model trained on manually reviewed columns.

    Holds out 20% of the tables. The model and its holdout precision, recall and F1 are saved under
    ``folder``.
    """
    listing = read_listing(spark, snapshot)
    reviews = read_table(spark, snapshot, "column_reviews")
    folder = folder or new_folder(spark, "model")
    return sensitive_columns.predict_sensitive_columns(listing, reviews, folder).report(
        "Sensitive columns", folder
    )


def predict_script_layer(
    spark: SparkSession, snapshot: str, folder: str | None = None
) -> DataFrame:
    """Predict each stored SQL file's layer from its references, to classify unassigned files and spot misplaced ones.

    The model and its accuracy on files already assigned to a layer are saved under ``folder``.
    """
    scripts = read_scripts(spark, snapshot)
    objects = read_text_table(spark, snapshot, "store_objects")
    folder = folder or new_folder(spark, "model")
    return script_layer.predict_script_layer(
        scripts, objects, LAYER_FOLDERS, folder
    ).report("Script layers", folder)


def predict_load_seconds(
    spark: SparkSession, snapshot: str, folder: str | None = None
) -> DataFrame:
    """Predict each table's load duration from its script and schema, so that new tables can also be scheduled.

    Holds out 20% of the tables. The model, its holdout error and the error of a constant baseline are saved
    under ``folder``.
    """
    scripts = read_scripts(spark, snapshot)
    listing = read_listing(spark, snapshot)
    runs = read_table(spark, snapshot, "load_runs")
    folder = folder or new_folder(spark, "model")
    return load_seconds.predict_load_seconds(scripts, listing, runs, folder).report(
        "Load times", folder
    )
