"""Lake activity derived from the statement log and scheduler runs. Both sources contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.times import epoch_micros
from lakedeps.operators.frames import with_column_computed_once

IS_SUCCEEDED = "status = 'succeeded'"


def referenced_tables() -> Column:
    """Return the distinct lake references in the row's ``query``."""
    return sql_text.lake_references(sql_text.references("query"))


def table_reads(statements: DataFrame) -> DataFrame:
    """Return one row per successful statement and lake reference.

    The output columns are ``statement_id``, ``user_name``, ``started_at`` and ``ref``.
    """
    reads = statements.filter(IS_SUCCEEDED).withColumn(
        "ref", F.explode(referenced_tables())
    )
    return reads.select("statement_id", "user_name", "started_at", "ref").distinct()


def statement_edges(statements: DataFrame) -> DataFrame:
    """Return each ``source`` of a successful statement with its write ``target``, or null. Duplicates are kept."""
    with_target = with_column_computed_once(
        statements.filter(IS_SUCCEEDED), "target", sql_text.written_name("query")
    )
    return with_target.select(
        "statement_id",
        "started_at",
        "target",
        F.explode(referenced_tables()).alias("source"),
    )


def normalize_run_names(runs: DataFrame) -> DataFrame:
    """Lowercase ``full_name`` to match the table names in the lineage."""
    return runs.withColumn("full_name", F.lower("full_name"))


def completed_loads(runs: DataFrame) -> DataFrame:
    """Return ``run_id``, ``full_name`` and the duration in ``micros`` of successful runs with a valid end time.

    Duplicates are kept.
    """
    loads = (
        normalize_run_names(runs).filter(IS_SUCCEEDED).filter("ended_at >= started_at")
    )
    return loads.select(
        "run_id",
        "full_name",
        (epoch_micros("ended_at") - epoch_micros("started_at")).alias("micros"),
    )
