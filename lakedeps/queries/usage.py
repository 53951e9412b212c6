"""Usage queries that compare scripts with executed statements and load runs."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.reports import usage
from lakedeps.sources.snapshot import read_scripts, read_table, read_text_table


def table_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize each script table's successful reads in the statement log: read count, users and latest read.

    Tables with no reads are included with zero counts.
    """
    return usage.table_usage(
        read_table(spark, snapshot, "scripts"),
        read_text_table(spark, snapshot, "statement_log"),
    )


def observed_lineage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build runtime lineage from the successful loads in the statement log, independently of the scripts.

    Includes ad hoc loads. Returns one row per edge, with how often and when it was observed.
    """
    return usage.observed_lineage(read_text_table(spark, snapshot, "statement_log"))


def declared_vs_observed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each edge into a silver or gold table as declared by its script, observed in the log, or both.

    A mismatch means that the executed code differs from the checked-in code. Tables with no observed loads are
    excluded.
    """
    return usage.declared_vs_observed(
        read_scripts(spark, snapshot), read_text_table(spark, snapshot, "statement_log")
    )


def retirable_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the tables that could be retired because neither they nor their downstream tables are ever queried.

    ``runs`` counts the load runs this would save. Tables with no ``readers`` can be retired first.
    """
    statements = read_text_table(spark, snapshot, "statement_log")
    runs = read_table(spark, snapshot, "load_runs")
    return usage.retirable_tables(read_scripts(spark, snapshot), statements, runs)
