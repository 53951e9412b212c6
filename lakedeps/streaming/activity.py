"""Streaming jobs over the statement log and the scheduler's runs.

Rows and duplicates can arrive arbitrarily late, so these jobs set no watermark and never drop late data.
Their state grows with the input. It is stored in RocksDB and holds IDs, names and timestamps, but no SQL text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakedeps.functions.times import MICROS_PER_SECOND, epoch_micros, hour_start
from lakedeps.operators.activity import (
    IS_SUCCEEDED,
    normalize_run_names,
    referenced_tables,
)
from lakedeps.sources.keyed_tables import CounterTable, MergeFolder
from lakedeps.streaming import runner

HOURLY_READS = CounterTable(
    "hourly_reads", ("ref", "hour_start"), ("reads", "failed_reads")
)
OVERLAP_SCHEMA = "statement_id BIGINT, run_id BIGINT, full_name STRING, user_name STRING, read_at TIMESTAMP_NTZ"

_LONG_RUN_HOURS = 72
_WILDCARD_HOUR = 2**62


def start_hourly_reads(
    statements_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts reads per lake table and hour, including late data. See ``hourly_reads``."""
    table_refs_df = statements_df.select(
        "statement_id",
        F.expr(IS_SUCCEEDED).alias("succeeded"),
        hour_start("started_at").alias("hour_start"),
        F.explode(referenced_tables()).alias("ref"),
    ).dropDuplicates(["statement_id", "ref"])

    def count_reads(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*HOURLY_READS.keys).agg(
            F.expr("count_if(succeeded) AS reads"),
            F.expr("count_if(NOT succeeded) AS failed_reads"),
        )

    empty_counts_df = statements_df.sparkSession.sql(
        "SELECT '' AS ref, localtimestamp() AS hour_start, 0L AS reads, 0L AS failed_reads LIMIT 0"
    )
    return runner.start_merge_stream(
        table_refs_df,
        HOURLY_READS,
        empty_counts_df,
        count_reads,
        folder,
        trigger_interval,
    )


def hourly_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current counts of successful ``reads`` and ``failed_reads`` per ``ref`` and ``hour_start``."""
    return MergeFolder(spark, folder).read(HOURLY_READS)


def start_reads_during_load(
    statements_df: DataFrame,
    runs_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    salts: int | None = None,
) -> StreamingQuery:
    """Start a stream that flags reads that began while their table was loading. See ``reads_during_load``.

    The streams are joined on table, hour bucket and salt. Each read has one bucket and one salt, and each run is
    replicated to every salt of every bucket it spans. This reduces skew on frequently read tables and compares
    each read only with runs in the same hour. Very long runs would need too many replicas, so they match
    on a second join key with a wildcard hour and more salts.
    """

    def hour_bucket(timestamp_col: str) -> Column:
        return F.floor(epoch_micros(timestamp_col) / (3600 * MICROS_PER_SECOND))

    def salted_join_key(bucket: Column, salt_count: int) -> Column:
        return F.struct(
            bucket.alias("hour"),
            F.pmod(F.hash("statement_id"), salt_count).alias("salt"),
        )

    salts = runner.resolve_salt_count(statements_df.sparkSession, folder, salts)
    wildcard_hour = F.lit(_WILDCARD_HOUR)
    long_run_salts = salts * _LONG_RUN_HOURS
    reads_df = (
        statements_df.filter(IS_SUCCEEDED)
        .withColumn("full_name", F.explode(referenced_tables()))
        .selectExpr("statement_id", "user_name", "started_at AS read_at", "full_name")
        .dropDuplicates(["statement_id", "full_name"])
        .select(
            "*",
            F.inline(
                F.array(
                    salted_join_key(hour_bucket("read_at"), salts),
                    salted_join_key(wildcard_hour, long_run_salts),
                )
            ),
        )
    )
    start_hour = hour_bucket("started_at")
    end_hour = hour_bucket("ended_at")
    is_long_run = end_hour - start_hour > _LONG_RUN_HOURS
    loads_df = (
        normalize_run_names(runs_df.filter("ended_at > started_at"))
        .select("run_id", "full_name", "started_at", "ended_at")
        .dropDuplicates(["run_id"])
        .withColumn(
            "hour",
            F.explode(
                F.when(is_long_run, F.array(wildcard_hour)).otherwise(
                    F.sequence(start_hour, end_hour)
                )
            ),
        )
        .withColumn(
            "salt",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_long_run, long_run_salts).otherwise(salts) - 1
                )
            ),
        )
    )
    overlaps_df = reads_df.join(loads_df, ["full_name", "hour", "salt"]).filter(
        "read_at >= started_at AND read_at < ended_at"
    )
    output_df = overlaps_df.select(
        "statement_id", "run_id", "full_name", "user_name", "read_at"
    )
    return runner.start_append_stream(output_df, folder, trigger_interval)


def reads_during_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overlapping read and load pairs detected so far."""
    return runner.read_appended_rows(spark, folder, OVERLAP_SCHEMA)
