"""Shared streaming helpers: read a feed, start a query, and merge micro-batches exactly once.

Each job stores its tables and checkpoint in one folder, and resumes from that checkpoint when restarted.
With a ``trigger_interval`` such as ``"1 minute"`` it runs until stopped; without one it processes
all available data and then stops, which suits scheduled runs.
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakedeps.session import session_settings
from lakedeps.sources.folders import Folder
from lakedeps.sources.keyed_tables import KeyedTable, MergeFolder
from lakedeps.sources.snapshot import SCHEMAS

# Late data is never dropped, so state is unbounded. These settings keep it on disk rather than on the executor heap,
# and checkpoint only each batch's changelog. Values already set on the session take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_SALTS = 4


def read_feed(
    spark: SparkSession,
    table_name: str,
    input_path: str,
    max_batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Stream Parquet files from ``input_path``, using the declared schema of the snapshot table ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(input_path)
    )


def resolve_salt_count(
    spark: SparkSession, folder: str, requested_salts: int | None
) -> int:
    """Return the salt count for skewed join keys of the job in ``folder``. The count is fixed on the first run.

    Rows in the state store keep their salts, so changing the count would lose matches. Each salt also replicates
    the other side of the join, so the default grows only with the square root of the core count.
    """
    settings_folder = Folder(spark, f"{folder}/settings")
    if not settings_folder.last_record()[0]:
        settings_folder.append_record(
            {
                "salts": requested_salts
                or max(_MIN_SALTS, isqrt(spark.sparkContext.defaultParallelism))
            }
        )
    return settings_folder.last_record()[1]["salts"]


def start_append_stream(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream's rows exactly once to the Parquet table read by ``read_appended_rows``."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{folder}/rows")
    return _start_query(stream_df.sparkSession, writer, folder, trigger_interval)


def read_appended_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows of all batches committed by ``start_append_stream``."""
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def start_merge_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    initial_df: DataFrame,
    build_updates: Callable[[DataFrame], DataFrame],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Initialize ``table`` from ``initial_df`` if it is new, then merge the result of ``build_updates`` per batch.

    The batch ID is committed with the merge, so replaying a batch is idempotent.
    """
    merge_folder = MergeFolder(stream_df.sparkSession, folder)
    if not merge_folder.merges:
        merge_folder.merge({table: initial_df}, progress=-1)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > merge_folder.progress:
            merge_folder.merge({table: build_updates(batch_df)}, progress=batch_id)
            merge_folder.compact(table)
        else:
            # Spark commits the stream's state only after the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(merge_batch),
        folder,
        trigger_interval,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(
        spark,
        {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        },
    ):
        return configured_writer.option(
            "checkpointLocation", f"{folder}/checkpoint"
        ).start()
