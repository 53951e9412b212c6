"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakedeps.session import get_setting_bytes
from lakedeps.sources.folders import Folder

# A checkpoint inherits the optimizer's size estimate. An iterative self-join squares that estimate at every
# step, until planning takes longer than execution. Writing to files resets it to the actual size.
_STEPS_PER_TABLE_WRITE = 5

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="lakedeps-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/lakedeps-{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    step: int = 0,
    *,
    written: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a checkpoint, or a Parquet write if ``written`` is set.

    Iterative callers pass the current ``step`` to get a periodic Parquet write. Checkpoints are always read in
    full, so set ``partition_by`` to enable partition pruning when readers need only a subset of the rows.
    """
    spark = df.sparkSession
    if written or partition_by or (step and step % _STEPS_PER_TABLE_WRITE == 0):
        folder = new_folder(spark, "step")
        df.write.parquet(folder, partitionBy=list(partition_by))
        materialized_df = (
            spark.read.schema(df.schema).parquet(folder).select(*df.columns)
        )
        _materialized_folders[materialized_df] = folder
        return materialized_df
    shared_folder(spark)
    return df.checkpoint()


def delete_materialized(df: DataFrame) -> None:
    """Delete any Parquet files that ``materialize`` wrote for ``df``, which must not be read afterwards.

    Iterative callers use this to clean up superseded state. Spark cleans up checkpoints itself.
    """
    if folder := _materialized_folders.pop(df, None):
        Folder(df.sparkSession, folder).remove()


def materialize_with_metric(
    df: DataFrame, metric: Column, step: int = 0, **options: Any
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate an aggregate ``metric`` in the same pass. Accepts ``materialize`` options."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("metric")), step, **options
    )
    return materialized_df, observation.get["metric"]


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame with its row count, an aggregate metric and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    metric: Any
    is_small: bool

    def join_side(self, derived: DataFrame | None = None) -> DataFrame:
        """Return ``rows``, or a ``derived`` DataFrame that is no larger, with a broadcast hint if ``is_small``."""
        df = self.rows if derived is None else derived
        return F.broadcast(df) if self.is_small else df


def materialize_with_stats(
    df: DataFrame, metric: str = "0", step: int = 0, *, written: bool = False
) -> MaterializedFrame:
    """Like ``measure``, and also check the rows' bytes against ``spark.sql.autoBroadcastJoinThreshold``.

    Adaptive execution would find a small side too, but only after shuffling both, in every step of a loop.
    """
    var_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype not in ("boolean", "int", "bigint", "double", "date")
    ]
    row_bytes = " + ".join(
        [
            str(8 * len(df.columns)),
            *(f"nvl(octet_length(string(`{name}`)), 0)" for name in var_width_cols),
        ]
    )
    observation = Observation()
    metrics = (
        F.expr("count(*) AS count"),
        F.expr(f"nvl(sum({row_bytes}), 0) AS size"),
        F.expr(f"{metric} AS metric"),
    )
    materialized_df = materialize(
        df.observe(observation, *metrics), step, written=written
    )
    stats = observation.get
    broadcast_threshold = get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return MaterializedFrame(
        materialized_df,
        stats["count"],
        stats["metric"],
        stats["size"] <= broadcast_threshold,
    )
