"""Create and configure Spark sessions with the library's default settings."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Graph jobs build many short plans, so query planning and codegen overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SMALL_PARTITION_BYTES = 8 * 1024 * 1024


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("lakedeps").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Apply a SQL or Hadoop setting for the rest of the session, unless it is already set.

    Spark reads settings at execution time, so one that a lazy transformation needs cannot be reverted.
    """
    if all(spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")):
        spark.conf.set(key, value)


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``64m`` as a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the target size of coalesced shuffle partitions inside a ``with`` block, for compute-heavy stages.

    At the normal partition size, such stages end with a few straggler tasks that leave most cores idle.
    """
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return session_settings(
        spark,
        {
            size_key: str(
                min(get_setting_bytes(spark, size_key), _SMALL_PARTITION_BYTES)
            )
        },
    )


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Prefer shuffled hash joins inside a ``with`` block when all partitions of one side fit the advisory size.

    Larger joins still use sort-merge, which can spill. A threshold already set on the session takes precedence.
    """
    threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return session_settings(
        spark,
        {} if spark.conf.get(threshold_key, None) else {threshold_key: advisory_size},
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session on the same cluster with SQL setting overrides, for work that outlives a ``with`` block."""
    cloned_session = spark.newSession()
    inherited_settings = cloned_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_settings.items():
        # A builder can leave application-level settings in a session's conf. These cannot be set on another session.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool, so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
