"""Merge-on-read upserts into plain Parquet, for jobs that update a table incrementally.

A merge writes only its own rows, as a new part of the table, and then writes a small commit record with all parts
and the job's progress. Readers use the latest commit and resolve each key at read time. The cost of a merge is therefore
proportional to its batch size, and a merge that fails midway has no visible effect and is safe to retry.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakedeps.session import run_concurrently
from lakedeps.sources.folders import Folder

_PARTS_WORTH_COMPACTING = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table's name and key columns. The base class is append-only."""

    name: str
    keys: tuple[str, ...]

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Resolve rows from multiple parts to their current state. ``merge`` holds each row's commit number."""
        return rows


@dataclass(frozen=True)
class UpsertTable(KeyedTable):
    """A table in which all rows for a key are replaced by the rows with a later ``version``.

    Late-arriving older versions are ignored, and merging the same version is idempotent. To delete a key,
    write a tombstone row, which retains its version. ``inherited`` columns take their maximum across versions.
    """

    version: tuple[str, ...]
    inherited: tuple[str, ...] = ()

    def resolve(self, rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys)
        version_rank = F.rank().over(
            key_window.orderBy(*(F.desc(name) for name in (*self.version, "merge")))
        )
        ranked_df = rows.withColumns(
            {
                "age": version_rank,
                **{name: F.max(name).over(key_window) for name in self.inherited},
            }
        )
        return ranked_df.filter("age = 1").drop("age")


@dataclass(frozen=True)
class CounterTable(KeyedTable):
    """A table with one row per key, where updates increment the ``counts`` columns. All-zero rows are deleted."""

    counts: tuple[str, ...]

    def resolve(self, rows: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self.counts)
        totals_df = rows.groupBy(*self.keys).agg(
            *sum_exprs, F.max("merge").alias("merge")
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in self.counts))


class MergeFolder:
    """One job's tables and commit log, stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._commits = Folder(spark, f"{folder}/commits")
        self._written: set[str] = set()
        self.merges, commit = self._commits.last_record()
        self._tables, self.progress = (
            (commit["tables"], commit["progress"]) if commit else ({}, None)
        )

    def has(self, table: KeyedTable) -> bool:
        """Return whether the table has at least one committed merge."""
        return table.name in self._tables

    def read(self, table: KeyedTable, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to the keys in ``keys_df``."""
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table.name} has been saved in {self._folder}."
            )
        rows = self._read_parts(table, self._tables[table.name]["parts"])
        return table.resolve(
            rows
            if keys_df is None
            else rows.join(keys_df, list(table.keys), "left_semi")
        ).drop("merge")

    def merge(
        self, updates: Mapping[KeyedTable, DataFrame], progress: Any = None
    ) -> None:
        """Merge updates into multiple tables and record ``progress`` in one atomic commit.

        Deduplicate or pre-aggregate the updates to one version or total per key first, to avoid key skew on read.
        """

        def stage_updates(table: KeyedTable) -> tuple[str, dict]:
            rows = updates[table].withColumn("merge", F.lit(self.merges + 1))
            metadata = self._tables.get(table.name) or {
                "schema": rows.schema.jsonValue(),
                "parts": [],
            }
            return table.name, {
                **metadata,
                "parts": [*metadata["parts"], self._write_part(table, rows)],
            }

        self._publish(
            dict(run_concurrently(self._spark, stage_updates, updates)), progress
        )

    def compact(self, table: KeyedTable, *, fully: bool = False) -> None:
        """Compact the most recent parts into one once enough accumulate, or all parts if ``fully`` is set.

        Partial compaction starts at the first part with no more rows than all later parts combined, so a row is
        rewritten only a logarithmic number of times. To protect active readers, parts written by this run are deleted
        one compaction after they were superseded. Parts written by other runs are never deleted.
        """
        parts = self._tables.get(table.name, {}).get("parts", [])
        row_counts = [part["rows"] for part in parts]
        start = (
            0
            if fully
            else next(
                (
                    i
                    for i, count in enumerate(row_counts)
                    if count <= sum(row_counts[i + 1 :])
                ),
                len(parts),
            )
        )
        if len(parts) - start >= (2 if fully else _PARTS_WORTH_COMPACTING):
            for stale_folder in self._written - set(self.folders_in_use()):
                if stale_folder.startswith(f"{self._folder}/{table.name}/"):
                    Folder(self._spark, stale_folder).remove()
                    self._written.remove(stale_folder)
            compacted_part = self._write_part(
                table, table.resolve(self._read_parts(table, parts[start:]))
            )
            self._publish(
                {
                    table.name: {
                        **self._tables[table.name],
                        "parts": [*parts[:start], compacted_part],
                    }
                },
                self.progress,
            )

    def folders_in_use(self) -> list[str]:
        """Return the live part folders of all tables. Other table subfolders can be deleted while no run is active."""
        return [
            f"{self._folder}/{part['folder']}"
            for metadata in self._tables.values()
            for part in metadata["parts"]
        ]

    def _publish(self, updated_tables: dict, progress: Any) -> None:
        tables = {**self._tables, **updated_tables}
        self._commits.add_record(
            self.merges + 1, {"tables": tables, "progress": progress}
        )
        self.merges, self._tables, self.progress = self.merges + 1, tables, progress

    def _write_part(self, table: KeyedTable, rows: DataFrame) -> dict:
        part_folder = f"{table.name}/{self.merges + 1}-{uuid.uuid4().hex}"
        observation = Observation()
        rows.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(
            f"{self._folder}/{part_folder}"
        )
        self._written.add(f"{self._folder}/{part_folder}")
        return {"folder": part_folder, "rows": observation.get["rows"]}

    def _read_parts(self, table: KeyedTable, parts: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{part['folder']}" for part in parts)
        )
