"""Count words or n-grams across a corpus, and look up each occurrence in a table of any size."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakedeps.llm.arrays import reduce_rows, run_offsets
from lakedeps.llm.batches import iter_chunks, map_batches, map_chunks
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize

# Maps a chunk of texts to their keys (unsigned integers below 2 ** 63) and the offsets of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Approximate number of keys a task buffers for map-side aggregation before the shuffle.
_KEYS_HELD = 1 << 20
# Keep chunks small, since every byte may produce a key.
_CHUNK_BYTES = 1 << 18


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_marked: Column
) -> DataFrame:
    """Count each ``key`` in all texts (``frequency``) and in the texts where ``is_marked`` is true (``marked``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _KeyCounter()
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            keys, offsets = extract_keys(chunk["text"])
            counter.add(
                keys,
                np.repeat(
                    chunk["marked"].to_numpy(zero_copy_only=False), np.diff(offsets)
                ),
            )
            if len(counter.entries) >= _KEYS_HELD:
                yield counter.rows()
                counter = _KeyCounter()
        yield counter.rows()

    texts = docs.select("text", F.coalesce(is_marked, F.lit(False)).alias("marked"))
    partial_counts = map_batches(
        texts, count_partition, "key BIGINT, frequency BIGINT, marked BIGINT"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("frequency").alias("frequency"), F.sum("marked").alias("marked")
    )


class FrequentKeys:
    """In-memory hash index on ``key`` over a materialized table's top rows by ``frequency``, at most ``limit``."""

    def __init__(self, table: DataFrame, columns: Sequence[str], limit: int):
        frequency_bin = F.floor(8 * F.log2("frequency"))
        min_bin, total_keys = None, 0
        for bin_id, keys in sorted(
            table.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            if (total_keys := total_keys + keys) <= limit:
                min_bin = bin_id
        rows = (
            table.filter(frequency_bin >= F.lit(min_bin))
            .select("key", *columns)
            .toArrow()
        )
        keys = rows["key"].to_numpy().astype(np.uint64)
        self._bits = len(keys).bit_length() + 1
        order = np.argsort(self._buckets(keys))
        # Missing keys map to index -1, a sentinel entry whose values are zero.
        self._keys = np.append(keys[order], ~np.uint64(0))
        self.columns = {
            name: np.append(rows[name].to_numpy()[order], 0) for name in columns
        }

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index into the ``columns`` arrays, or -1 if the key is missing."""
        buckets = self._buckets(keys)
        indices = self._bucket_offsets.take(buckets)
        pending = np.flatnonzero(self._keys.take(indices) != keys)
        probes = indices[pending]
        bucket_ends = self._bucket_offsets[buckets[pending] + 1]
        indices[pending] = -1
        while len(pending):
            needs_probe = (indices[pending] < 0) & (probes + 1 < bucket_ends)
            pending = pending[needs_probe]
            probes = probes[needs_probe] + 1
            bucket_ends = bucket_ends[needs_probe]
            indices[pending] = np.where(self._keys[probes] == keys[pending], probes, -1)
        return indices

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    @cached_property
    def _bucket_offsets(self) -> np.ndarray:
        gaps = np.diff(
            self._buckets(self._keys[:-1]), prepend=-1, append=1 << self._bits
        )
        return np.repeat(np.arange(len(gaps), dtype=np.int32), gaps)


class Lookup(NamedTuple):
    """A materialized ``table`` of ``key``, ``frequency`` and numeric ``values``. ``length`` names the key count."""

    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]
    length: str


def sum_lookups(
    docs: DataFrame, lookups: Sequence[Lookup], max_broadcast_keys: int
) -> DataFrame:
    """Replace each row's ``text`` with its key count and the sums of its keys' values, for every lookup.

    Tasks look up the ``max_broadcast_keys`` most frequent keys in memory, which covers most occurrences and every hot
    key. The remaining occurrences are joined with the table, so the limit affects performance but not the result.
    """
    hot_key_indexes = [
        (lookup.keys_of, FrequentKeys(lookup.table, lookup.values, max_broadcast_keys))
        for lookup in lookups
    ]

    def sum_frequent(chunk: pa.RecordBatch) -> Iterator:
        yield chunk["row"]
        for extract_keys, hot_keys in hot_key_indexes:
            keys, offsets = extract_keys(chunk["text"])
            positions = hot_keys.places(keys)
            misses = np.flatnonzero(positions < 0)
            yield np.diff(offsets)
            yield from (
                reduce_rows(column[positions], offsets)
                for column in hot_keys.columns.values()
            )
            yield pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets).astype(np.int32),
                keys[misses].view(np.int64),
            )

    output_columns = [
        name for lookup in lookups for name in (lookup.length, *lookup.values)
    ]
    added_fields = []
    for lookup in lookups:
        dtypes = dict(lookup.table.dtypes)
        added_fields += [
            f"{lookup.length} BIGINT",
            *(f"{name} {dtypes[name]}" for name in lookup.values),
        ]
        added_fields += [f"rare_{lookup.length} ARRAY<BIGINT>"]
    rows = docs.drop(*output_columns).select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL(", ".join(added_fields))]
    )
    summed = map_chunks(rows, sum_frequent, schema, _CHUNK_BYTES)
    summed = materialized = materialize(
        summed.withColumn("number", F.monotonically_increasing_id()), written=True
    )
    for lookup in lookups:
        rare_keys = materialized.select(
            "number", F.explode(f"rare_{lookup.length}").alias("key")
        )
        sums = F.struct(*(F.sum(name).alias(name) for name in lookup.values)).alias(
            "rest"
        )
        rare_sums = (
            join_skewed(rare_keys, lookup.table, "key").groupBy("number").agg(sums)
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"rest.{name}") for name in lookup.values
        }
        summed = (
            summed.join(rare_sums, "number", "left").withColumns(totals).drop("rest")
        )
    return summed.select("row.*", *output_columns).drop("text")


class _KeyCounter:
    """Buffered counter of ``entries``, each a key packed with its ``marked`` flag in the lowest bit."""

    def __init__(self):
        self.entries = np.zeros(0, np.uint64)
        self._counts = np.zeros(0, np.int64)
        self._pending = []

    def add(self, keys: np.ndarray, is_marked: np.ndarray) -> None:
        self._pending.append(keys << np.uint64(1) | is_marked)
        if sum(map(len, self._pending)) >= _KEYS_HELD:
            self._merge()

    def rows(self) -> pa.RecordBatch:
        self._merge()
        keys = (self.entries >> np.uint64(1)).view(np.int64)
        is_marked = self.entries.view(np.int64) & 1
        runs = run_offsets(keys)
        columns = (
            keys[runs[:-1]],
            reduce_rows(self._counts, runs),
            reduce_rows(self._counts * is_marked, runs),
        )
        return pa.record_batch(list(columns), names=["key", "frequency", "marked"])

    def _merge(self) -> None:
        if self._pending:
            new_entries, counts = np.unique(
                np.concatenate(self._pending), return_counts=True
            )
            entries = np.concatenate([self.entries, new_entries])
            counts = np.concatenate([self._counts, counts])
            order = np.argsort(entries, kind="stable")
            runs = run_offsets(entries[order])
            self.entries, self._counts, self._pending = (
                entries[order[runs[:-1]]],
                reduce_rows(counts[order], runs),
                [],
            )
