"""Split documents into shards of near-equal byte size with a histogram sort, using only DataFrame functions.

Each pass counts the exact bytes below a set of probe keys, and the next pass refines the histogram wherever a splitter
is still too far from its target. The passes read only keys and sizes. The full rows are shuffled once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedeps.scratch import materialize

ROW_OVERHEAD_BYTES = 16

# A pass splits each pending key range into up to 2 ** _RANGE_BITS bins, or fewer if the total would exceed 2 ** _PASS_BITS.
_RANGE_BITS = 8
_PASS_BITS = 17
# The low bits of a key distinguish rows with duplicate text.
_COPY_BITS = 24
_SLICES_PER_PARTITION = 4


class _Range(NamedTuple):
    """Statistics for the rows between two adjacent probe keys."""

    lowest: int
    highest: int
    rows: int
    size: int
    largest_row: int


class _Slice(NamedTuple):
    """The part of a shard that one task sorts."""

    lowest: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` within the shard, numbered consecutively from 0.

    A row's size is the UTF-8 byte length of its ``text`` (0 for null) plus 16. Rows are ordered by a hash of the text
    and then of ``doc_id``, so each shard is a random sample and the result is independent of input partitioning.
    A shard's size differs from the mean by at most ``tolerance`` times the mean or the largest row size, whichever is
    greater. Duplicate texts are adjacent, and are split across shards only when that bound requires it.

    Rows with the same id and text each get their own slot. If there are too many for that bound or for one task, their
    keys are salted by row id, so the boundaries between them can depend on input partitioning. Some shards are empty if
    there are too few rows. Other columns are preserved, but existing ``size``, ``shard`` and ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"),
        _shard_key(F.xxhash64("text"), F.col("doc_id")).alias("key"),
        (F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    num_slices = _SLICES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges = _refine_ranges(
        materialize(keyed.select("key", "size")), num_shards, num_slices, tolerance
    )
    if hot_ranges := _ranges_to_refine(ranges, num_shards, num_slices, tolerance):
        keyed = _salt_hot_keys(keyed, hot_ranges)
        ranges = _refine_ranges(
            materialize(keyed.select("key", "size")), num_shards, num_slices, tolerance
        )
    lower_bounds, shard_ids, first_slots = zip(
        *_build_slices(ranges, num_shards, num_slices)
    )

    slice_window = Window.partitionBy("slice").orderBy("key", "row.doc_id", "row.text")
    return keyed.withColumn("slice", _bisect(lower_bounds, F.col("key"))).select(
        "row.*",
        "size",
        F.get(_array_literal(shard_ids), "slice").cast("int").alias("shard"),
        (
            F.get(_array_literal(first_slots), "slice")
            + F.row_number().over(slice_window)
            - 1
        ).alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _shard_key(text_hash: Column, salt: Column) -> Column:
    salt_mask = (1 << _COPY_BITS) - 1
    return text_hash.bitwiseAND(~salt_mask) + F.xxhash64(salt).bitwiseAND(salt_mask)


def _matches_key_prefix(ranges: set[_Range], shift: int) -> Column:
    """Check whether the row's key matches that of any range, ignoring the lowest ``shift`` bits."""
    prefixes = ", ".join(f"{key_range.lowest >> shift}L" for key_range in ranges)
    return F.expr(f"shiftright(key, {shift}) IN ({prefixes})")


def _salt_hot_keys(keyed: DataFrame, hot_ranges: set[_Range]) -> DataFrame:
    """Salt the keys in these single-key ranges. Salted rows are materialized so that every pass sees the same keys."""
    is_hot_key = _matches_key_prefix(hot_ranges, 0)
    salted = keyed.filter(is_hot_key).withColumn(
        "key", _shard_key(F.col("key"), F.monotonically_increasing_id())
    )
    return keyed.filter(~is_hot_key).union(materialize(salted))


def _refine_ranges(
    row_sizes: DataFrame, num_shards: int, num_slices: int, tolerance: float
) -> list[_Range]:
    """Refine the histogram until every range is fine enough or has only one key. Return all ranges in key order."""
    finalized: list[_Range] = []
    rows_to_probe, shift, pending = row_sizes, 64, set()
    while True:
        split_bits = min(max(_PASS_BITS - len(pending).bit_length(), 1), _RANGE_BITS)
        shift = max(shift - split_bits, _COPY_BITS if shift > _COPY_BITS else 0)
        histogram = rows_to_probe.groupBy(F.shiftright("key", shift)).agg(
            F.min("key"), F.max("key"), F.count("key"), F.sum("size"), F.max("size")
        )
        ranges = sorted(finalized + [_Range(*row[1:]) for row in histogram.collect()])
        pending = {
            r
            for r in _ranges_to_refine(ranges, num_shards, num_slices, tolerance)
            if r.lowest < r.highest
        }
        if not pending:
            return ranges
        finalized = [r for r in ranges if r not in pending]
        rows_to_probe = row_sizes.filter(_matches_key_prefix(pending, shift))


def _ranges_to_refine(
    ranges: list[_Range], num_shards: int, num_slices: int, tolerance: float
) -> set[_Range]:
    """Return the multi-row ranges that exceed the slice size or leave a splitter too far from its target."""
    if not ranges:
        return set()
    byte_offsets = list(accumulate((r.size for r in ranges), initial=0))
    mean_shard_size = byte_offsets[-1] / num_shards
    max_row_size = max(r.largest_row for r in ranges)
    pending = {
        r for r in ranges if r.size > max(byte_offsets[-1] / num_slices, max_row_size)
    }
    for shard in range(1, num_shards):
        index = bisect_right(byte_offsets, shard * mean_shard_size) - 1
        key_range = ranges[index]
        error = min(
            shard * mean_shard_size - byte_offsets[index],
            byte_offsets[index + 1] - shard * mean_shard_size,
        )
        is_single_text = (
            key_range.lowest >> _COPY_BITS == key_range.highest >> _COPY_BITS
        )
        if 2 * error > max(
            tolerance * mean_shard_size, max_row_size if is_single_text else 0
        ):
            pending.add(key_range)
    return {r for r in pending if r.rows > 1}


def _build_slices(
    ranges: list[_Range], num_shards: int, num_slices: int
) -> list[_Slice]:
    """Assign each range to the shard containing its byte midpoint, and merge a shard's adjacent ranges into slices."""
    total_bytes = sum(r.size for r in ranges)
    slices = [_Slice(-(1 << 63), 0, 0)]
    byte_offset = 0
    slot = 0
    slice_size = 0
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.size) * num_shards // (2 * total_bytes)
        if shard != slices[-1].shard:
            slot = 0
        if slot == 0 or slice_size >= total_bytes / num_slices:
            slices.append(_Slice(key_range.lowest, shard, slot))
            slice_size = 0
        byte_offset = byte_offset + key_range.size
        slot = slot + key_range.rows
        slice_size = slice_size + key_range.size
    return slices


def _bisect(sorted_values: Sequence[int], key: Column) -> Column:
    """Binary-search for the index of the last value that is at most ``key``."""
    values = _array_literal(sorted_values)
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(sorted_values).bit_length())))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(F.get(values, i + step) <= key, i + step).otherwise(i),
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array column from a single literal, regardless of the number of values."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
