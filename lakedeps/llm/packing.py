"""Pack documents into training sequences of near-equal length using Karmarkar-Karp multiway differencing.

Documents are split only when they exceed the sequence capacity. The pieces are hashed into groups of bounded size, and
each group is packed independently, so the cost is linear in the corpus size.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakedeps.llm.arrays import lengths_to_offsets, concat_ranges
from lakedeps.llm.batches import map_chunks, pack_rows
from lakedeps.llm.encoding import TextEncoder
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize_with_metric, materialize_with_stats

_ID_BYTES = 4


def split_documents(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each piece has its ``doc_id``, its ``start`` offset in the document, its ``length``, the document's total
    ``doc_tokens`` and its token ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``. Rows with a null or duplicate ``doc_id`` are processed too. Other columns are ignored.
    """
    encode = TextEncoder(docs.sparkSession, vocabulary)

    def split_chunk(chunk: pa.RecordBatch) -> list:
        ids, offsets = encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        rows = np.repeat(np.arange(len(doc_tokens)), piece_counts)
        starts = capacity * concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_tokens[rows] - starts, capacity)
        return [
            chunk["doc_id"].take(rows),
            starts,
            lengths,
            doc_tokens[rows],
            pack_rows(ids, lengths_to_offsets(lengths)),
        ]

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_chunks(docs.select("doc_id", "text"), split_chunk, schema)


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = 4096) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, packed contiguously from 0.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces are hashed on ``doc_id`` and ``start`` into
    groups of about ``group_size``. The same columns break ties, so the result is independent of input partitioning.
    The exception is a group that duplicate or null ids skew to more than twice that size, which is redistributed by
    row id. Sequence ids are unique but not consecutive. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "doc_id", "start", "length"
    )
    with_row_ids = pieces.withColumn("number", F.monotonically_increasing_id())
    pieces, num_pieces = materialize_with_metric(
        with_row_ids, F.count(F.lit(1)), written=True
    )
    num_groups = max(1, -(-num_pieces // group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = group["length"].to_numpy()
        windows = pack_into_windows(lengths.tolist(), capacity)
        order = np.concatenate(windows)
        piece_counts = np.array([len(window) for window in windows])
        group_offsets = lengths_to_offsets(lengths[order])
        sequence_ids = (
            np.repeat(np.arange(len(windows)), piece_counts) * num_groups
            + group["group"][0].as_py()
        )
        offsets = group_offsets[:-1] - np.repeat(
            group_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
        )
        return pa.table(
            {
                "row": group["row"].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    schema = (
        StructType([pieces.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    with_groups = _assign_groups(pieces, num_groups, 2 * group_size)
    return (
        with_groups.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, unpadded ``length`` and ``pieces`` metadata.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    pad_length = (
        F.when(F.bit_count("length") == 1, 0)
        .otherwise(capacity - F.col("length"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
        "length",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_into_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the indices of ``lengths``, raising the window count from a lower bound until no window overflows."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    partial = {
        index: length for index, length in enumerate(lengths) if length < capacity
    }
    num_windows = max(
        -(-sum(partial.values()) // capacity),
        sum(2 * length > capacity for length in partial.values()),
    )
    while True:
        windows = multiway_differencing(partial, num_windows)
        overflow = sum(
            max(0, sum(partial[index] for index in window) - capacity)
            for window in windows
        )
        if not overflow:
            return full_windows + windows
        num_windows += -(-overflow // capacity)


def multiway_differencing(lengths: dict[int, int], num_windows: int) -> list[list[int]]:
    """Partition the keys of ``lengths`` into at most ``num_windows`` windows of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest spread between their maximum and
    minimum load are merged, pairing the heaviest windows with the lightest, until one remains. Each partition is a heap
    of only its non-empty windows, so the cost of a merge scales with the smaller partition.
    """
    queue = [
        (-length, item, length, [(length, item, ())])
        for item, length in lengths.items()
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, partition_id, max_load, larger), (_, _, other_max_load, smaller) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        num_empty = num_windows - len(larger)
        merged = smaller[:num_empty]
        for load, item, children in smaller[num_empty:]:
            lightest = heapq.heappop(larger)
            merged.append((load + lightest[0], item, (*children, lightest)))
        for window in merged:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, max(merged)[0])
        spread = max_load - (larger[0][0] if len(larger) == num_windows else 0)
        heapq.heappush(queue, (-spread, partition_id, max_load, larger))
    return [
        sorted(_iter_window_items(window))
        for _, _, _, windows in queue
        for window in windows
    ]


def _assign_groups(
    pieces: DataFrame, num_groups: int, max_group_size: int
) -> DataFrame:
    """Hash each materialized piece to a ``group``, redistributing groups above ``max_group_size`` across all groups."""
    with_groups = pieces.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_groups))
    )
    skewed_groups = materialize_with_stats(
        with_groups.groupBy("group").count().filter(F.col("count") > max_group_size)
    )
    rebalanced_group = F.when(
        F.col("count").isNotNull(), F.pmod(F.xxhash64("number"), F.lit(num_groups))
    )
    joined = join_skewed(with_groups, skewed_groups.join_side(), "group", "left")
    return joined.withColumn("group", F.coalesce(rebalanced_group, "group")).drop(
        "count", "number"
    )


def _iter_window_items(window: tuple) -> Iterator[int]:
    """Yield every item in a window, which is a tree of ``(load, item, children)`` tuples."""
    stack = [window]
    while stack:
        _, item, children = stack.pop()
        stack += children
        yield item
