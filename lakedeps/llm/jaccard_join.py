"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The n-gram hash space is range-partitioned into fragments, and each document's shingle set is split along the same
boundaries, so each n-gram is shuffled once and no set is replicated. Fragments compute partial overlaps independently,
and a pair's overlap is the sum of its partial overlaps; texts are never compared directly.

A fragment emits partial overlaps per *group* (the sets that all contain the same n-grams) rather than per pair, so a
passage shared by a million documents produces only a million rows. Overlaps are then summed only for the candidate
pairs that pass the prefix and positional filters.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakedeps.graph.components import component_labels, min_component_labels
from lakedeps.llm.arrays import (
    mix64,
    lengths_to_offsets,
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
    is_run_start,
)
from lakedeps.llm.batches import CHUNK_BYTES, map_chunks, pack_rows, unpack_rows
from lakedeps.llm.counts import FrequentKeys
from lakedeps.llm.words import split_on_whitespace
from lakedeps.operators.skew import join_skewed, tiled_join
from lakedeps.scratch import materialize, materialize_with_metric

# The top bits of an n-gram's hash determine its fragment, so only the remaining five bytes are shuffled.
_KEY_BYTES = 5
_KEY_BITS = np.uint64(8 * _KEY_BYTES)
_TOP_BITS = np.uint64(64) - _KEY_BITS
_KEY_MASK = np.uint64((1 << 8 * _KEY_BYTES) - 1)

_MIN_FRAGMENTS = 128
_NGRAMS_PER_FRAGMENT = 1 << 21

# Sample one in _SAMPLING occurrences to detect hot n-grams that would skew a fragment. This only affects where an
# n-gram is counted: a hot n-gram is salted across all fragments and forms its own group.
_SAMPLING = 512
_HOT_SAMPLE_COUNT = 8
_MAX_HOT_NGRAMS = 1 << 20

_SETS_PER_BLOCK = 1 << 10
_OVERLAPS_PER_BLOCK = 1 << 19
_GROUPS_PER_PRODUCT = 512


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The full ``text`` is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words has one
    shingle. A null text, or one with no words, has no shingles and matches nothing. Identical sets are deduplicated
    before the join, and duplicate input rows produce duplicate results. Only ``doc_id`` and ``text`` are read.

    The only approximation is that shingles and sets are compared by hash (at least 47 bits and 64 bits, respectively).
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )
        self._least = Fraction(str(threshold)).limit_denominator(1_000_000)
        docs = docs.select("doc_id", "text")
        self._documents, num_ngrams = materialize_with_metric(
            _summarize_shingle_sets(docs, width), F.sum("size"), written=True
        )
        sample_counts = (
            self._documents.select(F.explode("drawn").alias("key"))
            .groupBy("key")
            .count()
        )
        hot = sample_counts.where(F.col("count") >= _HOT_SAMPLE_COUNT).selectExpr(
            "key", f"count * {_SAMPLING} AS frequency"
        )
        hot = FrequentKeys(materialize(hot), ["frequency"], _MAX_HOT_NGRAMS)
        num_fragments = max(
            _MIN_FRAGMENTS, -(-(num_ngrams or 0) // _NGRAMS_PER_FRAGMENT)
        )
        docs_by_set = self._documents.where("size > 0").groupBy("set_id")
        self._sets = docs_by_set.agg(
            F.min("size").alias("size"), F.min("doc_id").alias("first_doc")
        )
        partial_overlaps = _partial_overlaps(
            _split_into_fragments(docs, width, num_fragments, hot), hot
        )
        self._profiles = materialize(self._profile(partial_overlaps), written=True)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``representative_id`` and ``component_id`` for each document.

        ``representative_id`` is the smallest id among documents with the same set, and ``component_id`` is the smallest
        id in the connected component. Group members are first compared with the group's most typical member, its pivot,
        which resolves a near-duplicate cluster with one comparison per member. Only groups that still span multiple
        components go through the tiled comparison.
        """
        members = self._members()
        pivots = members.groupBy("group").agg(
            F.max(F.struct("reach", "size", "set_id")).alias("other")
        )
        members = join_skewed(members, pivots, "group").where("set_id != other.set_id")
        labels = materialize(component_labels(self._links_to_typical(members)))

        candidates = _cross_component_candidates(
            materialize(_with_component_label(members.drop("other"), labels, "set_id"))
        )
        extra_edges = self._sum_in_tiles(
            candidates, _spanning_forest_edges, "source BIGINT, target BIGINT"
        )
        extra_edges, num_extra_edges = materialize_with_metric(
            extra_edges, F.count(F.lit(1))
        )
        sets = _with_component_label(self._sets, labels, "set_id")
        if num_extra_edges:
            sets = _with_component_label(
                sets.withColumnRenamed("label", "earlier"),
                component_labels(extra_edges),
                "earlier",
            )

        sets = materialize(sets.select("set_id", "first_doc", "label"))
        set_components = join_skewed(
            sets,
            sets.groupBy("label").agg(F.min("first_doc").alias("smallest")),
            "label",
        )
        return join_skewed(
            self._documents.drop("drawn"), set_components, "set_id", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("smallest", "doc_id").alias("component_id"),
            F.coalesce("first_doc", "doc_id").alias("representative_id"),
        )

    def links(self) -> DataFrame:
        """Return all matching representative pairs: ``doc_id``, the larger ``other_id``, ``overlap`` and ``jaccard``.

        Unlike ``classes``, this is quadratic in the size of a near-duplicate cluster, because it outputs every pair.
        """
        members = self._members()
        members_with_counts = join_skewed(
            members, members.groupBy("group").count(), "group"
        )
        candidates = members_with_counts.withColumns(
            {"label": F.col("set_id"), "is_outsider": F.lit(True)}
        )
        return self._sum_in_tiles(
            candidates,
            _build_pair_table,
            "doc_id BIGINT, other_id BIGINT, overlap BIGINT, jaccard DOUBLE",
        )

    def _profile(self, partial_overlaps: DataFrame) -> DataFrame:
        """Compute per-group ``overlaps`` and ``prefix`` groups for each set with enough shared n-grams to match.

        Groups are ordered by ascending frequency. The overlap of two matching sets cannot exceed either set's suffix
        starting at their first common group. This bound determines the prefix length and ``reach``, the maximum size
        of a matching set.
        """
        numerator = self._least.numerator
        denominator = self._least.denominator
        overlaps = (
            partial_overlaps.repartition("set_id")
            .groupBy("set_id", "holders", "group")
            .agg(F.sum("part").alias("part"))
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("holders"), F.desc("group")
        )
        suffix_size = F.sum("part").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        in_prefix = F.col("rest") * denominator >= F.col("size") * numerator
        max_match_size = F.expr(
            f"rest * {numerator + denominator} div {numerator} - size AS reach"
        )
        profiles = (
            overlaps.withColumn("rest", suffix_size)
            .join(self._sets, "set_id")
            .groupBy("set_id", "size", "first_doc")
        )
        return profiles.agg(
            F.map_from_entries(F.collect_list(F.struct("group", "part"))).alias(
                "overlaps"
            ),
            F.collect_list(F.when(in_prefix, F.struct("group", max_match_size))).alias(
                "prefix"
            ),
        ).where(F.size("prefix") > 0)

    def _members(self) -> DataFrame:
        return self._profiles.select("set_id", "size", F.inline("prefix"))

    def _links_to_typical(self, members: DataFrame) -> DataFrame:
        """Return edges from members to their pivot (``other``) that pass the size bounds and meet the threshold."""
        candidates = members.where("size <= other.reach AND other.size <= reach")
        pairs = candidates.selectExpr(
            "set_id AS source", "other.set_id AS target"
        ).distinct()
        for join_key, alias in (("source", "a"), ("target", "b")):
            profiles = self._profiles.selectExpr(
                f"set_id AS {join_key}", f"struct(size, overlaps) AS {alias}"
            )
            pairs = join_skewed(pairs, profiles, join_key)
        group_overlaps = F.map_zip_with(
            "a.overlaps",
            "b.overlaps",
            lambda _, a, b: F.least(F.zeroifnull(a), F.zeroifnull(b)),
        )
        overlap = F.aggregate(
            F.map_values(group_overlaps), F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return pairs.where(
            _meets_threshold(overlap, F.col("a.size") + F.col("b.size"), self._least)
        ).select("source", "target")

    def _sum_in_tiles(
        self, members: DataFrame, build_output: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Find all matches of ``is_outsider`` members within their groups, and apply ``build_output`` to each tile.

        Sets with the same largest group are bucketed into blocks of bounded size. Two blocks that share one or more
        groups are compared in exactly one tile, so sets are shuffled per tile and candidate pairs are never shuffled.
        """
        members = materialize(members)
        largest_groups = members.groupBy("set_id", "label").agg(
            F.max(F.struct("count", "group"))["group"].alias("home")
        )
        sets = materialize(largest_groups.join(self._profiles.drop("prefix"), "set_id"))
        load = F.sum(F.size("overlaps") / _OVERLAPS_PER_BLOCK + 1 / _SETS_PER_BLOCK)
        sets = join_skewed(
            sets, sets.groupBy("home").agg(F.ceil(load).alias("blocks")), "home"
        )
        sets = materialize(
            sets.withColumn("block", F.xxhash64("home", F.pmod("set_id", "blocks")))
        )

        grouped_members = members.join(
            sets.select("set_id", "block"), "set_id"
        ).groupBy("group", "block")
        blocks = materialize(
            grouped_members.agg(F.max("is_outsider").alias("has_outsider"))
        )
        probe_blocks = blocks.where("has_outsider").selectExpr(
            "group", "block AS other"
        )
        block_pairs = tiled_join(probe_blocks, blocks.drop("has_outsider"), "group")
        tiles = block_pairs.selectExpr(
            "least(block, other) AS first", "greatest(block, other) AS second"
        ).distinct()
        tile_blocks = tiles.withColumn(
            "block", F.explode(F.array_distinct(F.array("first", "second")))
        )
        threshold = self._least

        def process_tile(tile: pa.Table) -> pa.Table:
            return build_output(tile, *_links_in_tile(tile, threshold))

        return (
            join_skewed(tile_blocks, sets, "block")
            .groupBy("first", "second")
            .applyInArrow(process_tile, schema)
        )


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold without division, given columns or arrays of overlaps and summed set sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes, their per-text offsets, and a hash of each shingle set."""
    shingles, offsets = split_on_whitespace(pc.ascii_lower(texts)).shingle_sets(width)
    return shingles, offsets, reduce_rows(shingles, offsets)


def _summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def summarize_chunk(chunk: pa.RecordBatch) -> list:
        shingles, offsets, set_ids = _shingle_sets(chunk["text"], width)
        seeds = mix64(chunk["doc_id"].fill_null(0).to_numpy()) + set_ids
        sample_indices = np.flatnonzero(
            (shingles + np.repeat(seeds, np.diff(offsets))) % np.uint64(_SAMPLING) == 0
        )
        keys = (shingles[sample_indices] & _KEY_MASK).view(np.int64)
        samples = pa.ListArray.from_arrays(
            np.searchsorted(sample_indices, offsets).astype(np.int32), keys
        )
        return [chunk["doc_id"], set_ids.view(np.int64), np.diff(offsets), samples]

    return map_chunks(
        docs,
        summarize_chunk,
        "doc_id BIGINT, set_id BIGINT, size BIGINT, drawn ARRAY<BIGINT>",
    )


def _split_into_fragments(
    docs: DataFrame, width: int, num_fragments: int, hot: FrequentKeys
) -> DataFrame:
    """Partition each chunk's distinct shingle sets into segments, packed into one row per chunk and ``fragment``."""

    def partition_chunk(chunk: pa.RecordBatch) -> list:
        shingles, offsets, set_ids = _shingle_sets(chunk["text"], width)
        is_first_copy = np.repeat(~pd.Index(set_ids).duplicated(), np.diff(offsets))
        shingles = shingles[is_first_copy]
        shingle_set_ids = np.repeat(set_ids, np.diff(offsets))[is_first_copy]
        hot_indices = np.flatnonzero(hot.places(shingles & _KEY_MASK) >= 0)
        shingles[hot_indices] ^= (
            mix64(shingle_set_ids[hot_indices] + shingles[hot_indices]) & ~_KEY_MASK
        )
        fragment_ids = (
            (shingles >> _KEY_BITS) * np.uint64(num_fragments) >> _TOP_BITS
        ).astype(np.min_scalar_type(num_fragments))
        order = np.argsort(fragment_ids, kind="stable")
        fragment_ids = fragment_ids[order]
        shingles = shingles[order]
        shingle_set_ids = shingle_set_ids[order]
        fragment_offsets = run_offsets(fragment_ids)
        segment_starts = np.flatnonzero(
            is_run_start(fragment_ids) | is_run_start(shingle_set_ids)
        )
        fragment_segment_offsets = np.searchsorted(segment_starts, fragment_offsets)
        return [
            fragment_ids[fragment_offsets[:-1]],
            pack_rows(shingle_set_ids[segment_starts], fragment_segment_offsets),
            pack_rows(
                np.diff(segment_starts, append=len(shingle_set_ids)).astype(np.uint32),
                fragment_segment_offsets,
            ),
            pack_rows(
                shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES],
                fragment_offsets,
            ),
        ]

    schema = "fragment INT, set_ids BINARY, lengths BINARY, keys BINARY"
    return map_chunks(docs.select("text"), partition_chunk, schema, 4 * CHUNK_BYTES)


def _partial_overlaps(segments: DataFrame, hot: FrequentKeys) -> DataFrame:
    """Compute the partial overlap (``part``) and group size (``holders``) per fragment, ``group`` and ``set_id``."""

    def count_overlaps(fragment: pa.Table) -> pa.Table:
        set_codes, set_ids = pd.factorize(unpack_rows(fragment["set_ids"], np.uint64))
        keys = np.pad(
            unpack_rows(fragment["keys"], np.uint8).reshape(-1, _KEY_BYTES),
            ((0, 0), (8 - _KEY_BYTES, 0)),
        )
        lengths = unpack_rows(fragment["lengths"], np.uint32)
        postings = keys.view("<u8").ravel() | np.repeat(
            set_codes.astype(np.uint64), lengths
        )
        postings.sort()
        postings = postings[is_run_start(postings)]
        keys = postings >> _TOP_BITS
        posting_set_ids = set_ids[(postings & ~(_KEY_MASK << _TOP_BITS)).view(np.int64)]

        ngram_offsets = run_offsets(keys)
        keys = keys[ngram_offsets[:-1]]
        set_counts = np.diff(ngram_offsets)
        estimated_counts = hot.columns["frequency"][hot.places(keys)]
        shared_ngrams = np.flatnonzero((set_counts > 1) | (estimated_counts > 0))
        group_keys = np.where(
            estimated_counts > 0,
            keys,
            reduce_rows(mix64(posting_set_ids), ngram_offsets),
        )[shared_ngrams]
        group_ids, first_indices, overlaps = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        first_ngram = shared_ngrams[first_indices]
        member_offsets = lengths_to_offsets(set_counts[first_ngram])
        group_idx = offsets_to_row_indices(member_offsets)
        return pa.table(
            {
                "set_id": posting_set_ids[
                    np.arange(len(group_idx))
                    + (ngram_offsets[first_ngram] - member_offsets[:-1])[group_idx]
                ].view(np.int64),
                "group": group_ids[group_idx].view(np.int64),
                "holders": np.where(
                    estimated_counts[first_ngram] > 0,
                    estimated_counts[first_ngram],
                    set_counts[first_ngram],
                )[group_idx],
                "part": overlaps[group_idx],
            }
        )

    return segments.groupBy("fragment").applyInArrow(
        count_overlaps, "set_id BIGINT, group BIGINT, holders BIGINT, part BIGINT"
    )


def _with_component_label(rows: DataFrame, labels: DataFrame, node: str) -> DataFrame:
    """Add the connected component ``label`` for the ``node`` column. Isolated nodes are labeled with their own id."""
    joined = join_skewed(rows, labels.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("label", F.coalesce("label", node))


def _cross_component_candidates(members: DataFrame) -> DataFrame:
    """Return the members that could match a set from another component in their group.

    ``is_outsider`` flags members outside the group's largest component.
    """
    component_stats = members.groupBy("group", "label").agg(
        F.count("label").alias("count"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    group_stats = component_stats.groupBy("group").agg(
        F.sum("count").alias("count"),
        F.max(F.struct("count", "label")).alias("largest"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    )
    members = join_skewed(members, group_stats.where("largest.count < count"), "group")
    candidates = members.where("reach >= smallest AND size <= furthest")
    return candidates.selectExpr(
        "group", "count", "set_id", "label", "label != largest.label AS is_outsider"
    )


def _links_in_tile(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching pair's row indices and overlap, summing partial overlaps by matrix multiplication."""
    block_rows = [
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("first", "second")
    ]
    overlaps = tile["overlaps"].combine_chunks()
    group_codes, group_ids = pd.factorize(overlaps.keys.to_numpy())
    order = np.argsort(group_codes)
    group_codes = group_codes[order]
    partial_overlaps = overlaps.items.to_numpy()[order]
    rows = offsets_to_row_indices(overlaps.offsets.to_numpy())[order]
    pair_overlaps = np.zeros(list(map(len, block_rows)))
    for start, end in pairwise(run_offsets(group_codes // _GROUPS_PER_PRODUCT)):
        set_group_matrix = np.zeros(
            (len(tile), min(len(group_ids), _GROUPS_PER_PRODUCT))
        )
        set_group_matrix[
            rows[start:end], group_codes[start:end] % _GROUPS_PER_PRODUCT
        ] = partial_overlaps[start:end]
        pair_overlaps += (
            set_group_matrix[block_rows[0]] @ np.sign(set_group_matrix[block_rows[1]]).T
        )
    sizes = tile["size"].to_numpy()
    is_match = _meets_threshold(
        pair_overlaps, sizes[block_rows[0], None] + sizes[block_rows[1]], threshold
    )
    left, right = np.nonzero(
        np.triu(is_match, 1) if len(block_rows[0]) == len(tile) else is_match
    )
    return (
        block_rows[0][left],
        block_rows[1][right],
        pair_overlaps[left, right].astype(np.int64),
    )


def _spanning_forest_edges(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Reduce the matching pairs to a minimal set of edges between labels that preserves connectivity."""
    label_codes, labels = pd.factorize(tile["label"].to_numpy())
    roots = labels[
        min_component_labels(label_codes[one], label_codes[other], len(labels))
    ]
    return pa.table(
        {"source": labels[labels != roots], "target": roots[labels != roots]}
    )


def _build_pair_table(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, overlap: np.ndarray
) -> pa.Table:
    doc_ids = [tile["first_doc"].take(rows) for rows in (one, other)]
    sizes = tile["size"].to_numpy()
    id_columns = {
        "doc_id": pc.min_element_wise(*doc_ids),
        "other_id": pc.max_element_wise(*doc_ids, skip_nulls=False),
    }
    return pa.table(
        {
            **id_columns,
            "overlap": overlap,
            "jaccard": overlap / (sizes[one] + sizes[other] - overlap),
        }
    )
