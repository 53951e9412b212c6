"""Detect test items in training documents using size-partitioned MinHash containment search.

A short item fully contained in a long document has a very low Jaccard similarity with it, so no single signature length
suits all pairs. Documents and items are therefore partitioned by size, in powers of two, and each pair of partitions
uses a signature length derived from its size bounds (as in Zhu et al., "LSH Ensemble", 2016). One-permutation hashing
builds a signature of any length in one pass: the hash range is split into bins, and each bin keeps its minimum.

A document and an item form a candidate pair if enough bins match. Their shingles are then compared exactly.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import count
from math import ceil, exp, expm1, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
)
from lakedeps.llm.batches import map_chunks
from lakedeps.llm.words import split_lowercase_words
from lakedeps.operators.frames import union_all
from lakedeps.scratch import materialize, materialize_with_metric

_LEAKS_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, shared_shingles BIGINT, item_shingles BIGINT"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    miss_rate: float = 1e-6,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each (document, test item) pair where the document has at least ``threshold`` of the item's shingles.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``. A shingle is
    ``width`` consecutive words, and words are lowercased alphanumeric runs in the full ``text``. Shorter items are
    matched as a single phrase. Texts that are null or have no words match nothing. Items are deduplicated, while
    duplicate documents produce duplicate rows. Other columns are ignored.

    There are no false positives, and the false negative probability is at most ``miss_rate``. Items are sent to tasks
    in blocks of about ``block_bytes`` of text, and the documents are scanned once per block and never shuffled. Each
    block's matches are materialized before the next is indexed, so memory does not grow with the number of items.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    min_containment = Fraction(str(threshold)).limit_denominator(1_000_000)
    items, total_bytes = materialize_with_metric(
        items.select("item_id", "text").distinct(), F.sum(F.octet_length("text") + 8)
    )
    num_blocks = max(1, ceil((total_bytes or 0) / block_bytes))
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            (block_col == block_id) & F.col("text").isNotNull()
        ).toArrow()
        return _search_leaks(docs, block_items, width, min_containment, miss_rate)

    materialized = [
        materialize(search_block(block_id), written=True)
        for block_id in range(1, num_blocks)
    ]
    return union_all(*materialized, search_block(0)).withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def signature_plan(
    min_item_size: int, threshold: Fraction, miss_rate: float
) -> tuple[int, int]:
    """Return (log2 of bins per document shingle, required matching bins) for items of at least ``min_item_size``.

    For a true match, the union of document and item has at most ``1 / threshold`` times the document's shingles, and
    a shared shingle produces a matching bin if it is the union's minimum in that bin. This picks the fewest bins that
    reach a quarter of the expected matches with a probability of at least ``1 - miss_rate``.
    """
    min_shared = ceil(threshold * min_item_size)
    for extra_bits in count(-8):
        load_factor = 2.0**-extra_bits / threshold
        match_prob = -expm1(-load_factor) / load_factor
        min_matching_bins = ceil(min_shared * match_prob / 4)
        if (
            match_prob == 1
            or _binomial_lower_tail(min_matching_bins, min_shared, match_prob)
            <= miss_rate
        ):
            return extra_bits, min_matching_bins


class _ShingleSets:
    """Sorted sets of shingle hashes, from which a one-permutation signature of any length can be derived."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self.hashes = hashes
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        # A hash is the minimum of its bin if it differs from the previous hash in the bin index bits.
        self.differences = hashes ^ np.roll(hashes, 1)
        self.differences[offsets[offsets < len(hashes)]] = ~np.uint64(0)

    def partitions(self) -> np.ndarray:
        """Return each set's size class: the exponent of the smallest power of two greater than its size."""
        return np.frexp(self.sizes)[1]

    def take(self, rows: np.ndarray) -> "_ShingleSets":
        return _ShingleSets(
            self.hashes[concat_ranges(self.offsets[rows], self.sizes[rows])],
            lengths_to_offsets(self.sizes[rows]),
        )


class _ItemPartition:
    """Inverted index from possible signature values to the items of one size class."""

    def __init__(
        self,
        rows: np.ndarray,
        sets: _ShingleSets,
        threshold: Fraction,
        miss_rate: float,
    ):
        self._rows = rows
        self._sets = sets
        self._threshold = threshold
        self._extra_bits, self._needed = signature_plan(
            int(sets.sizes.min()), threshold, miss_rate
        )
        order = np.argsort(sets.hashes)
        self._postings = run_offsets(sets.hashes[order])
        self._values = sets.hashes[order[self._postings[:-1]]]
        self._owners = offsets_to_row_indices(sets.offsets)[order]
        self._differences = sets.differences[order]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._values)

    def matches(self, docs: _ShingleSets) -> Iterator[np.ndarray]:
        """Yield arrays of verified matches: (document index, item index, shared shingle count, item size) rows."""
        bin_widths = np.uint64(1) << (
            64 - np.clip(docs.partitions() + self._extra_bits, 1, 64)
        ).astype(np.uint64)
        signature_indices = np.flatnonzero(
            docs.differences >= np.repeat(bin_widths, docs.sizes)
        )
        value_indices = self._index.get_indexer(docs.hashes[signature_indices])
        hit_offsets = np.searchsorted(
            signature_indices[value_indices >= 0], docs.offsets
        )
        value_indices = value_indices[value_indices >= 0]
        for doc in np.flatnonzero(np.diff(hit_offsets) >= self._needed):
            hits = value_indices[hit_offsets[doc] : hit_offsets[doc + 1]]
            postings = concat_ranges(
                self._postings[hits], self._postings[hits + 1] - self._postings[hits]
            )
            item_hits = self._owners[
                postings[self._differences[postings] >= bin_widths[doc]]
            ]
            items, bin_counts = np.unique(item_hits, return_counts=True)
            yield self._verify(
                doc,
                docs.hashes[docs.offsets[doc] : docs.offsets[doc + 1]],
                items[bin_counts >= self._needed],
            )

    def _verify(
        self, doc: int, doc_shingles: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        candidates = self._sets.take(items)
        is_shared = (
            doc_shingles.take(
                np.searchsorted(doc_shingles, candidates.hashes), mode="clip"
            )
            == candidates.hashes
        )
        shared_counts = reduce_rows(is_shared, candidates.offsets)
        is_contained = (
            shared_counts * self._threshold.denominator
            >= candidates.sizes * self._threshold.numerator
        )
        return np.column_stack(
            [
                np.full(len(items), doc),
                self._rows[items],
                shared_counts,
                candidates.sizes,
            ]
        )[is_contained]


def _search_leaks(
    docs: DataFrame, items: pa.Table, width: int, threshold: Fraction, miss_rate: float
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    item_words = split_lowercase_words(items["text"].combine_chunks())
    widths = np.minimum(np.diff(item_words.offsets), width)
    partitions_by_width = {}
    for shingle_width in np.unique(widths[widths > 0]).tolist():
        sets = _ShingleSets(*item_words.shingle_sets(shingle_width))
        size_classes = np.where(widths == shingle_width, sets.partitions(), 0)
        partition_rows = [
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes[size_classes > 0])
        ]
        partitions_by_width[shingle_width] = [
            _ItemPartition(rows, sets.take(rows), threshold, miss_rate)
            for rows in partition_rows
        ]

    def search_chunk(chunk: pa.RecordBatch) -> list:
        words = split_lowercase_words(chunk["text"])
        matches = [np.zeros((0, 4), np.int64)]
        for shingle_width, partitions in partitions_by_width.items():
            sets = _ShingleSets(*words.shingle_sets(shingle_width))
            matches += [
                rows for partition in partitions for rows in partition.matches(sets)
            ]
        doc_indices, item_indices, shared_counts, item_sizes = np.concatenate(matches).T
        return [
            chunk["doc_id"].take(doc_indices),
            item_ids.take(item_indices),
            shared_counts,
            item_sizes,
        ]

    return map_chunks(docs.select("doc_id", "text"), search_chunk, _LEAKS_SCHEMA)


def _binomial_lower_tail(limit: int, trials: int, probability: float) -> float:
    log_coeffs = (
        lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
        for k in range(limit)
    )
    return sum(
        exp(log_coeff + k * log(probability) + (trials - k) * log1p(-probability))
        for k, log_coeff in enumerate(log_coeffs)
    )
