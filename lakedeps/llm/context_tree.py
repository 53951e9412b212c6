"""Distributed context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a context tree over the
preceding bytes. A node's weighted probability is the mean of its own Krichevsky-Trofimov (KT) estimate and the product
of its children's weighted probabilities, so the root mixes every pruning of the tree. The result depends only on
counts, not on the order of the data, and the model does not need to fit on one machine.

A *gram* is a byte and its context packed into a little-endian integer: oldest byte lowest, predicted byte highest. A
*node* is a decision index followed by a context, so dropping its lowest byte gives its parent.
"""

from collections.abc import Iterator
from math import lgamma, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.llm.arrays import reduce_rows, offsets_to_row_indices, run_offsets
from lakedeps.scratch import materialize_with_metric

MAX_CONTEXT_DEPTH = 6

# Subtrees rooted at this depth are weighted in tasks. The levels above have at most 255 * 256 ** 2 nodes regardless
# of corpus size, and are weighted on the driver.
_SUBTREE_DEPTH = 3
_GRAMS_PER_BUCKET = 1 << 16
_LOG_GAMMA_OF_HALVES = np.array([0.0, *(lgamma(n / 2) for n in range(1, 256))])


class _Level(NamedTuple):
    """Sorted nodes, possibly repeated, with ``counts[row, bit]`` and the log weighted probability ``below`` each."""

    nodes: np.ndarray
    counts: np.ndarray
    below: np.ndarray | None


class _Mixture(NamedTuple):
    """Bit probability over a range of levels: ``own[row, bit]`` plus ``deferred[row]`` times that of deeper levels."""

    own: np.ndarray
    deferred: np.ndarray


def byte_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10_probability`` of each gram's byte, given its context and all the training data.

    ``grams`` holds each gram as ``key``, with its ``frequency`` and its number of training occurrences as ``marked``.
    """
    if not 1 <= depth <= MAX_CONTEXT_DEPTH:
        raise ValueError(f"The depth must be from 1 to {MAX_CONTEXT_DEPTH} bytes.")
    root_depth = min(depth, _SUBTREE_DEPTH)
    grams, num_grams = materialize_with_metric(grams, F.count(F.lit(1)), written=True)
    num_buckets = max(
        -(-num_grams // _GRAMS_PER_BUCKET),
        int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    subtree_key = F.shiftright("key", 8 * (depth - root_depth)).bitwiseAND(
        256**root_depth - 1
    )
    by_bucket = grams.withColumn(
        "bucket", F.pmod(F.xxhash64(subtree_key), F.lit(num_buckets))
    ).groupBy("bucket")

    def summarize_subtrees(bucket: pa.Table) -> pa.Table:
        roots = [
            level
            for _, _, _, level, _ in _compute_subtree_weights(bucket, depth, root_depth)
        ]
        nodes, counts, child_log_probs = map(np.concatenate, zip(*roots))
        return pa.table(
            {
                "node": nodes,
                "zeros": counts[:, 0],
                "ones": counts[:, 1],
                "below": child_log_probs,
            }
        )

    roots = by_bucket.applyInArrow(
        summarize_subtrees, "node BIGINT, zeros BIGINT, ones BIGINT, below DOUBLE"
    )
    root_totals = (
        roots.groupBy("node").sum("zeros", "ones", "below").toArrow().sort_by("node")
    )
    top_nodes, zeros, ones, child_log_probs = (
        column.to_numpy() for column in root_totals.columns
    )
    _, top_mixture = _mix_levels_upward(
        _Level(top_nodes, np.column_stack([zeros, ones]), child_log_probs), root_depth
    )

    def predict(bucket: pa.Table) -> pa.Table:
        log10_probs = np.zeros(len(bucket))
        for rows, leaves, bits, _, subtree_mixture in _compute_subtree_weights(
            bucket, depth, root_depth
        ):
            top_indices = np.searchsorted(
                top_nodes, leaves >> 8 * (depth - root_depth + 1)
            )
            subtree_probs = subtree_mixture.own[np.arange(len(bits)), bits]
            log10_probs[rows] += np.log10(
                top_mixture.own[top_indices, bits]
                + top_mixture.deferred[top_indices] * subtree_probs
            )
        return pa.table(
            {
                "key": bucket["key"],
                "frequency": bucket["frequency"],
                "log10_probability": log10_probs,
            }
        )

    return by_bucket.applyInArrow(
        predict, "key BIGINT, frequency BIGINT, log10_probability DOUBLE"
    )


def _compute_subtree_weights(
    grams: pa.Table, depth: int, root_depth: int
) -> Iterator[tuple]:
    """For each of the eight bit positions, yield (row indices sorted by leaf, leaves, bits, parent level, mixture)."""
    keys = grams["key"].to_numpy()
    train_counts = grams["marked"].to_numpy()
    symbols = keys >> 8 * depth
    contexts = keys & (256**depth - 1)
    for remaining_bits in range(8, 0, -1):
        leaves = ((256 | symbols) >> remaining_bits) << 8 * depth | contexts
        rows = np.argsort(leaves)
        bits = symbols[rows] >> (remaining_bits - 1) & 1
        counts = np.column_stack(
            [train_counts[rows] * (1 - bits), train_counts[rows] * bits]
        )
        yield rows, leaves[rows], bits, *_mix_levels_upward(
            _Level(leaves[rows], counts, None), depth - root_depth + 1
        )


def _mix_levels_upward(level: _Level, num_levels: int) -> tuple[_Level, _Mixture]:
    """Weight ``num_levels`` levels bottom-up from ``level``. Return the next level and each input row's mixture."""
    nodes, counts, child_log_probs = level
    ancestors = np.arange(len(nodes))
    own_probs = np.zeros((len(nodes), 2))
    deferred_weights = np.ones(len(nodes))
    for _ in range(num_levels):
        runs = run_offsets(nodes)
        ancestors = offsets_to_row_indices(runs)[ancestors]
        nodes = nodes[runs[:-1]]
        counts = reduce_rows(counts, runs)
        zeros, ones = counts.T
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
            - log(pi)
        )
        if child_log_probs is None:
            log_weighted = log_kt
            kt_weights = np.ones(len(nodes))
        else:
            log_sum = np.logaddexp(log_kt, reduce_rows(child_log_probs, runs))
            log_weighted = log_sum - log(2)
            kt_weights = np.exp(log_kt - log_sum)
        weighted_bit_probs = (counts + 0.5) * (kt_weights / (zeros + ones + 1))[:, None]
        child_weights = (1 - kt_weights)[ancestors]
        own_probs = (
            weighted_bit_probs.take(ancestors, axis=0)
            + child_weights[:, None] * own_probs
        )
        deferred_weights = child_weights * deferred_weights
        nodes, child_log_probs = nodes >> 8, log_weighted
    return _Level(nodes, counts, child_log_probs), _Mixture(own_probs, deferred_weights)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5: by table lookup if small, otherwise by Stirling's series."""
    result = _LOG_GAMMA_OF_HALVES.take((2 * values).astype(np.int64), mode="clip")
    is_large = 2 * values >= len(_LOG_GAMMA_OF_HALVES)
    large = values[is_large]
    result[is_large] = (
        (large - 0.5) * np.log(large)
        - large
        + log(2 * pi) / 2
        + 1 / (12 * large)
        - 1 / (360 * large**3)
    )
    return result
