"""Approximate maximum inner product search using stable random projections and a kd-tree (Sun et al., "SRS", 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. Gaussian
projections then reduce them to a few dimensions, where the squared distance is the true squared distance times a
chi-square variable. Each query visits the kd-tree's leaves in order of projected distance and scores their vectors
exactly. It terminates early once any vector closer than its worst result would very likely have been found already.

Vectors are hash-partitioned into blocks of bounded size, with one tree per block, and the per-block results are merged.
"""

from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakedeps.llm.arrays import lengths_to_offsets
from lakedeps.scratch import materialize_with_metric

_LEAF_SIZE = 64
# Each query batch stores its distances to every leaf, so blocks with many low-dimensional vectors use smaller batches.
_QUERIES_PER_BATCH = 1024
_MAX_BUFFERED_DISTANCES = 1 << 20
_MAX_BUFFERED_PAIRS = 1 << 18
_MIN_BLOCK_SIZE = 1024
_RESULT_BYTES = 24
_ROUNDING = 1e-9


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    projections: int = 8,
    confidence: float = 0.95,
    block_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, one-based ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. A query never matches its own id, and
    ties go to the smaller id. Each true neighbour is found with a probability of at least ``confidence``. Every
    candidate is indexed, and a task holds about ``block_bytes`` each of query vectors, candidate vectors and results.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has a null or non-finite element.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Only vectors of the same dimension are
    compared.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1.")
    threshold = chi_square_quantile(confidence, projections)
    size_metrics = F.array(
        F.count("vec_id"), F.zeroifnull(F.sum(8 * F.size("embedding")))
    )
    queries, (num_queries, query_bytes) = materialize_with_metric(
        _clean_vectors(queries), size_metrics, written=True
    )
    candidates, (num_candidates, candidate_bytes) = materialize_with_metric(
        _clean_vectors(candidates), size_metrics, written=True
    )
    parallelism = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        num_candidates // _MIN_BLOCK_SIZE,
    )
    block_counts = {
        "query_block": max(
            1, ceil(max(query_bytes, num_queries * k * _RESULT_BYTES) / block_bytes)
        ),
        "candidate_block": max(1, ceil(candidate_bytes / block_bytes), parallelism),
    }

    def group_by_tile(df: DataFrame, partition_col: str, replication_col: str):
        partitioned = df.withColumn(
            partition_col, F.pmod(F.hash("vec_id"), F.lit(block_counts[partition_col]))
        )
        replicated = partitioned.withColumn(
            replication_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[replication_col] - 1))),
        )
        return replicated.withColumn("length", F.size("embedding")).groupBy(
            "length", *block_counts
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(query_table) and len(candidate_table):
            index = ProjectedIndex(
                *_vectors_to_numpy(candidate_table), projections, seed
            )
            batch_size = min(
                _QUERIES_PER_BATCH,
                ceil(_MAX_BUFFERED_DISTANCES * _LEAF_SIZE / len(candidate_table)),
            )
            for start in range(0, len(query_table), batch_size):
                results.append(
                    index.search(
                        *_vectors_to_numpy(query_table.slice(start, batch_size)),
                        k,
                        threshold,
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score"],
        )

    candidate_tiles = group_by_tile(candidates, "candidate_block", "query_block")
    cogrouped = group_by_tile(queries, "query_block", "candidate_block").cogroup(
        candidate_tiles
    )
    neighbours = cogrouped.applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ProjectedIndex:
    """A kd-tree over the projections of one block of vectors. ``verified`` counts the inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, projections)
        )
        norms = np.linalg.norm(vectors, axis=1)
        self._radius, self.verified = norms.max(), 0
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self._radius) ** 2, 0))
        points = vectors @ self._directions[:-1] / self._radius + np.outer(
            extra_coordinate, self._directions[-1]
        )

        leaves, stack = [], [np.arange(len(ids))]
        while stack:
            indices = stack.pop()
            if len(indices) <= _LEAF_SIZE:
                leaves.append(indices)
            else:
                split_axis = np.ptp(points[indices], axis=0).argmax()
                middle = len(indices) // 2
                stack += np.split(
                    indices[np.argpartition(points[indices, split_axis], middle)],
                    [middle],
                )
        order = np.concatenate(leaves)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._leaves = lengths_to_offsets([len(leaf) for leaf in leaves])
        self._lows = np.minimum.reduceat(points[order], self._leaves[:-1])
        self._highs = np.maximum.reduceat(points[order], self._leaves[:-1])

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, candidate ids and scores of each query's top ``k`` matches.

        All queries are processed together in rounds, doubling the number of leaves per round.
        """
        norms = np.linalg.norm(queries, axis=1)
        scales = norms * self._radius
        distances = self._leaf_distances(
            queries / norms[:, None] @ self._directions[:-1]
        )
        leaf_rounds = np.frexp(
            np.argsort(np.argsort(distances, axis=1, kind="stable"), axis=1)
        )[1]
        top_k = _TopK(len(ids), k)
        for round_idx in range(leaf_rounds.max() + 1):
            worst_distances = 2 - 2 * top_k.worst() / scales + _ROUNDING
            should_visit = (leaf_rounds == round_idx) & (
                distances <= threshold * worst_distances[:, None]
            )
            min_scores = top_k.worst() - _ROUNDING * scales
            for leaf in np.flatnonzero(should_visit.any(axis=0)):
                active_queries = np.flatnonzero(should_visit[:, leaf])
                leaf_start = self._leaves[leaf]
                products = (
                    queries[active_queries]
                    @ self._vectors[leaf_start : self._leaves[leaf + 1]].T
                )
                self.verified += products.size
                query_idx, vector_idx = np.nonzero(
                    products >= min_scores[active_queries, None]
                )
                query_idx = active_queries[query_idx]
                vector_idx = leaf_start + vector_idx
                is_not_self = ids[query_idx] != self._ids[vector_idx]
                query_idx = query_idx[is_not_self]
                vector_idx = vector_idx[is_not_self]
                # Matrix product rounding depends on position. Recompute row by row so that equal vectors tie exactly.
                top_k.offer(
                    query_idx,
                    self._ids[vector_idx],
                    (queries[query_idx] * self._vectors[vector_idx]).sum(axis=1),
                )
        return top_k.found(ids)

    def _leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each leaf's bounding box, indexed by ``[query, leaf]``."""
        distances = np.zeros((len(points), len(self._lows)))
        for coordinates, lower_bounds, upper_bounds in zip(
            points.T[:, :, None], self._lows.T, self._highs.T
        ):
            distances += (
                coordinates - np.clip(coordinates, lower_bounds, upper_bounds)
            ) ** 2
        return distances


class _TopK:
    """Tracks the ``k`` highest-scoring candidates for each query."""

    def __init__(self, num_queries: int, k: int):
        self._rows = np.repeat(np.arange(num_queries), k)
        self._ids = np.zeros((num_queries, k), np.int64)
        self._scores = np.full((num_queries, k), -np.inf)
        self._offers, self._waiting = [], 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._offers.append((query_idx, ids, scores))
        self._waiting += len(query_idx)
        if self._waiting > _MAX_BUFFERED_PAIRS:
            self._merge()

    def worst(self) -> np.ndarray:
        self._merge()
        return self._scores[:, -1]

    def found(self, query_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        self._merge()
        is_filled = self._scores > -np.inf
        return (
            query_ids[self._rows[is_filled.ravel()]],
            self._ids[is_filled],
            self._scores[is_filled],
        )

    def _merge(self) -> None:
        if self._offers:
            current_top_k = self._rows, self._ids.ravel(), self._scores.ravel()
            query_idx, ids, scores = map(
                np.concatenate, zip(current_top_k, *self._offers)
            )
            order = np.lexsort((ids, -scores, query_idx))
            top_indices = order[
                lengths_to_offsets(np.bincount(query_idx))[:-1, None]
                + np.arange(self._ids.shape[1])
            ]
            self._ids, self._scores, self._offers, self._waiting = (
                ids[top_indices],
                scores[top_indices],
                [],
                0,
            )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(200 + ceil(value)))
        return sum(
            exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > _ROUNDING:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _vectors_to_numpy(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = vectors.sort_by("vec_id")
    values = vectors["embedding"].combine_chunks().flatten().to_numpy().astype(float)
    return vectors["vec_id"].to_numpy(), values.reshape(len(vectors), -1)
