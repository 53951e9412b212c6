"""Test the approximate nearest neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakedeps.llm.neighbours import (
    ProjectedIndex,
    chi_square_quantile,
    nearest_by_inner_product,
)
from lakedeps.llm.queries import embedding_neighbours
from tests.comparison import collect_sorted
from tests.llm.corpus import read_corpus_table


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def recall_at_k(retrieved, vectors: np.ndarray, query_ids, k: int) -> float:
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row)[:k]
    }
    assert len(retrieved) == len(ground_truth)
    return len(ground_truth & set(retrieved)) / len(ground_truth)


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.841), (6, 12.592), (8, 15.507)]
)
def test_chi_square_quantiles_match_reference_values(degrees, quantile):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(quantile, abs=1e-3)


def test_search_terminates_early_with_high_recall_on_clustered_vectors():
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((200, 64)).repeat(
        100, axis=0
    ) + 0.15 * rng.standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, 20_000, 100)
    index = ProjectedIndex(np.arange(20_000), vectors, projections=8, seed=0)
    result_query_ids, neighbour_ids, _ = index.search(
        query_ids, vectors[query_ids], 10, chi_square_quantile(0.95, 8)
    )
    assert (
        recall_at_k(list(zip(result_query_ids, neighbour_ids)), vectors, query_ids, 10)
        >= 0.95
    )
    assert index.verified < 0.1 * len(query_ids) * len(vectors)


def test_recall_with_unequal_norms_across_many_blocks(spark):
    rng = np.random.default_rng(12)
    vectors = rng.standard_normal((3_000, 6)) * rng.lognormal(size=(3_000, 1))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    rows = nearest_by_inner_product(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, block_bytes=30_000
    ).collect()
    assert (
        recall_at_k(
            [(row.query_id, row.vec_id) for row in rows],
            vectors,
            np.arange(0, 3_000, 3),
            5,
        )
        >= 0.95
    )
    assert [row.score for row in rows] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, ((vec_id, [0.1, 0.7, 0.3]) for vec_id in range(2_500))
    )
    neighbours = nearest_by_inner_product(
        vectors_df.filter("vec_id = 1"), vectors_df, 3
    )
    assert collect_sorted(neighbours.drop("score")) == [(1, 1, 0), (1, 2, 2), (1, 3, 3)]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    rows += [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (2, [5.0, 1.0]), (3, [1.0])]
    vectors_df = make_vectors_df(spark, rows).withColumn("score", F.lit("clash"))
    assert collect_sorted(nearest_by_inner_product(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert nearest_by_inner_product(vectors_df, vectors_df.limit(0), 20).isEmpty()


def test_recall_on_sample_data(spark, snapshot):
    rows = sorted(
        read_corpus_table(snapshot, "embeddings"), key=lambda row: row["vec_id"]
    )
    retrieved = collect_sorted(
        embedding_neighbours(spark, snapshot).select("query_id", "vec_id")
    )
    assert (
        recall_at_k(
            retrieved,
            np.array([row["embedding"] for row in rows]),
            np.arange(0, len(rows), 20),
            20,
        )
        >= 0.95
    )
