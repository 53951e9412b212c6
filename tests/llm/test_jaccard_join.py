"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakedeps.llm import jaccard_join
from lakedeps.llm.jaccard_join import JaccardJoin
from lakedeps.llm.queries import similar_documents
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents_df,
    random_words,
    read_corpus_table,
    shingles,
)
from tests.odd_lake import make_df


def brute_force_jaccard_join(
    texts, width: int, threshold: Fraction
) -> tuple[list[tuple], list[tuple]]:
    shingle_sets = [shingles(ascii_words(text), width) for text in texts]
    representative_ids = [
        shingle_sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]
    component_ids, links = list(representative_ids), []
    for a, b in combinations(sorted(set(representative_ids)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            links.append((a, b, overlap))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return (
        list(
            zip(
                range(len(shingle_sets)),
                map(len, shingle_sets),
                component_ids,
                representative_ids,
            )
        ),
        links,
    )


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by randomly editing earlier ones, producing chains, clusters and pairs near any threshold."""
    rng = random.Random(seed)
    vocabulary = random_words(60, seed)
    texts = [rng.choices(vocabulary, k=size) for size in (6, 12, 30, 60, 90)]
    for _ in range(500):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold", "sampling"), [(4, "0.85", 512), (2, "0.8", 2)]
)
def test_links_and_components_are_exact_even_with_many_hot_ngrams(
    spark, monkeypatch, width, threshold, sampling
):
    monkeypatch.setattr(jaccard_join, "_SAMPLING", sampling)
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "_GROUPS_PER_PRODUCT", 40)
    texts = [*EDGE_CASE_TEXTS, *make_near_duplicate_texts(width), None]
    expected_classes, expected_links = brute_force_jaccard_join(
        texts, width, Fraction(threshold)
    )
    join = JaccardJoin(
        make_documents_df(spark, texts).withColumn("size", F.lit("clash")),
        width,
        float(threshold),
    )
    assert collect_sorted(join.links().drop("jaccard")) == expected_links
    assert collect_sorted(join.classes()) == expected_classes


def test_threshold_is_inclusive_and_ids_may_be_duplicate_or_null(spark):
    words = random_words(23, 7)
    rows = [
        (9, words),
        (9, words),
        (4, words[:20]),
        (2, words[4:]),
        (None, words),
        (None, []),
    ]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, " ".join(text)) for doc_id, text in rows]
    )
    expected = [
        (9, 20, 4),
        (9, 20, 4),
        (4, 17, 4),
        (2, 16, 2),
        (None, 20, 4),
        (None, 0, None),
    ]
    assert collect_sorted(
        JaccardJoin(docs, 4, 0.85).classes().drop("representative_id")
    ) == sort_rows(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    text = F.concat(
        F.lit(" ".join(random_words(20, 8)) + " "), F.col("id").cast("string")
    )
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert collect_sorted(
        JaccardJoin(docs).classes().groupBy("component_id").count()
    ) == [(0, 30_000)]


def test_finds_all_links_among_many_pairs_just_below_threshold(spark):
    rng = random.Random(16)
    base_words = random_words(600, 16)
    texts = []
    for doc_id in range(3_000):
        words = list(base_words if doc_id % 100 != 1 else texts[-1].split())
        for position in rng.sample(range(4, 596, 4), 10 if doc_id % 100 != 1 else 1):
            words[position] = f"edit{doc_id}"
        texts.append(" ".join(words))
    classes = JaccardJoin(make_documents_df(spark, texts), 4, 0.85).classes()
    assert collect_sorted(classes.select("doc_id", "component_id")) == [
        (n, n - (n % 100 == 1)) for n in range(3_000)
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin(make_documents_df(spark, [])).classes().isEmpty()


def test_matches_brute_force_on_sample_data(spark, small_snapshot):
    texts = [
        doc["text"]
        for doc in sorted(
            read_corpus_table(small_snapshot, "documents"),
            key=lambda doc: doc["doc_id"],
        )
    ]
    assert (
        collect_sorted(similar_documents(spark, small_snapshot))
        == brute_force_jaccard_join(texts, 4, Fraction(85, 100))[0]
    )
