"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import random
from fractions import Fraction

import pytest
import regex
from pyspark.sql import functions as F

from lakedeps.llm.decontamination import find_leaks, signature_plan
from lakedeps.llm.queries import benchmark_leaks
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    random_text,
    read_corpus_table,
    shingles,
)
from tests.odd_lake import make_df

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_leaks(docs, items, threshold: Fraction) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\pL\pN][\pL\pN\pM]*", (text or "").lower())

    shingled_items = [
        (item_id, min(len(tokenize(text)), 5), shingles(tokenize(text), 5))
        for item_id, text in items
        if tokenize(text)
    ]
    leaks = []
    for doc_id, text in docs:
        doc_shingles = {
            width: shingles(tokenize(text), width)
            for width in {width for _, width, _ in shingled_items}
        }
        overlaps = [
            (item_id, len(item_shingles & doc_shingles[width]), len(item_shingles))
            for item_id, width, item_shingles in shingled_items
        ]
        leaks += [
            (doc_id, *overlap, overlap[1] / overlap[2])
            for overlap in overlaps
            if overlap[1] >= threshold * overlap[2]
        ]
    return sorted(leaks)


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [("0.8", 1 << 20), ("0.5", 4_000)]
)
def test_finds_full_and_partial_leaks_across_document_sizes(
    spark, threshold, block_bytes
):
    rng = random.Random(9)
    vocabulary = random_words(5_000, 9)
    items = [
        random_text(rng, vocabulary, size)
        for size in [2, 4, 5, 6, 9, 14, 14, 30, 54, 200, 900]
    ]
    texts = list(EDGE_CASE_TEXTS)
    for size in [0, 3, 100, 3_000] * 40 + [80_000] * 3:
        words = rng.choice(items).split()
        leak = ",\n".join(
            words[: round(len(words) * rng.choice([0.5, 0.8, 0.86, 1, 1]))]
        ).upper()
        texts.append(f"{random_text(rng, vocabulary, size)} ({leak})")
    item_rows = list(enumerate([*items, items[7], None, "", "?!", "two words"]))
    docs = make_documents_df(spark, texts).withColumn("item_id", F.lit("clash"))
    leaks = find_leaks(
        docs,
        make_df(spark, ITEMS_SCHEMA, item_rows * 2),
        threshold=float(threshold),
        block_bytes=block_bytes,
    )
    assert collect_sorted(leaks) == brute_force_leaks(
        enumerate(texts), item_rows, Fraction(threshold)
    )


def test_larger_items_need_shorter_signatures():
    plans = [
        signature_plan(size, Fraction(4, 5), 1e-6)[0] for size in (1, 8, 64, 1_024)
    ]
    assert plans == sorted(set(plans), reverse=True) and plans[-1] < -2


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert find_leaks(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "one")])
    ).isEmpty()


def test_matches_brute_force_on_sample_data(spark, snapshot):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_corpus_table(snapshot, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_corpus_table(snapshot, "benchmark")
    ]
    assert (
        collect_sorted(benchmark_leaks(spark, snapshot))
        == brute_force_leaks(docs, items, Fraction(4, 5))
        != []
    )
