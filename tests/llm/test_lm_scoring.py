"""Test the context tree weighting (CTW) and unigram models against reference implementations."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakedeps.llm import counts
from lakedeps.llm.lm_scoring import score_texts
from lakedeps.llm.queries import model_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents_df,
    random_words,
    random_text,
    read_corpus_table,
)
from tests.odd_lake import make_df


def count_bit_contexts(text: str | None, depth: int) -> Counter:
    """Count (bit prefix within the byte, preceding bytes, bit) triples, with the most recent preceding byte first."""
    data = (
        b"\n" * depth
        + "".join(f"{word} " for word in ascii_words(text)).encode()
        + b"\n"
    )
    ngrams = [
        (f"{data[i]:08b}", data[i - depth : i][::-1]) for i in range(depth, len(data))
    ]
    return Counter(
        (bits[:position], context, bits[position])
        for bits, context in ngrams
        for position in range(8)
    )


def ctw_log_probability(bit_counts: Counter, level: int, depth: int) -> float:
    zeros, ones = (
        sum(count for (_, bit), count in bit_counts.items() if bit == value)
        for value in "01"
    )
    kt_log_prob = (
        lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
    )
    if level == depth:
        return kt_log_prob
    children = defaultdict(Counter)
    for (context, bit), count in bit_counts.items():
        children[context[level]][context, bit] = count
    return np.logaddexp(
        kt_log_prob,
        sum(
            ctw_log_probability(child, level + 1, depth) for child in children.values()
        ),
    ) - log(2)


def expected_unigram_rows(texts, training_texts) -> list[tuple]:
    token_counts = Counter(
        token for text in training_texts for token in [*ascii_words(text), None]
    )
    total, rows = token_counts.total(), []
    for tokens in ([*ascii_words(text), None] for text in texts):
        score = sum(
            log10((token_counts[token] + 0.1) / (total + 0.1 * (len(token_counts) + 1)))
            for token in tokens
        )
        rows.append(
            (
                len(tokens),
                sum(token in token_counts for token in tokens),
                total,
                pytest.approx(score),
            )
        )
    return rows


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (5, 40)])
def test_ctw_and_unigram_scores_match_reference(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(counts, "_KEYS_HELD", 100)
    rng = random.Random(10)
    vocabulary = random_words(12, 10, "abcé")
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(rng, vocabulary, 6) for _ in range(12))]
        ),
        (4, "ONE"),
        (None, "a"),
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    trees = defaultdict(Counter)
    for text in training_texts:
        for (node, context, bit), count in count_bit_contexts(text, depth).items():
            trees[node][context, bit] += count

    @cache
    def tree_log10_prob(node: str, *observations: tuple) -> float:
        return ctw_log_probability(trees[node] + Counter(observations), 0, depth) / log(
            10
        )

    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"number": F.col("text"), "n_tokens": F.lit("clash")}
    )
    scored_rows = score_texts(
        docs, F.col("doc_id") % 3 != 0, depth, broadcast_keys
    ).collect()
    assert Counter((row.doc_id, row.number) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        bit_counts = count_bit_contexts(row.number, depth)
        expected = sum(
            n * (tree_log10_prob(node, (context, bit)) - tree_log10_prob(node))
            for (node, context, bit), n in bit_counts.items()
        )
        assert (
            row.log10_probability == pytest.approx(expected, rel=1e-6)
            and 8 * row.n_bytes == bit_counts.total()
        )
    baseline = [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    ]
    assert baseline == expected_unigram_rows(
        [row.number for row in scored_rows], training_texts
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(
        make_documents_df(spark, ["some text"]), F.lit(False)
    ).collect()
    assert (row.bits_per_byte, row.n_known, row.base_score) == pytest.approx((8, 0, 0))
    assert score_texts(make_documents_df(spark, []), F.lit(True)).isEmpty()


def test_held_out_sample_documents_have_low_bits_per_byte(spark, small_snapshot):
    docs = {
        doc["doc_id"]: doc["text"]
        for doc in read_corpus_table(small_snapshot, "documents")
    }
    training_texts = [
        text for doc_id, text in docs.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    rows = model_scores(spark, small_snapshot).collect()
    baseline = [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in rows
    ]
    assert baseline == expected_unigram_rows(
        [docs[row.doc_id] for row in rows], training_texts
    ) and len(rows) == len(docs)
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5
