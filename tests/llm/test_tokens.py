"""Test token counting and sequence packing against direct tokenization of each full text."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lakedeps.llm import encoding, packing, token_counts
from lakedeps.llm.queries import packed_documents
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    random_text,
    read_corpus_table,
)
from tests.odd_lake import make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        random_text(random.Random(size), random_words(300, 2), size % 45)
        for size in range(200)
    ),
]


def tokenizer_path(name: str = encoding.DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_ids(
    texts, name: str = encoding.DEFAULT_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_cache_overflow(spark, monkeypatch, name):
    monkeypatch.setattr(encoding, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(encoding, "_CACHE_IDS", 2_000)
    encode = encoding.TextEncoder(spark, tokenizer_path(name))
    actual = []
    for batch_start in range(0, len(TEXTS), 3):
        ids, offsets = encode(
            pa.array(TEXTS[batch_start : batch_start + 3], pa.string())
        )
        actual += [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == expected_token_ids(TEXTS, name)


@pytest.mark.parametrize("largest", [255, 256, 65_535, 65_536])
def test_word_cache_preserves_max_token_id(largest):
    # Synthetic vocabulary.
    vocab = {"a</w>": 0, "b</w>": largest}
    tokenizer = Tokenizer(models.BPE(vocab, [], end_of_word_suffix="</w>"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    actual, _ = encoding._WordCache(tokenizer, "</w>").encode(pa.array(["b a b"]))
    assert actual.dtype == "<u4" and actual.tolist() == [largest, 0, largest]


def test_length_histogram_truncated_totals_and_quantiles(spark):
    lengths = sorted(map(len, expected_token_ids(TEXTS)))
    histogram = token_counts.length_histogram(
        make_documents_df(spark, TEXTS).withColumn("length", F.lit("clash"))
    )
    assert collect_sorted(histogram) == [
        (
            limit,
            count,
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit, count in Counter(lengths).items()
    ]
    limits = [0, 7, 512, 10**10]
    assert collect_sorted(token_counts.truncated_totals(histogram, limits)) == [
        (
            limit,
            kept_tokens := sum(min(n, limit) for n in lengths),
            sum(lengths) - kept_tokens,
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted(
        token_counts.length_quantiles(histogram, probabilities)
    ) == list(zip(probabilities, expected))


def test_histogram_and_packing_handle_empty_input(spark):
    assert token_counts.length_histogram(make_documents_df(spark, [])).isEmpty()
    assert packing.pack_pieces(
        packing.split_documents(make_documents_df(spark, []), 8, 2), 8
    ).isEmpty()


def reference_karmarkar_karp(lengths: list[int], num_windows: int) -> list[int]:
    partitions = [[length] + [0] * (num_windows - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        partitions.append(
            [
                a + b
                for a, b in zip(
                    sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
                )
            ]
        )
    return sorted(partitions[0])


@pytest.mark.parametrize("count", [1, 2, 5, 17])
def test_multiway_differencing_matches_reference_karmarkar_karp(count):
    lengths = random.Random(count).sample(range(1, 10**12), 60)
    windows = packing.multiway_differencing(dict(enumerate(lengths)), count)
    assert sorted(sum(windows, [])) == list(range(60))
    assert sorted(
        sum(lengths[index] for index in window) for window in windows
    ) == reference_karmarkar_karp(lengths, count)


def test_window_count_increases_until_all_pieces_fit():
    assert sorted(map(len, packing.pack_into_windows([4] * 5, 10))) == [1, 2, 2]
    assert packing.pack_into_windows([10, 10], 10) == [[0], [1]]
    with pytest.raises(ValueError):
        packing.pack_into_windows([11], 10)


def test_documents_round_trip_through_packed_sequences(spark):
    pieces = packing.split_documents(
        make_documents_df(spark, TEXTS), 256, end_id=2
    ).withColumn("group", F.lit("clash"))
    packed = packing.pack_pieces(pieces, 256, group_size=100)
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed, 256, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.length.bit_count() == 1 else 256 - sequence.length
        assert ids[sequence.length :] == [70_000] * padding
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    restored = [
        sum((ids for _, ids in sorted(pieces_by_doc[doc_id].items())), [])
        for doc_id in range(len(TEXTS))
    ]
    assert restored == [[*ids, 2] for ids in expected_token_ids(TEXTS)]
    assert collect_sorted(packed) == collect_sorted(
        packing.pack_pieces(pieces.repartition(5), 256, group_size=100)
    )


def test_packing_handles_duplicate_and_null_doc_ids(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    packed = packing.pack_pieces(packing.split_documents(docs, 8, 2), 8)
    assert collect_sorted(packed.select("doc_id", "length", "offset")) == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]


def test_skewed_doc_id_is_distributed_across_groups(spark):
    pieces = spark.range(6_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "0L AS start", "1L AS length"
    )
    # Each group fits in one sequence, so the piece count per sequence equals the group size.
    group_sizes = (
        packing.pack_pieces(pieces, 4_096, group_size=200)
        .groupBy("sequence_id")
        .count()
    )
    total_pieces, max_group_size = group_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_pieces == 6_000 and max_group_size < 400


def test_packing_sample_corpus_preserves_all_tokens_with_low_padding(spark, snapshot):
    docs = read_corpus_table(snapshot, "documents")
    ids_by_doc = {
        doc["doc_id"]: np.array([*ids, 2], "<u4")
        for doc, ids in zip(docs, expected_token_ids(doc["text"] for doc in docs))
    }
    sequences = defaultdict(list)
    for piece in packed_documents(spark, snapshot).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequences[piece.sequence_id].append(piece)
    lengths = []
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets
        lengths.append(end)
    assert max(lengths) <= 4096 and sum(lengths) == sum(
        map(len, ids_by_doc.values())
    ) > 0.97 * 4096 * len(lengths)
