"""Test the vectorized kernels against plain Python reference implementations on generated input."""

from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lakedeps.llm import viterbi
from lakedeps.llm.batches import iter_chunks
from lakedeps.llm.segments import Excursions, maximal_segments
from lakedeps.llm.words import split_lowercase_words, split_on_whitespace
from tests.llm.corpus import ascii_words, shingles

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x00\xa0abZ9.é́ß漢😀", max_size=30),
    min_size=1,
    max_size=6,
)
SCORE_ROWS = st.lists(st.lists(st.integers(-4, 4), max_size=12), min_size=1, max_size=4)
hypothesis_settings = settings(deadline=None, max_examples=200, database=None)


def decode_words(words) -> list[list[str]]:
    strings = words.strings(np.arange(len(words.starts))).to_pylist()
    return [strings[start:end] for start, end in pairwise(words.offsets)]


def flatten_with_offsets(rows) -> tuple[np.ndarray, np.ndarray]:
    return np.array([value for row in rows for value in row], np.int64), np.cumsum(
        [0, *map(len, rows)]
    )


@hypothesis_settings
@given(TEXTS)
def test_words_are_split_on_whitespace_and_hashed_by_content(texts):
    words = split_on_whitespace(pa.array(["sliced off", *texts]).slice(1))
    assert decode_words(words) == [
        regex.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    pairs = set(zip(sum(decode_words(words), []), words.hashes()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@hypothesis_settings
@given(TEXTS)
def test_lowercased_words_report_character_spans(texts):
    words = split_lowercase_words(pa.array(texts, pa.string()))
    matches = [
        match
        for text in texts
        for match in regex.finditer(r"[\pL\pN][\pL\pN\pM]*", text or "")
    ]
    assert sum(decode_words(words), []) == [match[0].lower() for match in matches]
    indices = np.arange(len(matches))
    assert list(zip(*words.character_spans(indices, indices))) == [
        match.span() for match in matches
    ]


@hypothesis_settings
@given(st.lists(st.text("ab ", max_size=25), min_size=2, max_size=5), st.integers(1, 4))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, offsets = split_on_whitespace(pa.array(texts)).shingle_sets(width)
    sets = [
        (hashes[a:b], shingles(ascii_words(text), width))
        for text, (a, b) in zip(texts, pairwise(offsets))
    ]
    assert all(len(hashed) == len(expected) for hashed, expected in sets)
    assert all(
        len(set(a) & set(b)) == len(x & y) for (a, x), (b, y) in combinations(sets, 2)
    )


def test_chunks_split_at_row_boundaries():
    texts = ["a" * 6, None, "b" * 50, "", "c" * 6, "d" * 6]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3


def brute_force_maximal_segments(scores: list[int]) -> list[tuple[int, int]]:
    """Return the segments that outscore all their proper subsegments and are not contained in another such segment."""
    prefix_sums = list(accumulate(scores, initial=0))
    candidates = [
        (a, b)
        for a, b in combinations(range(len(prefix_sums)), 2)
        if prefix_sums[a] < min(prefix_sums[a + 1 : b + 1])
        and prefix_sums[b] > max(prefix_sums[a:b])
    ]
    return [
        (a, b)
        for a, b in candidates
        if sum(c <= a and b <= d for c, d in candidates) == 1
    ]


@hypothesis_settings
@given(SCORE_ROWS, st.integers(0, 6))
def test_finds_all_maximal_segments_meeting_min_score(rows, min_score):
    for row in rows:
        assert list(
            maximal_segments(list(accumulate(row, initial=0)))
        ) == brute_force_maximal_segments(row)
    scores, offsets = flatten_with_offsets(rows)
    expected = [
        (row_index, offsets[row_index] + a, offsets[row_index] + b - 1, sum(row[a:b]))
        for row_index, row in enumerate(rows)
        for a, b in brute_force_maximal_segments(row)
    ]
    excursions = Excursions(scores, offsets)
    assert list(zip(*excursions.segments(np.full(len(rows), min_score)))) == [
        row for row in expected if row[3] >= min_score
    ]
    assert list(excursions.best) == [
        max([0, *(s[3] for s in expected if s[0] == row)]) for row in range(len(rows))
    ]


@pytest.mark.parametrize("penalty", [0, 3, 40, 5_000])
def test_vectorized_viterbi_matches_best_score_of_sequential_recurrence(penalty):
    lengths = [0, 1, 700, 128, 0, 3, 1_000, 0]
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(penalty).integers(
        -9, 1, (offsets[-1], 3), dtype=np.int32
    )
    bounds, labels = viterbi.viterbi_spans(scores, offsets, penalty)
    assert set(offsets) <= set(bounds)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(3, int)
        for step_scores in scores[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        span_scores = [
            scores[a:b, label].sum()
            for (a, b), label in zip(pairwise(bounds), labels)
            if start <= a < end
        ]
        assert (
            sum(span_scores) - penalty * max(len(span_scores) - 1, 0)
            == best_scores.max()
        )
