"""Span-level language identification for mixed-language text.

Each word's script narrows down its candidate languages. Each candidate scores the word with a byte n-gram model, and
Viterbi decoding with a language switch penalty turns the scores into spans.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.llm.arrays import lengths_to_offsets, concat_ranges, reduce_rows
from lakedeps.llm.batches import (
    CHUNK_BYTES,
    with_text_features,
    iter_chunks,
    map_batches,
    build_struct_lists,
)
from lakedeps.llm.viterbi import viterbi_spans
from lakedeps.llm.words import Words, code_points, split_lowercase_words

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Unicode blocks of the major scripts, as inclusive code point ranges. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_FIRST_POINTS, _LAST_POINTS, _RANGE_SCRIPTS = np.array(
    sorted(
        (*block, script)
        for script, blocks in enumerate(SCRIPT_RANGES.values())
        for block in blocks
    )
).T
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
_MIN_SCRIPT_SHARE = 0.01

# Predict each byte from the previous three, using counts in a fixed-size hash table. Shorter contexts act as the prior.
_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_PRIOR_STRENGTH = 8

# Scores are quantized to multiples of _QUANTIZATION_STEP nats. A single word, such as a name, can penalize a candidate
# by at most _WORD_LIMIT nats.
_QUANTIZATION_STEP = 1 / 64
_WORD_LIMIT = 8
_EXCLUDED_SCORE = -(1 << 24)


class LanguageModel(NamedTuple):
    """Languages by descending frequency, with ``counts[bucket, language]`` and a ``writes[script, language]`` mask."""

    languages: list[str]
    counts: np.ndarray
    byte_totals: np.ndarray
    writes: np.ndarray


def fit_languages(
    docs: DataFrame, documents_per_language: int = 10_000
) -> LanguageModel:
    """Fit a language identification model on the ``text`` of documents with a non-null ``lang``.

    Languages exceeding ``documents_per_language`` are downsampled to roughly that size by hashing ``doc_id``.
    The model uses 1 MB per language regardless of corpus size. Raises ``ValueError`` for more than 512 languages.
    """
    doc_counts = docs.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    doc_counts = doc_counts.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")
    languages = [language for language, _ in doc_counts]
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    sample_key = F.pmod(
        F.xxhash64("doc_id"),
        F.get(
            F.lit([count for _, count in doc_counts]).cast("array<bigint>"),
            language_idx,
        ),
    )
    sample = docs.filter(sample_key < documents_per_language).select(
        "text", language_idx.alias("language")
    )

    partial_counts = map_batches(
        sample, _count_features, "language INT, feature INT, count DOUBLE"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    feature_counts = np.zeros((_NUM_BUCKETS + _NUM_SCRIPTS, len(languages)), np.float32)
    feature_counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = (
        totals["count"].to_numpy()
    )
    ngram_counts = feature_counts[:_NUM_BUCKETS]
    script_counts = feature_counts[_NUM_BUCKETS:]
    byte_totals = (ngram_counts.sum(axis=0, dtype=float) / _NGRAM_ORDER).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        ngram_counts,
        byte_totals,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add the dominant language of each row's full ``text`` as ``lang_pred``, with ``lang_score`` and ``lang_spans``.

    Each span has a ``lang`` and zero-based ``start`` and ``end`` character offsets. Starting a new span costs
    ``switch_penalty`` nats. Spans in an unknown script, or that no language scores above chance, are labeled ``und``.
    The score, from 0 to 1, is the expected fraction of letter bytes in the dominant language. Ties go to the more
    frequent language.

    Null texts and texts without letters get ``und``, a score of 0 and no spans. A model with no languages gives every
    text ``und`` and a score of 0, but still emits spans. Existing columns are preserved unless they share a name with
    an output column.
    """
    language_codes = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> list:
        words = split_lowercase_words(texts, digits=False)
        candidates, scores = _word_scores(model, words)
        span_offsets, labels = viterbi_spans(
            scores, words.offsets, round(switch_penalty / _QUANTIZATION_STEP)
        )
        span_scores = (
            reduce_rows(scores.astype(np.int64), span_offsets) * _QUANTIZATION_STEP
        )
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        span_bytes = reduce_rows(words.ends - words.starts, span_offsets)
        expected_bytes = likelihoods * (span_bytes / likelihoods.sum(axis=1))[:, None]

        text_span_offsets = np.searchsorted(span_offsets, words.offsets)
        letter_bytes = reduce_rows(span_bytes, text_span_offsets)
        shares = np.zeros((len(texts), len(language_codes)))
        shares[:, candidates[:-1]] = (
            reduce_rows(expected_bytes, text_span_offsets)[:, :-1]
            / np.maximum(letter_bytes, 1)[:, None]
        )
        start, end = words.character_spans(span_offsets[:-1], span_offsets[1:] - 1)
        rows = np.repeat(np.arange(len(texts)), np.diff(text_span_offsets))
        return [
            language_codes[np.where(letter_bytes > 0, shares.argmax(axis=1), -1)],
            np.minimum(shares.max(axis=1), 1),
            build_struct_lists(
                rows,
                len(texts),
                lang=pa.array(language_codes[candidates[labels]], pa.string()),
                start=start,
                end=end,
            ),
        ]

    feature_schema = "lang_pred STRING, lang_score DOUBLE, lang_spans ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"
    return with_text_features(
        docs,
        predict_batch,
        feature_schema,
        min(CHUNK_BYTES, 8 * CHUNK_BYTES // len(language_codes)),
    )


def _word_scores(model: LanguageModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate language indices and ``scores[word, candidate]``.

    Candidates are the languages that use any script found in the chunk, followed by ``und``.
    """
    word_codes, _, unique_indices = words.distinct()
    script_mask = model.writes[_detect_scripts(words, unique_indices)]
    candidates = np.flatnonzero(script_mask.any(axis=0))
    buckets_by_order, offsets = _byte_ngrams(words, unique_indices)

    probs = np.float32(1 / 256)
    context_counts = model.byte_totals[candidates]
    for buckets in buckets_by_order:
        counts = model.counts.take(buckets, axis=0)[:, candidates]
        probs = (np.minimum(counts, context_counts) + _PRIOR_STRENGTH * probs) / (
            context_counts + _PRIOR_STRENGTH
        )
        context_counts = np.roll(counts, 1, axis=0)
    probs[
        concat_ranges(offsets[:-1], np.full(len(unique_indices), _NGRAM_ORDER - 1))
    ] = 1
    log_probs = np.where(
        script_mask[:, candidates],
        reduce_rows(np.log(probs).astype(float), offsets),
        -np.inf,
    )
    scores = np.column_stack(
        [log_probs, (np.diff(offsets) - _NGRAM_ORDER + 1) * np.log(1 / 256)]
    )
    clipped_scores = np.maximum(
        scores - scores.max(axis=1, keepdims=True), -_WORD_LIMIT
    )
    scores = np.where(
        np.isfinite(scores),
        np.rint(clipped_scores / _QUANTIZATION_STEP),
        _EXCLUDED_SCORE,
    ).astype(np.int32)
    return np.append(candidates, len(model.languages)), scores.take(word_codes, axis=0)


def _detect_scripts(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return the script index of each selected word, based on its first letter."""
    first_code_points = code_points(words.data, words.starts[word_indices])
    block_idx = np.searchsorted(_FIRST_POINTS, first_code_points, "right") - 1
    return np.where(
        first_code_points <= _LAST_POINTS[block_idx],
        _RANGE_SCRIPTS[block_idx],
        _NUM_SCRIPTS - 1,
    )


def _byte_ngrams(
    words: Words, word_indices: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets, per order, of the n-grams ending at each byte of the selected words, and word offsets.

    Each word is padded with the bytes 1, 2, 3 on the left and 0 on the right.
    """
    lengths = words.ends[word_indices] - words.starts[word_indices]
    offsets = lengths_to_offsets(lengths + _NGRAM_ORDER)
    padded = np.zeros(offsets[-1], np.uint32)
    padded[concat_ranges(offsets[:-1] + _NGRAM_ORDER - 1, lengths)] = words.data[
        concat_ranges(words.starts[word_indices], lengths)
    ]
    for position in range(_NGRAM_ORDER - 1):
        padded[offsets[:-1] + position] = position + 1
    hashes = np.ones(len(padded), np.uint32)
    buckets_by_order = []
    for _ in range(_NGRAM_ORDER):
        hashes = (np.roll(hashes ^ hashes >> np.uint32(15), 1) + padded) * np.uint32(
            0x9E3779B1
        )
        buckets_by_order.append(
            (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.int64)
        )
    return buckets_by_order, offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one task's feature counts per language: n-gram bucket counts, followed by word counts per script."""
    counts_by_language: dict[int, np.ndarray] = {}
    for chunk in iter_chunks(batches, 4 * CHUNK_BYTES):
        for language in pc.unique(chunk["language"]).to_pylist():
            words = split_lowercase_words(
                chunk["text"].filter(pc.equal(chunk["language"], language)),
                digits=False,
            )
            word_codes, _, unique_indices = words.distinct()
            frequencies = np.bincount(word_codes)
            buckets_by_order, offsets = _byte_ngrams(words, unique_indices)
            counts = counts_by_language.setdefault(
                language, np.zeros(_NUM_BUCKETS + _NUM_SCRIPTS, np.float32)
            )
            for buckets in buckets_by_order:
                counts[:_NUM_BUCKETS] += np.bincount(
                    buckets, np.repeat(frequencies, np.diff(offsets)), _NUM_BUCKETS
                )
            counts[_NUM_BUCKETS:] += np.bincount(
                _detect_scripts(words, unique_indices), frequencies, _NUM_SCRIPTS
            )
    for language, counts in counts_by_language.items():
        features = np.flatnonzero(counts).astype(np.int32)
        columns = [
            np.full(len(features), language, np.int32),
            features,
            counts[features].astype(float),
        ]
        yield pa.record_batch(columns, names=["language", "feature", "count"])
