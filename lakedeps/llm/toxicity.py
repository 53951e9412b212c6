"""Detect toxic passages using maximum-scoring segment search.

Each word's score is its log-odds ratio of occurring in a toxic versus a clean document, minus a small penalty. A linear
scan finds the maximal segments of these scores. The best segment score of a clean text follows a Gumbel distribution
whose location depends on text length (Karlin and Altschul, 1990), which gives each passage a length-adjusted p-value.
A document's score combines the surprisal of its best segment with that of all its other significant passages.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.llm.arrays import distinct_in_rows, mix64
from lakedeps.llm.batches import with_text_features, map_chunks, build_struct_lists
from lakedeps.llm.counts import FrequentKeys, count_keys
from lakedeps.llm.segments import Excursions, Segments
from lakedeps.llm.words import Words, split_lowercase_words
from lakedeps.scratch import materialize, materialize_with_metric

# Words are counted by 4-byte prefix, 6-byte prefix and full word. Each level is the prior for the next.
_STEM_LENGTHS = (4, 6, None)
# Scores are quantized to this step in nats, so their sums are exact regardless of a text's position in a chunk.
_QUANTIZATION_STEP = 1 / 1024
# The odds model word presence, so a repeat within this many words adds no evidence.
_REPEAT_WINDOW_WORDS = 16


@dataclass(frozen=True)
class WordOdds:
    """Total and toxic document frequencies for each word, and their sums for each stem."""

    counts: FrequentKeys
    toxic_share: float
    prior_strength: float
    word_cost: float

    def scan(self, words: Words, train_labels: np.ndarray | None = None) -> Excursions:
        """Score every word. If ``train_labels`` is given, exclude each text's own counts (leave-one-out)."""
        word_ids, _, occurrences = words.distinct()
        keys = _stem_keys(words, occurrences)
        own_counts = 0
        own_toxic_counts = 0
        if train_labels is not None:
            word_ids, text_word_pairs = pd.factorize(
                words.text_numbers() * len(keys) + word_ids
            )
            text_ids = text_word_pairs // len(keys)
            keys = keys[text_word_pairs % len(keys)]
            text_key_ids, _ = pd.factorize((keys + mix64(text_ids)[:, None]).ravel())
            own_counts = np.bincount(text_key_ids)[text_key_ids].reshape(keys.shape)
            own_toxic_counts = own_counts * train_labels[text_ids, None]
        key_indices = self.counts.places(keys.ravel()).reshape(keys.shape)
        toxic_counts = np.maximum(
            self.counts.columns["marked"][key_indices] - own_toxic_counts, 0
        )
        total_counts = np.maximum(
            self.counts.columns["frequency"][key_indices] - own_counts, 0
        )

        p_toxic = self.toxic_share
        # Each stem contributes only the occurrences that the next level does not count.
        for level_toxic, level_total in zip(
            -np.diff(toxic_counts, append=0).T, -np.diff(total_counts, append=0).T
        ):
            p_toxic = (level_toxic + self.prior_strength * p_toxic) / (
                level_total + self.prior_strength
            )
        scores = np.rint(
            (_logit(p_toxic) - _logit(self.toxic_share) - self.word_cost)
            / _QUANTIZATION_STEP
        ).astype(np.int64)[word_ids]
        scores[
            _find_nearby_repeats(np.flatnonzero(scores > 0), word_ids, words.offsets)
        ] = -round(self.word_cost / _QUANTIZATION_STEP)
        return Excursions(scores, words.offsets)


class Gumbel(NamedTuple):
    """A clean text of ``n`` words is expected to have ``n * exp(log_rate - decay * s)`` segments above score ``s``."""

    decay: float
    log_rate: float

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each segment score for a clean text of the given length."""
        log_expected = (
            np.log(np.maximum(lengths, 1)) + self.log_rate - self.decay * scores
        )
        clipped = np.clip(log_expected, -30, 30)
        return np.maximum(clipped - log_expected, 0) - np.log(
            -np.expm1(-np.exp(clipped))
        )

    def critical_score(self, p_value: float, lengths: np.ndarray) -> np.ndarray:
        """Return the score threshold corresponding to ``p_value`` for each text length."""
        return (
            np.log(np.maximum(lengths, 1)) + self.log_rate - np.log(-np.log1p(-p_value))
        ) / self.decay


@dataclass(frozen=True)
class PassageFinder:
    """Finds the segments that are significant at a given level."""

    odds: WordOdds
    clean_maxima: Gumbel
    significance: float

    def find(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, Segments, np.ndarray]:
        """Return the features of each text, the significant passages, and the surprisal of each passage.

        The features are an intercept, the surprisal of the best segment, and the total surprisal of all other passages,
        the last two log-scaled. A passage repeated within a text counts once.
        """
        lengths = np.diff(words.offsets)
        excursions = self.odds.scan(words, train_labels)
        passages = excursions.segments(
            self.clean_maxima.critical_score(self.significance, lengths)
            / _QUANTIZATION_STEP
        )
        surprisal = self.clean_maxima.surprise(
            passages.totals * _QUANTIZATION_STEP, lengths[passages.rows]
        )
        best = self.clean_maxima.surprise(
            excursions.best * _QUANTIZATION_STEP, lengths
        ) * (excursions.best > 0)
        _, unique_idx = np.unique(
            np.column_stack([passages.rows, passages.totals]), axis=0, return_index=True
        )
        others = np.maximum(
            np.bincount(passages.rows[unique_idx], surprisal[unique_idx], len(lengths))
            - best,
            0,
        )
        return (
            np.column_stack([np.ones(len(lengths)), np.log1p(best), np.log1p(others)]),
            passages,
            surprisal,
        )


class ToxicityModel(NamedTuple):
    """A passage finder and the logistic regression weights that map its features to toxicity log-odds."""

    finder: PassageFinder
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    training_documents: int = 50_000,
    vocabulary_size: int = 1_000_000,
    prior_strength: float = 8.0,
    word_cost: float = 0.75,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``training_documents`` labels are used, sampled by a hash of the id, and the model keeps at most the
    ``vocabulary_size`` most frequent words and stems. Each word's Dirichlet prior has a pseudo-count of
    ``prior_strength`` documents. Passages are penalized ``word_cost`` nats per word and must have a p-value of at most
    ``significance``.

    Null labels are ignored and conflicting labels resolve to toxic. With no toxic examples, every text scores about 0.
    """
    sample = materialize(
        _training_sample(docs, labels, training_documents), written=True
    )
    counts = count_keys(sample, _distinct_keys, F.col("label") == 1)
    toxic_share_expr = (F.zeroifnull(F.sum("marked")) + 1) / (
        F.zeroifnull(F.sum("frequency")) + 2
    )
    counts, toxic_share = materialize_with_metric(
        counts, toxic_share_expr, written=True
    )
    vocabulary = FrequentKeys(counts, ["frequency", "marked"], vocabulary_size)
    odds = WordOdds(vocabulary, toxic_share, prior_strength, word_cost)
    finder = PassageFinder(
        odds, _fit_gumbel(sample.where("label = 0"), odds), significance
    )
    return ToxicityModel(finder, _fit_logistic(sample, finder))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each row's full ``text``, along with all its ``toxic_passages``.

    Each passage has zero-based ``start`` and ``end`` character offsets, a ``score`` in nats and a ``p_value``. A text
    that is null or has no words gets the minimum score and no passages. Identical texts get identical results. Other
    columns are preserved, but existing ``toxicity`` and ``toxic_passages`` columns are replaced.
    """

    def score_batch(texts: pa.Array) -> list:
        words = split_lowercase_words(texts)
        features, passages, surprisal = model.finder.find(words)
        start, end = words.character_spans(passages.first, passages.last)
        fields = {
            "start": start,
            "end": end,
            "score": passages.totals * _QUANTIZATION_STEP,
            "p_value": np.exp(-surprisal),
        }
        return [
            _sigmoid(features @ model.weights),
            build_struct_lists(passages.rows, len(texts), **fields),
        ]

    passage_type = "STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE, p_value: DOUBLE>"
    return with_text_features(
        docs, score_batch, f"toxicity DOUBLE, toxic_passages ARRAY<{passage_type}>"
    )


def _training_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample ``text`` and ``label`` rows for training. Only the sampled labels are broadcast; no text is shuffled."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(
        "label IN (0, 1)"
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    candidates = (
        labels.where(sample_key < 2 * limit)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(limit)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def _stem_keys(words: Words, indices: np.ndarray) -> np.ndarray:
    selected = words._replace(starts=words.starts[indices], ends=words.ends[indices])
    hashes = [
        selected.hashes(stem_length) + np.uint64(level << 32)
        for level, stem_length in enumerate(_STEM_LENGTHS)
    ]
    return mix64(np.column_stack(hashes)) >> np.uint64(1)


def _find_nearby_repeats(
    indices: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the ``indices`` whose word also occurs in the preceding ``_REPEAT_WINDOW_WORDS`` words of its text."""
    indices = indices[np.argsort(word_ids[indices], kind="stable")]
    same_text = np.diff(np.searchsorted(offsets, indices, "right")) == 0
    return indices[1:][
        same_text
        & (np.diff(word_ids[indices]) == 0)
        & (np.diff(indices) <= _REPEAT_WINDOW_WORDS)
    ]


def _distinct_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem keys with per-text offsets, deduplicating words within each text."""
    words = split_lowercase_words(texts)
    word_ids, _, occurrences = words.distinct()
    distinct_ids, offsets = distinct_in_rows(word_ids, words.offsets)
    return _stem_keys(words, occurrences)[distinct_ids].ravel(), offsets * len(
        _STEM_LENGTHS
    )


def _fit_gumbel(clean_docs: DataFrame, odds: WordOdds) -> Gumbel:
    """Fit a Gumbel distribution to the clean texts' best scores by maximum likelihood, censoring the lower half."""

    def get_best_scores(chunk: pa.RecordBatch) -> list:
        words = split_lowercase_words(chunk["text"])
        return [
            odds.scan(words, chunk["label"].to_numpy()).best * _QUANTIZATION_STEP,
            np.diff(words.offsets),
        ]

    scores, doc_counts, word_counts = _histogram(
        map_chunks(clean_docs, get_best_scores, "score DOUBLE, weight BIGINT"),
        decimals=2,
    )
    median = (
        scores[np.searchsorted(np.cumsum(doc_counts), doc_counts.sum() / 2)]
        if len(scores)
        else 0.0
    )
    excess = np.maximum(scores - median, 0)
    # Add a one-word pseudo-observation one nat above the median to keep the fit defined on small samples.
    excess, doc_counts, word_counts = (
        np.append(excess, 1),
        np.append(doc_counts, 1),
        np.append(word_counts, 1),
    )
    num_uncensored = doc_counts[excess > 0].sum()
    decays = np.geomspace(0.01, 100, 1000)
    log_rates = np.log(
        num_uncensored
        / np.array([word_counts @ np.exp(-decay * excess) for decay in decays])
    )
    best_index = np.argmax(
        num_uncensored * (np.log(decays) + log_rates) - decays * (doc_counts @ excess)
    )
    return Gumbel(
        decays[best_index], log_rates[best_index] + decays[best_index] * median
    )


def _fit_logistic(sample: DataFrame, finder: PassageFinder) -> np.ndarray:
    """Fit the weights with Platt scaling. Its smoothed targets keep them finite when the classes are separable."""

    def extract_features(chunk: pa.RecordBatch) -> list:
        return [
            *finder.find(
                split_lowercase_words(chunk["text"]), chunk["label"].to_numpy()
            )[0].T,
            chunk["label"],
        ]

    features_df = map_chunks(
        sample,
        extract_features,
        "constant DOUBLE, best DOUBLE, others DOUBLE, weight BIGINT",
    )
    *features, doc_counts, toxic_counts = _histogram(features_df, decimals=1)
    if not toxic_counts.any():
        return np.array([-30.0, 0, 0])
    features = np.array(features)
    clean_counts = doc_counts - toxic_counts
    targets = toxic_counts * (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + 2
    ) + clean_counts / (clean_counts.sum() + 2)
    while True:
        # Newton steps that use an upper bound on the Hessian never overshoot.
        weights = np.zeros(len(features))
        inv_hessian_bound = np.linalg.pinv(features * doc_counts @ features.T / 4)
        for _ in range(5000):
            weights += inv_hessian_bound @ (
                features @ (targets - doc_counts * _sigmoid(weights @ features))
            )
        # Negative weights other than the intercept are small-sample noise, so drop those features and refit.
        unused = ~features.any(axis=1)
        has_negative_weight = np.append(False, weights[1:] < 0) & ~unused
        if not has_negative_weight.any():
            return np.where(unused, 0, weights)
        features[has_negative_weight] = 0


def _histogram(df: DataFrame, decimals: int) -> np.ndarray:
    """Bin rows by rounding all columns except ``weight``. Return the sorted bin values, row counts and weight sums."""
    bin_columns = (
        F.round(column, decimals) for column in df.columns if column != "weight"
    )
    bins = df.groupBy(*bin_columns).agg(F.count("weight"), F.sum("weight"))
    return np.array(sorted(bins.collect()), float).reshape(-1, len(bins.columns)).T


def _logit(probability):
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
