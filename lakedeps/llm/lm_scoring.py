"""Language model scoring: each text's code length under context-tree weighting, with a unigram baseline."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.llm.arrays import lengths_to_offsets, concat_ranges, reduce_rows
from lakedeps.llm.context_tree import byte_probabilities
from lakedeps.llm.counts import Lookup, count_keys, sum_lookups
from lakedeps.llm.words import is_space, split_on_whitespace
from lakedeps.scratch import materialize, materialize_with_metric

_SMOOTHING = 0.1
_END_KEY = 0
_END_BYTE = ord("\n")


def score_texts(
    docs: DataFrame, is_training: Column, depth: int = 5, broadcast_keys: int = 1 << 20
) -> DataFrame:
    """Score each row's full ``text`` with byte and unigram models trained on all rows where ``is_training`` is true.

    Both models use the same tokenization: ASCII-lowercase the text, split on ASCII whitespace and append an end-of-text
    token. The byte model encodes the tokens with a space after each word and a line feed for end-of-text, and uses
    ``depth`` bytes of context. Other columns are preserved unless their names collide, and ``text`` is replaced by:

    - ``log10_probability``, ``n_bytes`` and ``bits_per_byte``, under context-tree weighting;
    - ``base_score``, the log10 probability under a unigram model with add-0.1 smoothing and one unknown token;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens).

    A null text is treated as empty, so it has one token and one byte. Duplicate rows are each counted and scored. With
    no training rows, each byte costs 8 bits. Neither model is pruned: ``broadcast_keys`` only limits the part held in
    memory.
    """
    extract_ngrams = partial(_byte_ngrams, depth=depth)
    byte_model = materialize(
        byte_probabilities(count_keys(docs, extract_ngrams, is_training), depth),
        written=True,
    )

    totals = F.array(F.zeroifnull(F.sum("marked")), F.count_if(F.col("marked") > 0))
    token_counts, (train_tokens, vocab_size) = materialize_with_metric(
        count_keys(docs, _token_keys, is_training), totals, written=True
    )
    probability = (F.col("marked") + _SMOOTHING) / (
        train_tokens + _SMOOTHING * (vocab_size + 1)
    )
    unigram_model = token_counts.withColumns(
        {
            "base_score": F.log10(probability),
            "n_known": (F.col("marked") > 0).cast("long"),
        }
    )

    lookups = [
        Lookup(_token_keys, unigram_model, ["n_known", "base_score"], "n_tokens"),
        Lookup(extract_ngrams, byte_model, ["log10_probability"], "n_bytes"),
    ]
    bits_per_byte = -F.col("log10_probability") * F.log2(F.lit(10)) / F.col("n_bytes")
    derived_columns = {
        "bits_per_byte": bits_per_byte,
        "train_tokens": F.lit(train_tokens).cast("long"),
    }
    return sum_lookups(docs, lookups, broadcast_keys).withColumns(derived_columns)


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    keys = np.insert(words.hashes() >> np.uint64(1), words.offsets[1:], _END_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))


def _byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte of the normalized texts packed with its ``depth`` preceding bytes, and per-text offsets.

    Each text is left-padded with end-of-text bytes as its initial context.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    token_lengths = words.ends - words.starts + 1
    text_lengths = reduce_rows(token_lengths, words.offsets) + 1
    padded_offsets = lengths_to_offsets(text_lengths + depth)
    space_positions = (
        np.cumsum(token_lengths) - 1 + (depth + 1) * words.text_numbers() + depth
    )
    end_byte_positions = np.append(
        concat_ranges(padded_offsets[:-1], np.full(len(text_lengths), depth)),
        padded_offsets[1:] - 1,
    )

    encoded = np.zeros(padded_offsets[-1] + 8, np.uint8)
    encoded[space_positions], encoded[end_byte_positions] = ord(" "), _END_BYTE
    encoded[encoded == 0] = words.data[~is_space(words.data)]
    is_ngram_start = np.ones(padded_offsets[-1], bool)
    is_ngram_start[
        concat_ranges(padded_offsets[1:] - depth, np.full(len(text_lengths), depth))
    ] = False
    ngrams = np.ndarray(padded_offsets[-1], "<u8", encoded, strides=1) & np.uint64(
        256 ** (depth + 1) - 1
    )
    return ngrams[is_ngram_start], lengths_to_offsets(text_lengths)
