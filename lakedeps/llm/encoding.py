"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` vocabulary file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from lakedeps.llm.arrays import lengths_to_offsets, concat_ranges
from lakedeps.llm.words import split_on_whitespace

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 24
_WORDS_PER_CALL = 256

# ASCII and Latin-1 letters, and the trailing punctuation that is split off a word.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = b".,;:!?"

# The word cache is only used if its output matches the tokenizer's on this text.
_PROBE_TEXT = f" One two's  3,\tfour.\n\nÉ\x0b(five)\x0c6\r\nof the; a,b?!) it.'s {_LETTERS} {' '.join(_LETTERS)} "


class TextEncoder:
    """Encodes chunks of texts without adding special tokens. The vocabulary file is read on the driver.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | None = None):
        path = (
            Path(vocabulary)
            if vocabulary
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": path.read_text("utf-8")}
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and per-text offsets. Null is treated as empty."""
        # Workers reuse their copy of a broadcast value across tasks, so the word cache stored in it persists too.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            worker_state["encode"] = _build_encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encode"](texts)


def _build_encoder(tokenizer: Tokenizer):
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")
            for text in texts.tolist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(row) for row in ids])
        )

    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        cache = _WordCache(tokenizer, suffix)
        probe = pa.array(
            [_PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
        )
        if np.array_equal(cache.encode(probe)[0], encode_uncached(probe)[0]):
            return cache.encode
    return encode_uncached


class _WordCache:
    """Caches token ids per word in a fixed-size hash table, for tokenizers with an end-of-word suffix.

    Only cache misses are tokenized. Normalization and pre-tokenization take most of a tokenizer's time, so alphabetic
    words bypass both: each letter is mapped to its normalized form, and the word is passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        self._tokenizer = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        normalized_letters = (
            "".join(tokenizer.encode(letter, add_special_tokens=False).tokens)
            for letter in _LETTERS
        )
        self._respelling = {
            ord(letter): normalized.removesuffix(suffix)
            for letter, normalized in zip(_LETTERS, normalized_letters)
        }
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._spans = np.zeros((_CACHE_SLOTS, 2), np.uint32)
        self._ids = np.empty(_CACHE_IDS, np.min_scalar_type(max(vocabulary.values())))
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _CACHE_IDS:
            self._hashes[:], self._used = 0, 0
            self._ids.resize(_CACHE_IDS, refcheck=False)
        words = split_on_whitespace(texts, detached=_PUNCTUATION)
        inverse_indices, hashes, occurrences = words.distinct()
        slots = (hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)
        spans = self._spans.take(slots, axis=0).astype(np.int64)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        uncached_words = words.strings(occurrences[misses])
        is_alpha = pc.match_substring_regex(
            uncached_words, f"^[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._encode_any),
        ):
            indices = misses[mask]
            words_to_encode = (
                uncached_words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            )
            for batch_start in range(0, len(words_to_encode), _WORDS_PER_CALL):
                batch = slice(batch_start, batch_start + _WORDS_PER_CALL)
                spans[indices[batch]] = self._store(*encode(words_to_encode[batch]))
        to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
        self._hashes[slots[to_cache]], self._spans[slots[to_cache]] = (
            hashes[to_cache],
            spans[to_cache],
        )
        starts = spans[:, 0][inverse_indices]
        lengths = spans[:, 1][inverse_indices]
        return (
            self._ids[concat_ranges(starts, lengths)].astype("<u4"),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoded,) = self._bare.encode_batch_fast(
            [" ".join(words).translate(self._respelling)]
        )
        ids = np.array(encoded.ids, "<u4")
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (ids, lengths) if len(lengths) == len(words) else self._encode_any(words)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, "<u4"), np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )

    def _store(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Append the token ids of a batch of words to the buffer, and return each word's start offset and length."""
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            # Resize in place to avoid copying the buffer. This is safe because no views of it are exposed.
            self._ids.resize(offsets[-1] + _CACHE_IDS // 8, refcheck=False)
        self._ids[offsets[0] : offsets[-1]], self._used = ids, offsets[-1]
        return np.column_stack([offsets[:-1], lengths])
