"""Tokenize, shingle and hash a batch of texts directly on its UTF-8 bytes, without creating Python strings."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lakedeps.llm.arrays import (
    distinct_in_rows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)
_PADDING = np.zeros(8, np.uint8)


class Words(NamedTuple):
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        lengths = (
            self.ends - self.starts
            if prefix is None
            else np.minimum(self.ends - self.starts, prefix)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += reduce_rows(
            mix64(blocks ^ mix64(byte_offsets)), lengths_to_offsets(extra_block_counts)
        )
        return hashes + lengths.view(np.uint64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Factorize the words: return each word's code, the distinct hashes and the index of one occurrence of each."""
        codes, hashes = pd.factorize(self.hashes())
        occurrences = np.empty(len(hashes), np.int64)
        occurrences[codes] = np.arange(len(codes))
        return codes, hashes, occurrences

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], lengths)]
        return pa.LargeStringArray.from_buffers(
            len(lengths),
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(word_bytes),
        )

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets, within its text, of each span from word ``first`` to ``last``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_idx = np.searchsorted(self.offsets, first, "right") - 1
        byte_offsets = np.stack(
            [self.text_starts[text_idx], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct hashes of each text's ``width``-word shingles, and their offsets.

        A text with fewer than ``width`` words yields a single shingle, and a text without words yields none.
        """
        word_counts = np.diff(self.offsets)
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            len(self.starts) + (width - 1) * (len(word_counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = self.hashes()
        rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= _SHINGLE_BASE
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return distinct_in_rows(
            mix64(rolling_hashes[concat_ranges(padded_starts, shingle_counts)]),
            lengths_to_offsets(shingle_counts),
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)


def split_on_whitespace(texts: pa.Array, detached: bytes = b"") -> Words:
    """Tokenize texts on ASCII whitespace. A null text yields no words.

    Each of the ``detached`` characters starts a new word when it follows an ASCII letter.
    """
    data, text_offsets = utf8_bytes(texts)
    detached_idx = np.flatnonzero(
        reduce(np.logical_or, (data == byte for byte in detached), False)
    )
    return _words_from_mask(
        data,
        text_offsets,
        ~is_space(data),
        detached_idx[(data[detached_idx - 1] | 0x20) - np.uint8(ord("a")) < 26],
    )


def split_lowercase_words(texts: pa.Array, *, digits: bool = True) -> Words:
    """Lowercase texts and tokenize them into runs of letters, including digits if ``digits`` is set.

    Combining marks stay attached to the preceding letter.
    """
    data, text_offsets = utf8_bytes(pc.utf8_lower(texts))
    word_mask = data - np.uint8(ord("a")) < 26
    if digits:
        word_mask |= data - np.uint8(ord("0")) < 10
    lead_idx = np.flatnonzero(data >= 0xC0)
    codes, unique_code_points = pd.factorize(code_points(data, lead_idx))
    characters = pa.array(map(chr, unique_code_points.tolist()), pa.string())
    is_base, is_mark = (
        pc.match_substring_regex(characters, pattern).to_numpy(zero_copy_only=False)[
            codes
        ]
        for pattern in (r"[\pL\pN]" if digits else r"\pL", r"\pM")
    )
    base_idx = lead_idx[is_base]
    mark_idx = lead_idx[is_mark]
    word_mask[concat_ranges(base_idx, _utf8_char_lengths(data[base_idx]))] = True
    if len(mark_idx):
        byte_offsets = concat_ranges(mark_idx, _utf8_char_lengths(data[mark_idx]))
        is_text_start = np.isin(byte_offsets, text_offsets)
        is_run_start = is_text_start | (np.diff(byte_offsets, prepend=-2) > 1)
        word_mask[byte_offsets] = (word_mask[byte_offsets - 1] & ~is_text_start)[
            is_run_start
        ][np.cumsum(is_run_start) - 1]
    return _words_from_mask(data, text_offsets, word_mask)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, padded with eight zero bytes, and the offsets of the texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.concatenate(
            [np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], _PADDING]
        ),
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the code points that start at ``offsets`` in padded UTF-8 bytes."""
    char_lengths = _utf8_char_lengths(data[offsets])
    decoded = (
        data[offsets] & np.array([0, 0x7F, 0x1F, 0x0F, 0x07], np.int32)[char_lengths]
    )
    for byte_idx in range(1, char_lengths.max(initial=0)):
        decoded = np.where(
            char_lengths > byte_idx,
            decoded << 6 | data[offsets + byte_idx] & 0x3F,
            decoded,
        )
    return decoded


def _utf8_char_lengths(lead_bytes: np.ndarray) -> np.ndarray:
    return (
        1
        + (lead_bytes >= 0xC0).astype(np.int64)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )


def _words_from_mask(
    data: np.ndarray,
    text_offsets: np.ndarray,
    word_mask: np.ndarray,
    split_offsets: np.ndarray | int = 0,
) -> Words:
    word_mask = word_mask[: text_offsets[-1]]
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = continues_word[split_offsets] = False
    starts = np.flatnonzero(word_mask > continues_word[:-1])
    ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
    return Words(
        data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets[:-1]
    )
