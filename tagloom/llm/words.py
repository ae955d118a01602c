"""Vectorized word splitting and n-gram hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)

ASCII_SPACES = " \t\n\v\f\r"

# Matches a character of a script written without spaces (treated as a word), or any non-ASCII separator.
_WORD_BREAKS = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{N}\p{M}\x00-\x7f]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_lookup(characters: str, non_ascii: bool = False) -> bytes:
    """Build an ``is_in`` lookup table matching the given ASCII characters and, optionally, all non-ASCII bytes."""
    return bytes(
        chr(byte) in characters if byte < 128 else non_ascii for byte in range(256)
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_in(data: np.ndarray, table: bytes) -> np.ndarray:
    return translate(data, table).view(bool)


SPACE = build_byte_lookup(ASCII_SPACES)
ALPHANUMERIC = build_byte_lookup(string.ascii_letters + string.digits, non_ascii=True)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, appending a newline to each. Nulls are treated as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    return get_bytes_and_offsets(pc.binary_join_element_wise(texts, "", "\n"))


def fold(texts: pa.Array) -> pa.Array:
    """Case-fold the texts and normalize word breaks, so every remaining non-ASCII character is part of a word."""
    lower = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lower, _WORD_BREAKS, r" \1 ")


class Words(NamedTuple):
    """Word spans. Word ``i`` is ``data[starts[i] : ends[i]]``; ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace, without normalization."""
        data, offsets = text_bytes(texts)
        return cls.of_runs(data, offsets, ~is_in(data, SPACE))

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split the texts into case-folded alphanumeric words."""
        data, offsets = text_bytes(fold(texts))
        return cls.of_runs(data, offsets, is_in(data, ALPHANUMERIC))

    @classmethod
    def of_runs(
        cls, data: np.ndarray, byte_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> Words:
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, byte_offsets))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_word_idx] += reduce_segments(
            np.add, extra_hashes, lengths_to_offsets(n_extra_chunks)
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids, which are collision-free within this batch."""
        lengths = self.ends - self.starts
        word_bytes = binary_array(
            self.data[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )
        return word_bytes.dictionary_encode().indices.to_numpy()


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    combined = hashes[:count].copy()
    for shift in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)
