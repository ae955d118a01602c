"""Encode texts as token ids, at a fraction of the cost of tokenizing each text individually.

A BPE tokenizer pre-tokenizes text into words and never merges across word boundaries. Since words
repeat in a corpus, texts are split at those boundaries and each distinct word is tokenized once.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagloom.llm.arrays import binary_array, get_bytes_and_offsets
from tagloom.llm.words import SPACE, build_byte_lookup, is_in

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32

_LETTER = build_byte_lookup(string.ascii_letters)
_PUNCTUATION = build_byte_lookup(".,;:!?")
# Bytes that never start a whitespace character in UTF-8.
_NON_WHITESPACE = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]+")
_PROBE_TEXT = "It's a  testCase, isn't it?\n\nYes.\nNo: www.a.com; 12 345\t(x) ÉTÉ  é. \r\n  end!!\nof the "


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, word_starts: bytes
) -> np.ndarray:
    """Return split offsets: between texts, before a space followed by a ``word_starts`` byte, and before punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_in(data, SPACE)[:-1] & is_in(data, word_starts)[1:]
    # Never split a text's trailing whitespace, regardless of how the next text starts.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_in(data, _LETTER)[:-1] & is_in(data, _PUNCTUATION)[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer and its end-of-document token id.

    Broadcast the encoder so that each worker reuses its bounded word cache across tasks.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition = definition
        self.end_id = end_id
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> TextEncoder:
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )

    def __reduce__(self):
        return type(self), (self.definition, self.end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text. Nulls are treated as empty."""
        ids, offsets = (
            self._encode_by_word if self.splits_at_words else self._encode_whole
        )(texts.fill_null(""))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether per-word and whole-text encoding agree on a probe text. If not, texts are tokenized whole."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT + " x ".join([_LATIN_LETTERS, *added_tokens])])
        return np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_starts(self) -> bytes:
        """Lookup table of the bytes that can start a word.

        Excludes the first byte of each added token, since whitespace before an added token is
        encoded like trailing whitespace.
        """
        added_first_bytes = {
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        return bytes(
            is_non_space and byte not in added_first_bytes
            for byte, is_non_space in enumerate(_NON_WHITESPACE)
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each letter, and a word's leading space, to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
                if pre_tokenizer
                else text
            )

        letter_map = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
        return {**letter_map, ord(" "): preprocess(" a").removesuffix(preprocess("a"))}

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        bounds = word_bounds(data, offsets, self._word_starts)
        words = binary_array(data, bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_offsets = get_bytes_and_offsets(
            pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        ids = list(map(self._remembered.get, words))
        for i, word in enumerate(words):
            if ids[i] is None:
                ids[i] = array(
                    "I", self._tokenize(word.decode(errors="replace"))
                ).tobytes()
                if len(word) <= _MAX_CACHED_WORD_BYTES:
                    self._remembered[word] = ids[i]
        return ids

    def _tokenize(self, word: str) -> list[int]:
        """Tokenize one word, calling the BPE model directly if it consists of plain letters.

        Most words take this fast path, where normalization and pre-tokenization would cost more
        than the model itself.
        """
        if _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    word.translate(self._spelling)
                )
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids
