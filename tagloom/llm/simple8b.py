"""Vectorized Simple-8b encoding (Anh and Moffat, 2010) of token ids.

The top 4 bits of a 64-bit word select how many ids are packed into its other 60 bits. An id that does
not fit in 60 bits, such as the label mask -100, is stored as an escape word that indexes a separate array.
No word spans two blocks of ``BLOCK_IDS`` ids, so decoding can start at any block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tagloom.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024

# Ids per word, by selector. Selector 0 is the escape, and the last encodes a run of zeros.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
_ESCAPE = 0
_PAYLOAD_BITS = 60


class EncodedBlocks(NamedTuple):
    """Encoded token ids. Block ``i`` is ``words[block_offsets[i] : block_offsets[i + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode integers greedily, packing as many consecutive ids as fit into each word."""
    values = ids.astype(np.uint64)
    best_selectors = _densest_selectors(ids if ids.dtype.kind == "u" else values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]

    escape_positions = starts[selectors == _ESCAPE]
    escapes = values[escape_positions].view(np.int64)
    values[escape_positions] = np.arange(len(escape_positions))

    words = selectors.astype("<u8") << _PAYLOAD_BITS
    for word_idx, count, bits in _iter_selector_layouts(selectors):
        id_offsets = starts[word_idx]
        payload = values[id_offsets]
        for slot in range(1, count):
            payload |= values[slot:][id_offsets] << slot * bits
        words[word_idx] |= payload
    return EncodedBlocks(
        words, np.append(np.flatnonzero(starts % BLOCK_IDS == 0), len(words)), escapes
    )


def decode(
    encoded: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that contain them."""
    first_block, n_skipped = divmod(start, BLOCK_IDS)
    end_block = -1 if stop is None else -(-stop // BLOCK_IDS)
    words = encoded.words[
        encoded.block_offsets[first_block] : encoded.block_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])

    ids = np.empty(offsets[-1], np.int64)
    for word_idx, count, bits in _iter_selector_layouts(selectors):
        id_offsets = offsets[word_idx]
        payload = words[word_idx].view(np.int64)
        for slot in range(count):
            ids[slot:][id_offsets] = (payload >> slot * bits) & ((1 << bits) - 1)
    escape_positions = offsets[:-1][selectors == _ESCAPE]
    ids[escape_positions] = encoded.escapes[ids[escape_positions]]
    return ids[n_skipped:] if stop is None else ids[n_skipped:][: stop - start]


def _iter_selector_layouts(selectors: np.ndarray):
    """Yield the word indices, ids per word and bits per id for each selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        count = int(COUNTS[selector])
        yield np.flatnonzero(selectors == selector), count, _PAYLOAD_BITS // count


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position.

    Whenever a selector fits, so do all lower ones, so counting those that fit gives the densest.
    """
    remaining_in_block = np.resize(
        np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(values)
    )
    selectors = np.zeros(len(values), np.uint8)
    window_max, window_size = values, 1
    for count in COUNTS[1:].tolist():
        if count > window_size:
            window_max = np.maximum(
                window_max[: window_size - count], window_max[count - window_size :]
            )
            window_size = count
        fits = (window_max < 1 << _PAYLOAD_BITS // count) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] += fits
    return selectors


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing through all blocks at once, one word per step."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
