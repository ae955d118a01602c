"""MinHash signatures, sequential Bayesian candidate pruning, and exact Jaccard verification.

These are the steps of ``near_dedup`` that run inside tasks. The pruning is BayesLSH-Lite (Satuluri
and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_starts,
)
from tagloom.llm.words import Words, ngram_hashes

# Signatures store 16 bits per MinHash value. Collisions only make pruning more conservative.
HASH_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection with MinHash LSH.

    Documents are near-duplicates when their shingle sets have a Jaccard similarity of at least
    ``threshold``. LSH generates candidate pairs using ``bands`` bands of ``band_hashes`` hashes each.
    Signatures are compared in batches of ``batch_hashes``, and a pair is pruned once its posterior
    probability of reaching the threshold falls below the batch's share of ``miss_probability``.

    Each task compares two blocks, each limited to roughly ``block_documents`` documents or
    ``block_shingles`` shingles. These limits and ``max_pivot_passes`` affect only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 500_000
    max_pivot_passes: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.miss_probability < 1):
            raise ValueError(
                "threshold must be in (0, 1] and miss_probability in [0, 1)"
            )
        if min(self.shingle_words, self.bands, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError("shingles, bands and batches cannot be empty")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def band_miss_probability(self) -> float:
        """Probability that a pair at the threshold shares no band. Drops quickly at higher similarity."""
        return (1 - self.threshold**self.band_hashes) ** self.bands

    @cached_property
    def min_matches(self) -> dict[int, int]:
        """Minimum matches required to keep a pair, keyed by the number of hashes compared so far.

        Under a uniform prior, ``m`` matches in ``n`` give a Beta posterior, whose mass above the
        threshold equals the binomial CDF at ``m`` for ``n + 1`` trials with ``p = threshold``.
        """
        batch_ends = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        p, required_matches = self._exact_threshold, {}
        for n in batch_ends:
            pmf = (
                math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
            )
            required_matches[n] = sum(
                cdf < self.miss_probability / len(batch_ends) for cdf in accumulate(pmf)
            )
        return required_matches

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        return (
            intersection * self._exact_threshold.denominator
            >= union * self._exact_threshold.numerator
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def sketch(texts: pa.Array, settings: NearDuplicateSettings) -> pa.StructArray:
    """Compute the distinct shingle count (``n_shingles``) and MinHash ``signature`` of each text."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    hashes, starts, offsets = _shingle_starts(
        words.hashes(), words.offsets, settings.shingle_words
    )
    shingles, offsets = _distinct_per_segment(
        ngram_hashes(hashes, settings.shingle_words)[starts], offsets
    )

    keys = (shingles >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(keys)
    minima = np.empty((len(texts), settings.n_hashes), np.uint64)
    multipliers = (
        mix64(np.arange(1, settings.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for column, multiplier in enumerate(multipliers):
        minima[:, column] = reduce_segments(
            np.minimum, np.multiply(keys, multiplier, out=permuted), offsets
        )
    signatures = binary_array(
        mix64(minima).astype(HASH_TYPE).ravel(),
        np.arange(len(texts) + 1) * settings.n_hashes,
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), signatures], ["n_shingles", "signature"]
    )


def prune_candidate_pairs(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Prune a tile's candidate pairs and return the documents in the remaining pairs.

    A pair consists of a ``left`` and a ``right`` document from different connected components. Each
    left document lists its candidates in ``partners``. Pairs that also share a band earlier than the
    tile's ``band`` are skipped, since they are compared in that band.
    """
    roots, sizes, is_left, is_right = (
        tile[name].to_numpy() for name in ("root", "n_shingles", "left", "right")
    )
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), HASH_TYPE
    ).reshape(len(tile), -1)

    is_pair = is_left[:, None] & is_right & (roots[:, None] != roots)
    left, right = np.nonzero(
        np.triu(is_pair) if (is_left & is_right).all() else is_pair
    )
    size_mask = settings.reaches_threshold(
        np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    )
    left, right = left[size_mask], right[size_mask]

    matches = np.zeros(len(left), np.int64)
    n_compared = 0
    for batch_end, required_matches in settings.min_matches.items():
        batch = signatures[:, n_compared:batch_end]
        n_compared = batch_end
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        is_candidate = matches >= required_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]

    for band in range(tile["band"][0].as_py()):
        hashes = signatures[:, band * settings.band_hashes :][:, : settings.band_hashes]
        band_differs = (hashes[left] != hashes[right]).any(axis=1)
        left = left[band_differs]
        right = right[band_differs]

    partners = list_array(
        tile["node"].to_numpy()[right], np.searchsorted(left, np.arange(len(tile) + 1))
    )
    return (
        tile.select(["tile", "node", "root"])
        .append_column("partners", partners)
        .take(np.union1d(left, right))
    )


def verify_candidate_pairs(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return edges between components.

    Candidates come from ``prune_candidate_pairs``. Shingles are compared by their words, not by hashes.
    Pairs already connected by earlier edges are skipped, so a tile yields fewer edges than documents.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    shingles, offsets = _build_exact_shingle_sets(
        tile["text"].combine_chunks(), settings.shingle_words
    )
    sizes = np.diff(offsets)
    last_doc_by_shingle = np.full(shingles.max() + 1, -1)

    edges = []
    for doc, partners in enumerate(tile["partners"].to_numpy()):
        candidates = np.searchsorted(nodes, partners)
        candidates = candidates[roots[candidates] != roots[doc]]
        if len(candidates):
            last_doc_by_shingle[shingles[offsets[doc] : offsets[doc + 1]]] = doc
            is_shared = (
                last_doc_by_shingle[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == doc
            )
            n_shared = reduce_segments(
                np.add, is_shared, lengths_to_offsets(sizes[candidates]), np.int64
            )
            duplicates = candidates[
                settings.reaches_threshold(
                    n_shared, sizes[doc] + sizes[candidates] - n_shared
                )
            ]
            for root in set(roots[duplicates].tolist()):
                edges.append(sorted((root, roots[doc])))
                roots[roots == root] = roots[doc]
    smaller, larger = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": larger, "root": smaller})


def _shingle_starts(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded words, shingle start indices and per-text shingle offsets.

    Non-empty texts shorter than ``size`` words are zero-padded to form one shingle.
    """
    n_words = np.diff(offsets)
    pad_lengths = np.where(n_words > 0, np.maximum(size - n_words, 0), 0)
    counts = np.maximum(n_words + pad_lengths - size + 1, 0)
    padded = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    return (
        padded,
        concat_ranges(lengths_to_offsets(n_words + pad_lengths)[:-1], counts),
        lengths_to_offsets(counts),
    )


def _distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values and the new offsets. Sorts segments of ``values`` in place."""
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = run_starts(values) | run_starts(offsets_to_segment_ids(offsets))
    return values[is_first], lengths_to_offsets(is_first)[offsets]


def _build_exact_shingle_sets(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_ids, starts, offsets = _shingle_starts(
        words.numbers() + 1, words.offsets, size
    )
    shingle_word_ids = np.lib.stride_tricks.sliding_window_view(word_ids, size)[
        starts
    ].ravel()
    shingles = (
        binary_array(shingle_word_ids, np.arange(len(starts) + 1) * size)
        .dictionary_encode()
        .indices
    )
    return _distinct_per_segment(shingles.to_numpy().copy(), offsets)
