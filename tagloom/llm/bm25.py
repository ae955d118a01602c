"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tagloom.llm.arrays import (
    index_in,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    sorted_distinct,
)

_K1, _B = 1.2, 0.75
_COMMON_TERMS = 128
_BOUNDS_PER_BATCH = 1 << 16
_EPSILON = 1e-9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bm25Index:
    """An inverted index over entries, each an array of word hashes.

    A query is a set of terms. Its BM25 score for an entry is normalized by the entry's self-score,
    so one threshold works for all entries and a query containing all of an entry's terms scores 1.

    Posting lists are concatenated in ``postings``, encoded as ``term * n_slots + entry``. All lists
    share the same block boundaries, and each block stores its maximum impact.
    """

    def __init__(self, entries: Sequence[np.ndarray], block_entries: int = 4) -> None:
        lengths = np.array([len(entry) for entry in entries])
        self.block_entries = block_entries
        self.n_blocks = -(-len(entries) // block_entries)
        self.n_slots = self.n_blocks * block_entries

        words = np.concatenate(entries)
        vocabulary, counts = np.unique(words, return_counts=True)
        self.vocabulary = vocabulary[np.argsort(-counts, kind="stable")]
        keys = self.term_numbers(words) * self.n_slots + offsets_to_segment_ids(
            lengths_to_offsets(lengths)
        )
        postings, tf = np.unique(keys, return_counts=True)
        term, entry = np.divmod(postings, self.n_slots)

        idf = np.log((len(entries) + 1) / (np.bincount(term) + 0.5))
        impacts = (
            idf[term]
            * tf
            / (tf + _K1 * (1 - _B + _B * lengths[entry] / lengths.mean()))
        )
        self.impacts = impacts / np.bincount(entry, impacts)[entry]
        self.postings = np.append(postings, np.iinfo(np.int64).max)

        block_starts = np.flatnonzero(run_starts(postings // block_entries))
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_number = entry[block_starts] // block_entries
        self.block_offsets = lengths_to_offsets(np.bincount(term[block_starts]))
        self.ceilings = np.repeat(
            self.block_max, np.diff(block_starts, append=len(postings))
        )

        # Common terms appear in most blocks, so a dense matrix product sums their maxima faster.
        is_common = term[block_starts] < _COMMON_TERMS
        self.common_max = np.zeros((_COMMON_TERMS, self.n_blocks))
        self.common_max[term[block_starts][is_common], self.block_number[is_common]] = (
            self.block_max[is_common]
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term IDs, with -1 for out-of-vocabulary words."""
        return index_in(hashes, self.vocabulary).astype(np.int64)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Matches:
        """Return ``query, entry, score`` for all scores at or above ``threshold``, which must be positive.

        Query ``queries[i]`` contains term ``terms[i]``. The search is exact: only blocks and entries
        whose upper bound is below the threshold are pruned.
        """
        pairs = sorted_distinct(queries << 32 | terms)
        batch_size = 1 + _BOUNDS_PER_BATCH // self.n_blocks
        matches = [(pairs[:0], pairs[:0], np.zeros(0))]
        for start in range(0, queries.max(initial=-1) + 1, batch_size):
            batch = pairs[
                slice(
                    *np.searchsorted(pairs, [start << 32, (start + batch_size) << 32])
                )
            ]
            query = (batch >> 32) - start
            term = batch & 0xFFFFFFFF
            for matched_query, entry, score in self._search_live_blocks(
                query, term, threshold - _EPSILON
            ):
                matches.append((matched_query + start, entry, score))
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _block_bounds(self, query: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Compute a score upper bound per query and block by summing the query terms' block maxima."""
        n_queries = query.max(initial=0) + 1
        is_common = term < _COMMON_TERMS
        query_term_matrix = np.zeros((n_queries, _COMMON_TERMS))
        query_term_matrix[query[is_common], term[is_common]] = 1

        query, term = query[~is_common], term[~is_common]
        counts = self.block_offsets[term + 1] - self.block_offsets[term]
        blocks = concat_ranges(self.block_offsets[term], counts)
        flat_indices = (
            np.repeat(query * self.n_blocks, counts) + self.block_number[blocks]
        )
        rare_bounds = np.bincount(
            flat_indices, self.block_max[blocks], n_queries * self.n_blocks
        )
        return query_term_matrix @ self.common_max + rare_bounds.reshape(
            n_queries, self.n_blocks
        )

    def _search_live_blocks(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Scan each (query, block) pair whose upper bound reaches the threshold, all in lockstep.

        A scan has one cursor per query term. With the cursors sorted by entry, the pivot is the first
        entry at which their cumulative block maxima reach the threshold. Earlier entries cannot
        match, so the cursors skip to the pivot, which is scored. A scan ends when it has no pivot.
        """
        scan_query, block = np.nonzero(self._block_bounds(query, term) >= threshold)
        offsets = lengths_to_offsets(np.bincount(query, minlength=1))
        counts = np.diff(offsets)[scan_query]
        scan = np.repeat(np.arange(len(scan_query)), counts)
        base = term[concat_ranges(offsets[scan_query], counts)] * self.n_slots
        cursors = np.searchsorted(
            self.postings, base + block[scan] * self.block_entries
        )
        block_ends = (block + 1) * self.block_entries

        while len(
            active := np.flatnonzero(self.postings[cursors] - base < block_ends[scan])
        ):
            order = np.argsort(
                (scan * self.n_slots + self.postings[cursors] - base)[active],
                kind="stable",
            )
            scan, base, cursors = (
                values[active[order]] for values in (scan, base, cursors)
            )

            upper_bounds = np.cumsum(self.ceilings[cursors])
            upper_bounds -= (upper_bounds - self.ceilings[cursors])[
                np.searchsorted(scan, scan)
            ]
            meets_threshold = upper_bounds >= threshold
            pivots = block_ends.copy()
            np.minimum.at(
                pivots,
                scan[meets_threshold],
                (self.postings[cursors] - base)[meets_threshold],
            )

            pivot_keys = base + pivots[scan]
            cursors = np.maximum(cursors, np.searchsorted(self.postings, pivot_keys))
            on_pivot = (self.postings[cursors] == pivot_keys) & (pivots < block_ends)[
                scan
            ]
            scores = np.bincount(
                scan[on_pivot], self.impacts[cursors[on_pivot]], len(scan_query)
            )
            is_match = scores >= threshold
            yield scan_query[is_match], pivots[is_match], scores[is_match]
            cursors += on_pivot
