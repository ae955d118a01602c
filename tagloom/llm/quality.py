"""A k-nearest-neighbours quality classifier over latent semantic analysis (LSA) vectors.

A document's terms are its words, their shapes and lengths, and whether they repeat earlier ones.
LSA projects the term frequencies to low-dimensional vectors. Every document is compared with every
labelled vector, and its neighbours' labels are weighted by their cosine similarity.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagloom.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    mix64,
    offsets_to_segment_ids,
    run_starts,
)
from tagloom.llm.labels import labelled_sample
from tagloom.llm.tables import apply_text_udf, share, temp_column_name
from tagloom.llm.words import Words, ngram_hashes, translate

_WORD_TERMS = 512
_SHAPE_TERMS = 480
_LENGTH_TERMS = 28
_REPEAT_TERMS = 4
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _REPEAT_TERMS

_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_PHRASE_WORDS = 4
_PRODUCTS_PER_BLOCK = 1 << 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model whose size depends only on the number of training examples and dimensions."""

    center: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted fraction of positive neighbours, including all ties for the k-th."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        frequencies = term_frequencies(texts)
        latent = _normalize_rows((frequencies - self.center) @ self.projection)
        nonempty_idx = np.flatnonzero(frequencies.any(axis=1))
        kth = -min(self.n_neighbours, len(self.labels))
        for block in np.array_split(
            nonempty_idx,
            1 + len(nonempty_idx) * len(self.labels) // _PRODUCTS_PER_BLOCK,
        ):
            similarities = latent[block] @ self.vectors.T
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
            )
            doc_idx, neighbour_idx = np.nonzero(similarities >= thresholds)
            weights = similarities[doc_idx, neighbour_idx]
            total_weight = np.bincount(doc_idx, weights, len(block))
            positive_weight = np.bincount(
                doc_idx, weights * self.labels[neighbour_idx], len(block)
            )
            scores[block[total_weight > 0]] = (
                positive_weight[total_weight > 0] / total_weight[total_weight > 0]
            )
        return scores

    @classmethod
    def fit(
        cls,
        frequencies: np.ndarray,
        labels: np.ndarray,
        n_dimensions: int,
        n_neighbours: int,
    ) -> QualityModel:
        """Fit the model, weighting terms by their correlation with the label to emphasize quality over topic."""
        center = frequencies.sum(axis=0, dtype=np.float64) / max(1, len(labels))
        centered = frequencies - center
        scatter = centered.T @ centered
        weights = np.abs(labels @ centered) / np.sqrt(scatter.diagonal() + _EPSILON)
        _, eigenvectors = np.linalg.eigh(scatter * weights * weights[:, None])
        projection = weights[:, None] * eigenvectors[:, -n_dimensions:]
        return cls(
            center,
            projection,
            _normalize_rows(centered @ projection),
            labels,
            n_neighbours,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_examples: int = 10_000,
    n_dimensions: int = 32,
    n_neighbours: int = 5,
) -> QualityModel:
    """Fit on a sample of at most ``max_examples`` documents that ``labels`` marks 1 (high quality) or 0.

    Terms are counted on the executors. The driver collects only ``N_TERMS`` frequencies per example, no text.
    """

    def serialize_frequencies(texts: pa.Array) -> pa.Array:
        return binary_array(
            term_frequencies(texts).ravel(), np.arange(len(texts) + 1) * N_TERMS
        )

    sample = labelled_sample(docs, labels, column, max_examples)
    sample = (
        sample.select(
            "doc_id",
            "label",
            apply_text_udf(serialize_frequencies, "binary").alias("terms"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = (
        get_bytes_and_offsets(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_TERMS)
    )
    return QualityModel.fit(
        frequencies, sample["label"].to_numpy(), n_dimensions, n_neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1, computed over the full ``text`` without a shuffle.

    The score depends only on the text, so null ids and duplicate rows do not affect it. Text that is
    null, has no words or is similar to no example gets the fraction of positive examples; a model
    without examples returns 0.5. An existing ``name`` column is replaced, and others pass through.
    """
    broadcast_model = share(docs.sparkSession, model)
    return docs.withColumn(
        name,
        apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's count divided by the word count, with one row per text."""
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    text_idx = offsets_to_segment_ids(words.offsets)
    char_classes = translate(words.data, _SHAPE_OF_BYTE)
    shapes = (
        char_classes[words.starts].astype(np.uint64) << 8 | char_classes[words.ends - 1]
    )

    term_offset = 0
    counts = np.zeros(len(texts) * N_TERMS, np.float32)
    for terms, n_terms in (
        (hashes % _WORD_TERMS, _WORD_TERMS),
        (mix64(shapes) % _SHAPE_TERMS, _SHAPE_TERMS),
        (np.minimum(words.ends - words.starts, _LENGTH_TERMS) - 1, _LENGTH_TERMS),
        (_repetition_flags(hashes, text_idx), _REPEAT_TERMS),
    ):
        counts += np.bincount(
            text_idx * N_TERMS + term_offset + terms.astype(np.int64),
            minlength=len(counts),
        )
        term_offset += n_terms
    return np.sqrt(
        counts.reshape(-1, N_TERMS)
        / np.maximum(np.diff(words.offsets), 1).astype(np.float32)[:, None]
    )


def _repetition_flags(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag words that repeat the previous word (bit 0) or start an n-gram seen earlier in the text (bit 1)."""
    hashes = hashes + mix64(text_idx.astype(np.uint64))
    ngrams = ngram_hashes(hashes, _PHRASE_WORDS)
    seen = np.arange(len(hashes)) < len(ngrams)
    seen[np.unique(ngrams, return_index=True)[1]] = False
    return 2 * seen + ~run_starts(hashes)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
