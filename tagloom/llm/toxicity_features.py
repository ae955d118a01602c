"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagloom.llm.arrays import (
    index_in,
    offsets_to_segment_ids,
    reduce_segments,
    run_starts,
)
from tagloom.llm.words import (
    ALPHANUMERIC,
    Words,
    build_byte_lookup,
    fold,
    is_in,
    text_bytes,
    translate,
)

# Common English insults and profanity. Other words and languages are learned from the labels.
SEED_WORDS = """
    asshole bastard bitch clown coward creep cretin crap degenerate dickhead disgusting dumb dumbass
    filth fool freak fuck fucker fucking garbage idiot idiotic idiots imbecile jerk loser losers
    moron morons pathetic prick scum scumbag shit slut stupid trash ugly vermin vile whore worthless
"""
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur dich dir dein deine euch tu toi vous votre tú usted ustedes
"""
# Prefix lengths used as stems, so that learned weights generalize to other inflections.
STEM_BYTES = (4, 5, 6, 7, 8)

# Leetspeak digits and symbols, and the letters they replace.
_STAND_INS, _MEANT = "013457@$", "oieastas"
_DEOBFUSCATION_TABLE = bytes.maketrans(_STAND_INS.encode(), _MEANT.encode())
_OBFUSCATION_BYTES = build_byte_lookup(_STAND_INS + "*")
_LETTER = build_byte_lookup(string.ascii_letters, non_ascii=True)
_STYLE_BYTE_SETS = [
    build_byte_lookup(chars)
    for chars in (string.ascii_uppercase, "!", "?", string.punctuation)
]
_PROXIMITY_WINDOW_WORDS = 5
_SMOOTHING_WORDS = 20

FEATURES = (
    "seed_density",
    "word_density",
    "stem_density",
    "lexicon_density",
    "lexicon_weight",
    "strongest_term",
    "second_person_density",
    "aimed_density",
    "second_person_closeness",
    "capital_rate",
    "exclamation_rate",
    "question_rate",
    "punctuation_rate",
    "masked_rate",
    "stretched_rate",
)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of words and stems, each with the probability that it is abusive."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        return np.append(self.weights, 0.0)[
            index_in(terms.ravel(), self.terms)
        ].reshape(terms.shape)


def deobfuscate_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return case-folded, deobfuscated words (``1d10t`` becomes ``idiot``) and the masked letter count per text."""
    data, offsets = text_bytes(fold(texts))
    is_alphanumeric = is_in(data, ALPHANUMERIC)
    is_letter = is_in(data, _LETTER)
    is_masked = (
        is_in(data, _OBFUSCATION_BYTES) & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    )
    words = Words.of_runs(
        translate(data, _DEOBFUSCATION_TABLE), offsets, is_alphanumeric | is_masked
    )
    return words, _count_per_segment(is_masked, offsets)


def hash_terms(words: Words) -> np.ndarray:
    """Return one row of word hashes, then one row per stem length. Words shorter than the stem get 0."""
    lengths = words.ends - words.starts
    stem_hashes = [~words.hashes(size) * (lengths >= size) for size in STEM_BYTES]
    return np.array([words.hashes(), *stem_hashes]).view(np.int64)


def toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute the feature matrix, with one row of ``FEATURES`` per full text."""
    words, n_masked = deobfuscate_words(texts)
    terms = hash_terms(words)
    is_seed, is_second_person = (
        _is_in_word_list(terms[0], word_list)
        for word_list in (SEED_WORDS, SECOND_PERSON)
    )
    term_weights = lexicon.weigh(terms)
    abuse_scores = np.maximum(term_weights.max(axis=0), is_seed)
    distances = _distances_to_nearest_marked(
        is_second_person, offsets_to_segment_ids(words.offsets)
    )

    n_words = np.diff(words.offsets) + _SMOOTHING_WORDS
    data, offsets = text_bytes(texts)
    is_repeat = ~run_starts(data)
    is_elongated = is_repeat & np.roll(is_repeat, 1) & is_in(data, _LETTER)

    def density(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.offsets, np.float64) / n_words

    return np.column_stack(
        [
            density(is_seed),
            density(term_weights[0]),
            density(term_weights[1:].max(axis=0)),
            density(abuse_scores),
            density(abuse_scores) * n_words,
            reduce_segments(np.maximum, abuse_scores, words.offsets),
            density(is_second_person),
            density(abuse_scores * (distances <= _PROXIMITY_WINDOW_WORDS)),
            reduce_segments(
                np.maximum, abuse_scores / np.maximum(distances, 1), words.offsets
            ),
            *(
                _count_per_segment(is_in(data, byte_set), offsets) / np.diff(offsets)
                for byte_set in _STYLE_BYTE_SETS
            ),
            n_masked / n_words,
            _count_per_segment(is_elongated, offsets) / n_words,
        ]
    )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _is_in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    return (
        index_in(hashes, Words.folded(pa.array([word_list])).hashes().view(np.int64))
        >= 0
    )


def _distances_to_nearest_marked(
    is_marked: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each word's distance, in words, to the nearest marked word in the same text, or infinity if none."""
    distances = np.full(len(is_marked), np.inf)
    marked_positions = np.flatnonzero(is_marked)
    if len(marked_positions):
        positions = np.arange(len(is_marked))
        running_count = np.cumsum(is_marked)
        for nearest in (
            marked_positions.take(running_count - 1, mode="clip"),
            marked_positions.take(running_count, mode="clip"),
        ):
            np.minimum(
                distances,
                np.abs(nearest - positions),
                out=distances,
                where=text_ids[nearest] == text_ids,
            )
    return distances
