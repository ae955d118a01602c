"""Extraction and training settings."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone
from fractions import Fraction

# Maximum number of weights (labels x terms) held in memory and broadcast at once: 400 MB.
MAX_WEIGHTS = 50_000_000


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def as_fraction(ratio: float) -> Fraction:
    """Convert a decimal ratio to an exact fraction, avoiding floating-point error in row counts."""
    return Fraction(str(ratio))


@dataclass(frozen=True)
class Selection:
    """Filter criteria for training questions: age, answer count and score."""

    as_of: date = field(default_factory=utc_today)
    max_age_days: int = 600
    answers_above: int = 0
    score_above: int = 3

    @property
    def first_day(self) -> date:
        """The first UTC day of the lookback window, inclusive."""
        return self.as_of - timedelta(days=self.max_age_days)


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    ``min_df`` and ``max_df`` bound a vocabulary term's document frequency, as a fraction of examples.
    ``c`` is the inverse L2 regularization strength. ``vocabulary_from_train_only`` excludes the
    test set from the vocabulary and IDF, so that data leakage does not bias the reported accuracy.
    """

    n_labels: int = 50
    max_terms: int = 1000
    min_df: float = 0.0
    max_df: float = 1.0
    test_fraction: float = 0.2
    seed: int = 0
    c: float = 1.0
    max_iterations: int = 1000
    vocabulary_from_train_only: bool = False

    def __post_init__(self) -> None:
        if min(self.n_labels, self.max_terms, self.max_iterations) < 1:
            raise ValueError(
                "n_labels, max_terms and max_iterations must be at least 1"
            )
        if self.max_terms > MAX_WEIGHTS:
            raise ValueError(
                f"max_terms must be at most {MAX_WEIGHTS}, so that one label's weights can be held"
            )
        if not 0 <= self.min_df <= self.max_df <= 1:
            raise ValueError(
                "min_df and max_df must satisfy 0 <= min_df <= max_df <= 1"
            )
        if not 0 <= self.test_fraction < 1:
            raise ValueError("test_fraction must be at least 0 and below 1")
        if self.c <= 0:
            raise ValueError("c must be positive")
