"""Training pipeline: featurize tagged questions and fit a model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tagloom.frames import create_small_dataframe
from tagloom.functions.lemmas import Lexicon
from tagloom.learning.logistic import FitResult, fit_logistic
from tagloom.learning.training_set import Problem, TrainingSet
from tagloom.model import TagModel, Vocabulary
from tagloom.operators.documents import prepare_text
from tagloom.operators.features import fit_vocabulary, vectorize
from tagloom.operators.labels import choose_labels, keep_top_tags
from tagloom.operators.splits import in_exact_test_set
from tagloom.parallel import run_concurrently
from tagloom.settings import TrainingSettings
from tagloom.sources.scratch import materialize

UNSAVED = "unsaved"

_REPORT_SCHEMA = {
    "label_index": "bigint",
    "tag": "string",
    "c": "double",
    "fold": "int",
    "n_train": "bigint",
    "n_positive": "bigint",
    "objective": "double",
    "n_iterations": "int",
}


@dataclass(frozen=True, eq=False)
class Examples:
    """Training data. ``vectors`` has columns ``id``, ``tags``, ``features`` and ``is_test``."""

    labels: list[str]
    vocabulary: Vocabulary
    vectors: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.vectors.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.vectors.filter("is_test")


@dataclass(frozen=True, eq=False)
class TrainingResult:
    """Fit results that share a vocabulary, and the resulting model with one label per fit."""

    model: TagModel
    fits: list[FitResult]

    @classmethod
    def of(
        cls,
        fits: list[FitResult],
        labels: Sequence[str],
        vocabulary: Vocabulary,
        version: str = UNSAVED,
    ) -> TrainingResult:
        parameters = np.reshape(
            [fit.parameters for fit in fits], (len(fits), len(vocabulary) + 1)
        )
        tags = [labels[fit.problem.label_index] for fit in fits]
        return cls(
            TagModel(version, vocabulary, tags, parameters[:, :-1], parameters[:, -1]),
            fits,
        )

    def report(self, spark: SparkSession, label_offset: int = 0) -> DataFrame:
        """Return one row per fit with its problem, row counts, objective and iteration count."""
        rows = [
            (index, tag, fit.problem.c, fit.problem.held_out_fold)
            + (fit.n_train, fit.n_positive, fit.objective, fit.n_iterations)
            for index, (tag, fit) in enumerate(
                zip(self.model.labels, self.fits), label_offset
            )
        ]
        return create_small_dataframe(spark, rows, _REPORT_SCHEMA)

    def weight_rows(self, spark: SparkSession) -> DataFrame:
        """Return ``TagModel.to_frame`` joined with each label's ``n_train`` and ``n_positive``."""
        counts = self.report(spark).select("label_index", "n_train", "n_positive")
        return self.model.to_frame(spark).join(broadcast(counts), "label_index")


def build_examples(
    questions: DataFrame,
    lexicon: Lexicon,
    settings: TrainingSettings,
    clean_markup: bool = True,
    scratch: str | None = None,
    kept: Sequence[str] = (),
) -> Examples:
    """Select the labels, drop questions that have none of them, and vectorize the rest.

    The text is normalized once. Its terms are materialized, under the ``scratch`` directory if
    given, and reused by every later pass. ``kept`` lists passthrough columns to include with the
    vectors, which may be ``terms`` or other columns of ``questions``.
    """
    labels = choose_labels(questions, settings.n_labels)
    documents = prepare_text(
        keep_top_tags(questions, labels), lexicon, clean_markup=clean_markup
    )
    materialized = materialize(
        documents.select(*dict.fromkeys(["id", "tags", "terms", *kept])), scratch
    )
    return featurize(materialized, labels, settings, kept)


def featurize(
    documents: DataFrame,
    labels: list[str],
    settings: TrainingSettings,
    kept: Sequence[str] = (),
) -> Examples:
    """Split materialized ``id, tags, terms`` rows into train and test, fit a vocabulary and vectorize."""

    def build_test_predicate():
        return in_exact_test_set(documents, settings.test_fraction, settings.seed)

    if settings.vocabulary_from_train_only:
        is_test = build_test_predicate()
        vocabulary = fit_vocabulary(documents.filter(~is_test), settings)
    else:
        is_test, vocabulary = run_concurrently(
            documents.sparkSession,
            [build_test_predicate, lambda: fit_vocabulary(documents, settings)],
        )
    vectors = vectorize(documents, vocabulary)
    return Examples(
        labels,
        vocabulary,
        vectors.select("id", "tags", "features", is_test.alias("is_test"), *kept),
    )


def fit_one_vs_rest(
    examples: Examples,
    settings: TrainingSettings,
    version: str = UNSAVED,
    problems: Sequence[Problem] | None = None,
) -> TrainingResult:
    """Fit ``problems`` on the training rows, defaulting to one regression per label."""
    if problems is None:
        problems = [Problem(index, settings.c) for index in range(len(examples.labels))]
    with TrainingSet(examples.train, examples.labels, len(examples.vocabulary)) as data:
        fits = fit_logistic(data, problems, settings.max_iterations)
    return TrainingResult.of(fits, examples.labels, examples.vocabulary, version)


def fit_in_parts(
    examples: Examples, settings: TrainingSettings, version: str, max_weights: int
) -> Iterator[TrainingResult]:
    """Yield the fits of ``fit_one_vs_rest`` in label order, in batches of at most ``max_weights`` weights.

    The vectors are cached once for all batches, until the iterator is exhausted or closed.
    """
    problems = [Problem(index, settings.c) for index in range(len(examples.labels))]
    n_terms = len(examples.vocabulary)
    with TrainingSet(examples.train, examples.labels, n_terms) as data:
        for batch in batched(problems, max(1, max_weights // max(1, n_terms))):
            fits = fit_logistic(data, batch, settings.max_iterations)
            yield TrainingResult.of(fits, examples.labels, examples.vocabulary, version)
