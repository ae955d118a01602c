"""Experiments that train and evaluate a tagger without publishing it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tagloom.frames import union_parts
from tagloom.functions.lemmas import Lexicon
from tagloom.learning.logistic import fit_logistic
from tagloom.learning.trainer import (
    Examples,
    TrainingResult,
    featurize,
    fit_one_vs_rest,
)
from tagloom.learning.training_set import Problem, TrainingSet
from tagloom.operators import extract
from tagloom.operators.documents import prepare_text
from tagloom.operators.evaluation import label_outcomes, outcome_summary
from tagloom.operators.features import vectorize
from tagloom.operators.labels import choose_labels, keep_top_tags, restrict_tags
from tagloom.operators.scoring import add_margins
from tagloom.operators.splits import assign_fold
from tagloom.parallel import run_concurrently
from tagloom.settings import Selection, TrainingSettings
from tagloom.sources.scratch import materialize


def predict_holdout(vectors: DataFrame, training: TrainingResult) -> DataFrame:
    """Return one row per vector and fit, with the true label, probability and prediction."""
    return label_outcomes(add_margins(vectors, training.model), training.model.labels)


def _build_holdout_report(training: TrainingResult, outcomes: DataFrame) -> DataFrame:
    """Join the training report with each fit's holdout metrics."""
    report = training.report(outcomes.sparkSession)
    return (
        report.withColumnRenamed("n_positive", "n_train_positive")
        .join(outcome_summary(outcomes, "label_index"), "label_index", "left")
        .fillna(0, ["tp", "fp", "fn", "tn"])
        .selectExpr("*", "tp + fp + fn + tn AS n_test", "tp + fn AS n_positive")
    )


def holdout_metrics(examples: Examples, settings: TrainingSettings) -> DataFrame:
    """Train a model and return per-label true and false positives, F1 and log loss on the test set."""
    training = fit_one_vs_rest(examples, settings)
    metrics = _build_holdout_report(training, predict_holdout(examples.test, training))
    return metrics.select("tag", "n_test", "n_positive", "tp", "fp", "f1", "log_loss")


def regularization_sweep(
    examples: Examples, settings: TrainingSettings, c_values: Sequence[float]
) -> DataFrame:
    """Fit every label at each ``c`` in shared passes and flag the lowest test log loss per label."""
    problems = [
        Problem(index, c) for c in c_values for index in range(len(examples.labels))
    ]
    training = fit_one_vs_rest(examples, settings, problems=problems)
    is_best = row_number().over(Window.partitionBy("tag").orderBy("log_loss", "c")) == 1
    return _build_holdout_report(
        training, predict_holdout(examples.test, training)
    ).select(
        "tag",
        "c",
        col("n_train_positive").alias("n_positive"),
        "objective",
        "log_loss",
        is_best.alias("is_best"),
    )


def cross_validate(
    examples: Examples, settings: TrainingSettings, n_folds: int
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold log loss per fold and label.

    All models are trained in shared passes over the data; each ignores its own held-out fold.
    """
    labels = examples.labels
    vocabulary = examples.vocabulary
    problems = [
        Problem(i, settings.c, fold)
        for fold in range(n_folds)
        for i in range(len(labels))
    ]
    vectors = examples.vectors.withColumn(
        "own_fold", assign_fold(n_folds, settings.seed)
    )
    with TrainingSet(
        vectors, labels, len(vocabulary), col("own_fold"), n_folds
    ) as training_set:
        fits = fit_logistic(training_set, problems, settings.max_iterations)
    training = TrainingResult.of(fits, labels, vocabulary)
    out_of_fold = predict_holdout(vectors, training).filter(
        f"label_index DIV {len(labels)} = own_fold"
    )
    metrics = _build_holdout_report(training, out_of_fold).filter("n_test > 0")
    return metrics.select("fold", "tag", "n_train", "n_test", "n_positive", "log_loss")


def backtest(
    questions: DataFrame,
    lexicon: Lexicon,
    selection: Selection,
    settings: TrainingSettings,
    dates: Sequence[date],
    horizon_days: int,
) -> DataFrame:
    """Simulate a refresh on each date and evaluate it on questions from the next ``horizon_days``.

    The windows overlap, so the text is normalized once for all of them.
    """
    horizon = timedelta(days=horizon_days)
    selected = questions.filter(
        extract.is_selected(replace(selection, as_of=min(dates)))
        & extract.created_through(max(dates) + horizon)
    )
    documents = materialize(
        prepare_text(selected, lexicon).select("id", "creation_date", "tags", "terms")
    )

    def train_and_evaluate(as_of: date) -> DataFrame:
        is_past = extract.created_through(as_of)
        train_documents = documents.filter(
            is_past & extract.is_recent(replace(selection, as_of=as_of))
        )
        test_documents = documents.filter(
            ~is_past & extract.created_through(as_of + horizon)
        )

        labels = choose_labels(train_documents, settings.n_labels)
        examples = featurize(keep_top_tags(train_documents, labels), labels, settings)
        training = fit_one_vs_rest(examples, settings)
        vectors = vectorize(restrict_tags(test_documents, labels), examples.vocabulary)
        return _build_holdout_report(
            training, predict_holdout(vectors, training)
        ).select(
            lit(as_of).alias("as_of"),
            "tag",
            "n_train",
            "n_test",
            "n_positive",
            "log_loss",
        )

    reports = run_concurrently(
        questions.sparkSession, [partial(train_and_evaluate, day) for day in dates]
    )
    return union_parts(reports)
