"""Warm-start and incremental training of a saved model. Its labels, terms and IDF are unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tagloom.functions.lemmas import Lexicon
from tagloom.learning.logistic import (
    FitResult,
    InitialState,
    init_from_base_rate,
    fit_logistic,
    evaluate_objectives,
)
from tagloom.learning.trainer import TrainingResult
from tagloom.learning.training_set import Problem, TrainingSet
from tagloom.model import TagModel
from tagloom.operators.documents import prepare_text
from tagloom.operators.features import vectorize
from tagloom.operators.labels import keep_top_tags
from tagloom.settings import TrainingSettings


class LabelUpdate(NamedTuple):
    """One label's mean log loss on a batch, before and after training on that batch."""

    tag: str
    n_examples: int
    n_positive: int
    log_loss_before: float
    log_loss_after: float


def extract_labelled_terms(
    questions: DataFrame, lexicon: Lexicon, labels: Sequence[str]
) -> DataFrame:
    """Return ``tags, terms`` for questions with at least one of the labels."""
    return prepare_text(keep_top_tags(questions, labels), lexicon).select(
        "tags", "terms"
    )


def build_training_set(documents: DataFrame, model: TagModel) -> TrainingSet:
    """Build a training set by vectorizing ``tags, terms`` rows with the model's vocabulary."""
    return TrainingSet(
        vectorize(documents, model.vocabulary), model.labels, len(model.vocabulary)
    )


def refit(
    data: TrainingSet,
    model: TagModel,
    version: str,
    settings: TrainingSettings,
    resume_from: Sequence[InitialState] | None = None,
    after_pass: Callable[[int, list[FitResult]], None] | None = None,
) -> tuple[TrainingResult, list[float]]:
    """Fit to convergence from the saved weights. Also return the objectives at the saved weights."""
    problems = [Problem(index, settings.c) for index in range(len(model.labels))]
    finite_intercepts = np.where(np.isfinite(model.intercepts), model.intercepts, 0.0)
    saved_parameters = list(np.column_stack([model.weights, finite_intercepts]))
    initial_states = resume_from or [
        InitialState(parameters) for parameters in saved_parameters
    ]
    fits = fit_logistic(
        data, problems, settings.max_iterations, initial_states, after_pass=after_pass
    )
    result = TrainingResult.of(fits, model.labels, model.vocabulary, version)
    return result, evaluate_objectives(data, problems, saved_parameters)


def partial_fit(
    data: TrainingSet, model: TagModel, version: str, c: float, max_iterations: int
) -> tuple[TagModel, list[LabelUpdate]]:
    """Update the model on a batch of new examples, regularizing towards its current parameters.

    This is a proximal step: it minimizes ``c`` times the loss on the batch plus half the squared
    distance from the current parameters. Unlike a gradient step, it has no learning rate that
    could overshoot, and a batch's influence scales with its size. A constant label stays constant
    until an example contradicts it.

    Return the updated model and a ``LabelUpdate`` for each label that was trained.
    """
    parameters = np.column_stack([model.weights, model.intercepts])
    problems, initial_states = [], []
    for index, intercept in enumerate(model.intercepts):
        problem = Problem(index, c)
        if np.isfinite(intercept):
            state = InitialState(parameters[index].copy())
        elif data.n_positive(problem) != (
            data.n_train(problem) if intercept > 0 else 0
        ):
            state = init_from_base_rate(data, problem)
        else:
            continue
        problems.append(problem)
        initial_states.append(state)

    initial_losses = data.log_losses(
        problems, [state.parameters for state in initial_states]
    )
    fits = fit_logistic(data, problems, max_iterations, initial_states, anchored=True)
    updates = []
    for fit, state, loss in zip(fits, initial_states, initial_losses):
        parameters[fit.problem.label_index] = fit.parameters
        loss_after = (
            fit.objective - np.sum((fit.parameters - state.parameters) ** 2) / 2
        ) / c
        tag = model.labels[fit.problem.label_index]
        n = fit.n_train
        updates.append(
            LabelUpdate(tag, n, fit.n_positive, loss.value / n, loss_after / n)
        )
    weights = parameters[:, :-1]
    intercepts = parameters[:, -1]
    return (
        replace(model, version=version, weights=weights, intercepts=intercepts),
        updates,
    )
