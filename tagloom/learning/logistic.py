"""Batched fitting of L2-regularized logistic regressions.

Each minimizes ``c * sum(log loss) + sum(weight ** 2) / 2``. The intercept is not penalized,
features are not rescaled and classes are not weighted. A parameter vector holds the weights
followed by the intercept.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tagloom.learning.lbfgs import Preconditioner, LbfgsOptimizer
from tagloom.learning.training_set import LogLoss, Problem, TrainingSet
from tagloom.settings import MAX_WEIGHTS

logger = logging.getLogger(__name__)

# Computing per-label feature moments triples the result size of a pass. Global moments work just
# as well while the weights are near zero, so compute per-label ones only periodically, in later passes.
_FIRST_MOMENTS_PASS = 8
_MOMENTS_INTERVAL = 4


@dataclass(frozen=True, eq=False)
class InitialState:
    """Initial parameters for a fit and the number of iterations already completed."""

    parameters: np.ndarray
    n_iterations: int = 0


@dataclass(frozen=True, eq=False)
class FitResult:
    """Fitted parameters and training statistics for one problem."""

    problem: Problem
    parameters: np.ndarray
    n_train: int
    n_positive: int
    objective: float
    n_iterations: int


def fit_logistic(
    data: TrainingSet,
    problems: Sequence[Problem],
    max_iterations: int,
    initial_states: Sequence[InitialState] | None = None,
    anchored: bool = False,
    after_pass: Callable[[int, list[FitResult]], None] | None = None,
) -> list[FitResult]:
    """Fit independent problems in shared passes over the data, skipping those that have finished.

    A label that is constant in its training rows gets zero weights and an infinite intercept.

    With ``anchored``, the penalty applies to the distance from the initial parameters, including
    the intercept. This makes the fit a proximal update suited to a small batch of new rows.

    ``after_pass`` is called after every pass except the last, with the number of completed passes
    and the best fits so far.
    """
    if len({problem.label_index for problem in problems}) * data.n_terms > MAX_WEIGHTS:
        raise ValueError(
            f"a model of more than {MAX_WEIGHTS} weights can only be trained in parts"
        )
    optimizers = {}
    for i, problem in enumerate(problems):
        if anchored or 0 < data.n_positive(problem) < data.n_train(problem):
            state = (
                initial_states[i]
                if initial_states
                else init_from_base_rate(data, problem)
            )
            optimizers[i] = LbfgsOptimizer(
                state.parameters, max_iterations, state.n_iterations
            )

    def build_results() -> list[FitResult]:
        return [
            _build_fit_result(data, problem, optimizers.get(i))
            for i, problem in enumerate(problems)
        ]

    moments = dict.fromkeys(optimizers, data.moments)
    n_passes = 0
    while active := [i for i, optimizer in optimizers.items() if not optimizer.done]:
        if after_pass and n_passes:
            after_pass(n_passes, build_results())
        trials = [optimizers[i].trial for i in active]
        is_warmed_up = initial_states is not None or n_passes >= _FIRST_MOMENTS_PASS
        with_moments = is_warmed_up and n_passes % _MOMENTS_INTERVAL == 0
        losses = data.log_losses([problems[i] for i in active], trials, with_moments)
        for i, trial, loss in zip(active, trials, losses):
            if with_moments:
                moments[i] = loss.moments
            anchor = initial_states[i].parameters if anchored else None
            value, gradient = _compute_objective(problems[i], trial, loss, anchor)
            curvature = problems[i].c * loss.curvature
            optimizers[i].tell(
                value, gradient, _build_preconditioner(curvature, moments[i], anchored)
            )
        n_passes += 1
        logger.info(
            "pass %d worked on %d of %d fits", n_passes, len(active), len(problems)
        )
    if n_at_limit := sum(
        optimizer.n_iterations >= max_iterations for optimizer in optimizers.values()
    ):
        logger.warning(
            "%d fits stopped at the limit of %d iterations", n_at_limit, max_iterations
        )
    return build_results()


def evaluate_objectives(
    data: TrainingSet, problems: Sequence[Problem], parameters: Sequence[np.ndarray]
) -> list[float]:
    """Evaluate each problem's objective at the given parameters, which must be finite."""
    losses = data.log_losses(problems, parameters)
    return [_compute_objective(*args)[0] for args in zip(problems, parameters, losses)]


def init_from_base_rate(data: TrainingSet, problem: Problem) -> InitialState:
    """Initialize the weights to zero and the intercept to the label's smoothed log odds."""
    n_positive = data.n_positive(problem)
    odds = (n_positive + 0.5) / (data.n_train(problem) - n_positive + 0.5)
    return InitialState(np.append(np.zeros(data.n_terms), math.log(odds)))


def _compute_objective(
    problem: Problem,
    parameters: np.ndarray,
    loss: LogLoss,
    anchor: np.ndarray | None = None,
) -> tuple[float, np.ndarray]:
    penalized = (
        np.append(parameters[:-1], 0.0) if anchor is None else parameters - anchor
    )
    value = problem.c * loss.value + penalized @ penalized / 2
    return float(value), problem.c * loss.gradient + penalized


def _build_preconditioner(
    curvature: float, moments: np.ndarray, anchored: bool
) -> Preconditioner:
    """Approximate the inverse Hessian by assuming uncorrelated features.

    Rescaling frequent and rare terms and decoupling the weights from the intercept cuts the
    iteration count by more than half.
    """
    mean, mean_square = moments
    intercept_curvature = curvature + anchored
    weight_curvature = curvature * np.maximum(mean_square - mean**2, 0.0) + 1.0
    coupling = mean * (curvature / intercept_curvature)

    def solve(vector: np.ndarray) -> np.ndarray:
        weights = (vector[:-1] - coupling * vector[-1]) / weight_curvature
        return np.append(weights, vector[-1] / intercept_curvature - coupling @ weights)

    return solve


def _build_fit_result(
    data: TrainingSet, problem: Problem, optimizer: LbfgsOptimizer | None
) -> FitResult:
    n_train = data.n_train(problem)
    n_positive = data.n_positive(problem)
    if optimizer is None:
        parameters = np.append(
            np.zeros(data.n_terms), np.inf if n_positive else -np.inf
        )
        return FitResult(problem, parameters, n_train, n_positive, 0.0, 0)
    return FitResult(
        problem,
        optimizer.best,
        n_train,
        n_positive,
        optimizer.value,
        optimizer.n_iterations,
    )
