"""Tests for the distributed trainer against exact solutions and MLlib."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from tagloom import kernels
from tagloom.learning.logistic import InitialState, fit_logistic, evaluate_objectives
from tagloom.learning.training_set import Problem, TrainingSet
from tests import brute_force


def vectors(spark, matrix, tag_lists):
    sparse_vectors = [
        Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0]) for row in matrix
    ]
    return spark.createDataFrame(
        list(zip(sparse_vectors, tag_lists)), ["features", "tags"]
    )


@pytest.fixture(scope="module")
def noisy():
    """Generate sparse features with skewed frequencies and some all-zero rows, plus a correlated label."""
    rng = np.random.default_rng(0)
    matrix = rng.random((600, 40)) * (rng.random((600, 40)) < 0.7 / np.arange(1, 41))
    y_true = matrix @ rng.normal(0, 4, 40) + rng.logistic(-2, 1, 600) > 0
    return matrix, y_true


@pytest.fixture(scope="module")
def noisy_vectors(spark, noisy):
    matrix, y_true = noisy
    return vectors(
        spark, matrix, [["a"] if is_positive else ["other"] for is_positive in y_true]
    )


def test_fits_match_hand_computed_values_and_handle_constant_labels(spark):
    matrix = np.array([[1, 0], [1, 0], [0, 1], [0, 1], [0.6, 0.8], [0, 0]])
    tag_lists = [["all", *row_tags] for row_tags in ("a", "aa", "b", "b", "ab", "")]
    with TrainingSet(
        vectors(spark, matrix, tag_lists), ["a", "b", "all", "none"], 2
    ) as data:
        fit_a, fit_b, fit_all, fit_none = fit_logistic(
            data, [Problem(index) for index in range(4)], 1000
        )
    assert fit_a.parameters == pytest.approx([0.95654, -0.32630, -0.25885], abs=1e-3)
    assert fit_b.parameters == pytest.approx([-0.40455, 1.00510, -0.29329], abs=1e-3)
    assert (fit_a.n_train, fit_a.n_positive) == (6, 3)
    assert (list(fit_all.parameters), list(fit_none.parameters)) == (
        [0, 0, np.inf],
        [0, 0, -np.inf],
    )
    assert (fit_none.objective, fit_none.n_iterations) == (0, 0)


def test_fits_converge_across_regularization_strengths(noisy, noisy_vectors):
    """A large ``c`` is equivalent to replicating every row ``c`` times."""
    problems = [Problem(0, c) for c in (0.01, 1.0, 1e3, 1e6)]
    with TrainingSet(noisy_vectors, ["a"], 40) as data:
        fits = fit_logistic(data, problems, 1000)
    for fit in fits:
        c = fit.problem.c
        minimum = brute_force.objective(
            *noisy, brute_force.fit_logistic_regression(*noisy, c), c
        )
        assert fit.objective == pytest.approx(
            brute_force.objective(*noisy, fit.parameters, c)
        )
        assert fit.objective == pytest.approx(minimum, rel=1e-5)


def test_fit_matches_mllib(noisy_vectors):
    with TrainingSet(noisy_vectors, ["a"], 40) as data:
        [fit] = fit_logistic(data, [Problem(0)], 1000)
    labelled_df = noisy_vectors.selectExpr(
        "features", "double(array_contains(tags, 'a')) AS label"
    )
    mllib_model = LogisticRegression(
        regParam=1 / 600, standardization=False, tol=1e-9
    ).fit(labelled_df)
    assert fit.parameters == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=5e-3
    )


def test_gradients_match_between_executor_and_driver_aggregation(noisy_vectors):
    problems = [Problem(0)] * 300
    points = list(np.random.default_rng(1).normal(size=(300, 41)))
    gradients = []
    for limit in (0, 1 << 30):
        with TrainingSet(noisy_vectors, ["a"], 40, max_collected_bytes=limit) as data:
            gradients.append(
                [loss.gradient for loss in data.log_losses(problems, points)]
            )
    np.testing.assert_allclose(*gradients, atol=1e-9)


def test_losses_batched_by_broadcast_limit_match_single_pass(noisy_vectors):
    problems = [Problem(0)] * 5
    points = list(np.random.default_rng(1).normal(size=(5, 41)))
    losses = []
    for batch_size in (2, 5):
        with TrainingSet(noisy_vectors, ["a"], 40, max_weights=40 * batch_size) as data:
            losses.append(data.log_losses(problems, points))
    for batched_loss, single_pass_loss in zip(*losses, strict=True):
        assert batched_loss.value == pytest.approx(single_pass_loss.value, rel=1e-12)
        # Gradients are accumulated in single precision, so use a looser tolerance.
        np.testing.assert_allclose(
            batched_loss.gradient, single_pass_loss.gradient, atol=1e-4
        )


def test_fit_converges_despite_poor_initialization_and_cache_eviction(
    spark, noisy, noisy_vectors
):
    def evict_cache(n_passes, _):
        if n_passes == 30:
            spark.catalog.clearCache()

    with TrainingSet(noisy_vectors, ["a"], 40) as data:
        initial_states = [InitialState(np.full(41, -900.0))]
        [fit] = fit_logistic(
            data, [Problem(0)], 1000, initial_states, after_pass=evict_cache
        )
        spark.catalog.clearCache()
        [warm_start_fit] = fit_logistic(
            data, [Problem(0)], 1000, [InitialState(fit.parameters)]
        )
    minimum = brute_force.objective(*noisy, brute_force.fit_logistic_regression(*noisy))
    assert [fit.objective, warm_start_fit.objective] == pytest.approx(
        [minimum, minimum], rel=1e-5
    )


def test_retried_task_is_not_double_counted(noisy, noisy_vectors, monkeypatch):
    original_to_slices = kernels.to_slices

    def fail_first_attempt(arrays):
        yield from original_to_slices(arrays)
        task_context = TaskContext.get()
        if (task_context.partitionId(), task_context.attemptNumber()) == (0, 0):
            raise RuntimeError("a failure made up for the test")

    monkeypatch.setattr(kernels, "to_slices", fail_first_attempt)
    with TrainingSet(noisy_vectors, ["a"], 40) as data:
        [objective] = evaluate_objectives(data, [Problem(0)], [np.ones(41)])
        assert data.n_train(Problem(0)) == 600
    assert objective == pytest.approx(brute_force.objective(*noisy, np.ones(41)))


def test_fit_stops_at_max_iterations(noisy_vectors):
    with TrainingSet(noisy_vectors, ["a"], 40) as data:
        assert (
            fit_logistic(data, [Problem(0, 1e3)], max_iterations=2)[0].n_iterations == 2
        )


def test_sparse_matmul_matches_dense(noisy):
    matrix = noisy[0]
    sparse = kernels.SparseRows(
        (matrix != 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix != 0]
    )
    dense = np.random.default_rng(2).normal(size=(600, 500))
    np.testing.assert_allclose(sparse @ dense[:40], matrix @ dense[:40], atol=1e-12)
    np.testing.assert_allclose(
        sparse.transposed(40) @ dense, matrix.T @ dense, atol=1e-12
    )


def test_pickled_kernels_run_without_tagloom_installed(tmp_path):
    program = (
        "import pickle, sys, numpy; sys.modules['tagloom'] = None;"
        "print((pickle.load(sys.stdin.buffer) @ numpy.ones((2, 1))).item())"
    )
    serialized = cloudpickle.dumps(
        kernels.SparseRows(*map(np.array, ([2], [0, 1], [1.5, 2.0])))
    )
    output = subprocess.check_output(
        [sys.executable, "-c", program], input=serialized, cwd=tmp_path
    )
    assert output.strip() == b"3.5"
