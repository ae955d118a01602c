"""Cached feature vectors and the distributed aggregations used in training."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tagloom import kernels
from tagloom.functions.tags import label_indexes
from tagloom.operators.features import vector_indices, vector_values
from tagloom.settings import MAX_WEIGHTS

NO_FOLD = -1

# Each task returns one array as large as the models. Above this total size, the arrays are summed
# on the executors first, so the data collected to the driver does not grow with the task count.
MAX_COLLECTED_BYTES = 64 << 20
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_CURVATURE = 1e-9


@dataclass(frozen=True)
class Problem:
    """One regression to fit: a label, an inverse regularization strength and a held-out fold."""

    label_index: int
    c: float = 1.0
    held_out_fold: int = NO_FOLD


class LogLoss(NamedTuple):
    """A summed log loss, its second derivative with respect to the intercept, and its gradient.

    ``moments`` has two rows, the mean and the mean square of each feature, with examples weighted
    by their contribution to the curvature.
    """

    value: float
    curvature: float
    gradient: np.ndarray
    moments: np.ndarray | None


class TrainingSet:
    """Context manager that caches a DataFrame's ``features`` and ``tags`` for repeated passes.

    Only aggregates are collected to the driver. The cache preserves lineage, so the partitions of
    a lost executor are recomputed from the source DataFrame.
    """

    def __init__(
        self,
        vectors: DataFrame,
        labels: Sequence[str],
        n_terms: int,
        fold: Column | None = None,
        n_folds: int = 1,
        max_collected_bytes: int = MAX_COLLECTED_BYTES,
        max_weights: int = MAX_WEIGHTS,
    ) -> None:
        self.n_rows = vectors.count()
        self.n_terms = n_terms
        self.n_labels = len(labels)
        self._n_folds = n_folds
        self._max_collected_bytes = max_collected_bytes
        self._problems_per_pass = max(1, max_weights // max(1, n_terms))
        self._context = vectors.sparkSession.sparkContext
        self._n_tasks = _task_count(
            self.n_rows, n_terms, self._context.defaultParallelism
        )
        df = vectors.select(
            vector_indices().alias("indices"),
            vector_values().alias("values"),
            label_indexes("tags", labels).alias("labels"),
            (lit(0) if fold is None else fold).alias("fold"),
        )
        pack = partial(kernels.pack_blocks, n_terms=n_terms)
        has_enough_partitions = vectors.rdd.getNumPartitions() >= self._n_tasks
        df = (
            df.coalesce(self._n_tasks)
            if has_enough_partitions
            else df.repartition(self._n_tasks)
        )
        self._blocks = df.mapInArrow(pack, kernels.BLOCKS_SCHEMA)

    def __enter__(self) -> TrainingSet:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            self._take_census()
        except BaseException:
            self._blocks.unpersist()
            raise
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def n_train(self, problem: Problem) -> int:
        return int(self._counts_for(problem)[-1])

    def n_positive(self, problem: Problem) -> int:
        return int(self._counts_for(problem)[problem.label_index])

    def log_losses(
        self,
        problems: Sequence[Problem],
        parameters: Sequence[np.ndarray],
        with_moments: bool = False,
    ) -> list[LogLoss]:
        """Compute each problem's log loss at the given weights and intercept.

        Problems are batched into shared passes, with ``max_weights`` limiting the broadcast size.
        """
        losses = []
        for start in range(0, len(problems), self._problems_per_pass):
            batch = slice(start, start + self._problems_per_pass)
            losses += self._one_pass(problems[batch], parameters[batch], with_moments)
        return losses

    def _one_pass(
        self,
        problems: Sequence[Problem],
        parameters: Sequence[np.ndarray],
        with_moments: bool,
    ) -> list[LogLoss]:
        sums = self._sum(
            kernels.logistic_sums,
            (3 + self.n_terms * (3 if with_moments else 1), len(problems)),
            np.column_stack(parameters),
            np.array([problem.label_index for problem in problems]),
            np.array([problem.held_out_fold for problem in problems]),
            self.n_labels,
            with_moments,
        )
        losses = []
        for column in np.ascontiguousarray(sums.T):
            (value, curvature), gradient, moments = np.split(
                column, [2, 3 + self.n_terms]
            )
            curvature = max(curvature, _MIN_CURVATURE)
            moments = (
                moments.reshape(2, self.n_terms) / curvature if with_moments else None
            )
            losses.append(LogLoss(value, curvature, gradient, moments))
        return losses

    def _take_census(self) -> None:
        """Compute per-fold row and label counts, and ``moments``: each feature's mean and mean square."""
        size = 2 * self.n_terms + self._n_folds * (self.n_labels + 1)
        totals = self._sum(kernels.census, (size,), self.n_labels, self._n_folds)
        moments, counts = np.split(totals, [2 * self.n_terms])
        self.moments = moments.reshape(2, self.n_terms) / max(1, self.n_rows)
        self._counts = counts.reshape(self._n_folds, self.n_labels + 1)

    def _counts_for(self, problem: Problem) -> np.ndarray:
        return self._counts[np.arange(self._n_folds) != problem.held_out_fold].sum(
            axis=0
        )

    def _sum(
        self, kernel: Callable[..., np.ndarray], shape: tuple, *args
    ) -> np.ndarray:
        """Sum ``kernel(block, *args)`` over all blocks."""
        broadcast_args = self._context.broadcast(args)

        def sum_partition(batches):
            blocks = kernels.unpack_blocks(batches)
            return kernels.to_slices(
                kernel(block, *broadcast_args.value) for block in blocks
            )

        slices = self._blocks.mapInArrow(sum_partition, kernels.SLICES_SCHEMA)
        if self._n_tasks * math.prod(shape) * 8 > self._max_collected_bytes:
            repartitioned = slices.repartition(
                self._context.defaultParallelism, "slice"
            )
            slices = repartitioned.mapInArrow(
                kernels.merge_slices, kernels.SLICES_SCHEMA
            )
        try:
            totals = kernels.sum_slices(slices.toArrow().to_batches())
        finally:
            broadcast_args.destroy()
        if not totals:
            return np.zeros(shape)
        return np.concatenate(
            [totals[slice_id] for slice_id in sorted(totals)]
        ).reshape(shape)


def _task_count(n_rows: int, n_terms: int, n_cores: int) -> int:
    """Return the task count, by default one per core.

    Use fewer if a task's output would exceed its input, and more if a task would be slow to retry.
    """
    max_useful_tasks = math.ceil(4 * n_rows / max(1, n_terms))
    return max(
        1, min(n_cores, max_useful_tasks), math.ceil(n_rows / _MAX_ROWS_PER_TASK)
    )
