"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_L2_PENALTY = 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node ``i`` routes values above its threshold to ``2 * i + 1``."""

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Minimize log loss with Newton steps, choosing splits from histograms over quantile bins."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        features = np.zeros((n_trees, 2**depth), np.int64)
        thresholds, leaves = np.zeros((2, n_trees, 2**depth))

        margins = np.full(len(samples), base_margin)
        for tree in range(n_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, n_nodes, residuals, hessians
                )
                features[tree, n_nodes : 2 * n_nodes] = feature
                thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
            )
            leaves[tree] = rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[tree, nodes]
        return cls(base_margin, features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.base_margin + self.leaves[trees, nodes - n_leaves].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise-linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCurve:
        """Fit by least squares using pool adjacent violators (PAVA). Empty input gives a constant 0.5."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts, strict=True
        ):
            min_margin = margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, margin, positives, count))
        steps = np.array(pools or [(0, 0, 1, 2)], np.float64)
        return cls(steps[:, :2].ravel(), np.repeat(steps[:, 2] / steps[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, midway between distinct values. Unused bins end at infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        midpoints = np.quantile(
            midpoints, np.linspace(0, 1, _N_BINS - 1), method="nearest"
        )
    return np.append(midpoints, np.full(_N_BINS - len(midpoints), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and highest left-child bin. Bin ``_N_BINS - 1`` means no split."""
    n_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
    ).ravel()

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, np.repeat(values, n_features), n_nodes * n_features * _N_BINS
        )
        left = histogram.reshape(n_nodes, n_features, _N_BINS).cumsum(axis=2)
        return np.array([left, left[:, :, -1:] - left])

    gains = (
        compute_child_sums(residuals) ** 2
        / (compute_child_sums(hessians) + _L2_PENALTY)
    ).sum(axis=0)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)
