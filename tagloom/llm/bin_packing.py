"""Best-fit decreasing bin packing within a partition, and a lower bound to check its optimality."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset in that bin. Equal-length items are placed in input order."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = {}
    n_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            bin_id, free_capacity = n_bins, capacity
            n_bins += 1
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del (
                    bins_by_free_capacity[free_capacity],
                    free_capacities[best_fit_index],
                )
        bins[item], offsets[item] = bin_id, capacity - free_capacity
        if remaining := free_capacity - length:
            if remaining not in bins_by_free_capacity:
                insort(free_capacities, remaining)
            bins_by_free_capacity.setdefault(remaining, []).append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int, achieved: int | None = None) -> int:
    """Return a lower bound on the number of bins, stopping early if it reaches ``achieved``.

    A dual-feasible function maps sizes so that any items that fit in one bin still do, so the
    mapped total bounds the bin count. This takes the best bound from two families (Fekete and
    Schepers, 2001) and their compositions, using integer arithmetic. One drops items below a cutoff
    and rounds items above ``capacity - cutoff`` up to a full bin. The other rounds sizes down to
    ``steps`` levels.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.union1d(0, sizes[2 * sizes <= capacity])
    steps = np.arange(1, _MAX_STEPS + 1)[:, None]
    best_bound = 0
    for cutoff in cutoffs.tolist():
        mapped = np.where(
            sizes > capacity - cutoff, capacity, np.where(sizes < cutoff, 0, sizes)
        )
        level, remainder = np.divmod(mapped * (steps + 1), capacity)
        rounded = np.where(remainder == 0, mapped * steps, level * capacity)
        step_bounds = -(-(rounded @ counts) // (steps[:, 0] * capacity))
        best_bound = max(
            best_bound, -(-int(mapped @ counts) // capacity), int(step_bounds.max())
        )
        if best_bound == achieved:
            break
    return best_bound
