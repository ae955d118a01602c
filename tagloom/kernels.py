"""The array work that runs inside tasks, on one Arrow batch at a time.

This is the only Python that the tagger runs on executors. It needs nothing but NumPy and PyArrow
and travels with the tasks, so the library does not have to be installed on the cluster.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_IN_CACHE = 1 << 16
_N_SLICES = 128

CHUNKS_SCHEMA = "file_path string, block bigint, part bigint, text string"
ITEMS_SCHEMA = "item string, seen bigint"
LEVELS_SCHEMA = "label_index int, level double, n_positive bigint, n_negative bigint"
BLOCKS_SCHEMA = "block binary"
SLICES_SCHEMA = "slice int, cells binary"


class SparseRows(NamedTuple):
    """A matrix in compressed row form, which is how Arrow lays out a column of lists."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, indices: pa.Array, values: pa.Array) -> SparseRows:
        parts = indices.value_lengths(), indices.flatten(), values.flatten()
        return cls(*(part.to_numpy() for part in parts))

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(_downcast_indexes(np.arange(len(self.lengths))), self.lengths)
        lengths = np.bincount(self.columns, minlength=n_columns)
        return SparseRows(lengths, rows[order], self.values[order])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Rows of equal length are stacked, which turns the product into a few dense ones."""
        dense = np.ascontiguousarray(dense, self.values.dtype)
        product = np.zeros((len(self.lengths), dense.shape[1]))
        starts = np.cumsum(self.lengths) - self.lengths
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            alike = np.flatnonzero(self.lengths == length)
            step = 1 + _CELLS_IN_CACHE // (length * max(1, dense.shape[1]))
            for first in range(0, len(alike), step):
                rows = alike[first : first + step]
                entries = starts[rows, None] + np.arange(length)
                gathered = dense.take(self.columns[entries], axis=0)
                product[rows] = (self.values[entries][:, None, :] @ gathered)[:, 0]
        return product


def _downcast_indexes(indexes: np.ndarray) -> np.ndarray:
    return indexes.astype(np.min_scalar_type(indexes.max(initial=0)))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_columns, matrix.ravel())


def is_first_occurrence(*keys: pa.Array) -> pa.Array:
    """For each row of a batch, whether no earlier row has the same integer keys."""
    rows = np.column_stack([key.to_numpy() for key in keys])
    is_first = np.zeros(len(rows), dtype=bool)
    is_first[np.unique(rows, axis=0, return_index=True)[1]] = True
    return pa.array(is_first)


def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``file_path, block, value`` lines of each batch as one text per block of a file."""
    for part, batch in enumerate(batches):
        runs = (
            pc.run_end_encode(batch[name]).run_ends for name in ("file_path", "block")
        )
        offsets = np.append(0, np.union1d(*runs))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["value"]), "\n")
        chunks = batch.drop_columns("value").take(offsets[:-1])
        chunks = chunks.append_column("part", pa.repeat(part, len(chunks)))
        yield chunks.append_column(
            "text", pc.binary_join_element_wise(joined, "", "\n")
        )


def summarize_items(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """At most ``size`` items of a column of lists, with how often each was seen while it was kept.

    When there are too many, all give up as much credit as the best of those that must go has left.
    """
    summary = pa.schema(
        {"item": pa.string(), "seen": pa.int64(), "credit": pa.int64()}
    ).empty_table()
    for batch in batches:
        items, counts = (
            batch.column(0).flatten().cast(pa.string()).value_counts().flatten()
        )
        both = pa.concat_tables(
            [summary, pa.table([items, counts, counts], schema=summary.schema)]
        )
        merged = both.group_by("item", use_threads=False).aggregate(
            [("seen", "sum"), ("credit", "sum")]
        )
        summary = merged.select(["item", "seen_sum", "credit_sum"]).rename_columns(
            summary.column_names
        )
        if len(summary) > size:
            summary = summary.sort_by(
                [("credit", "descending"), ("seen", "descending")]
            )
            credit = pc.subtract(summary["credit"], summary["credit"][size])
            summary = summary.set_column(2, "credit", credit)[:size]
    yield from summary.drop_columns("credit").to_batches()


def count_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label and margin in billionths, the rows of a batch that have the label and lack it."""
    for batch in filter(len, batches):
        levels = np.rint(
            batch["margins"].flatten().to_numpy().reshape(len(batch), -1) * 1e9
        )
        actual = np.zeros(levels.shape, dtype=bool)
        actual[batch["labels"].value_parent_indices(), batch["labels"].flatten()] = True
        for label, (column, has) in enumerate(zip(levels.T, actual.T, strict=True)):
            distinct, level_of = np.unique(column, return_inverse=True)
            yield pa.record_batch(
                {
                    "label_index": np.full(len(distinct), label, np.int32),
                    "level": distinct,
                    "n_positive": np.bincount(level_of[has], minlength=len(distinct)),
                    "n_negative": np.bincount(level_of[~has], minlength=len(distinct)),
                }
            )


class Block(NamedTuple):
    """A batch of examples as one cached value, so that a pass has no rows to convert.

    ``by_term`` is the transposed ``features`` in single precision. It feeds only the gradient,
    which steers the search; the loss, which decides, is always computed in double precision.
    """

    features: SparseRows
    by_term: SparseRows
    labelled_rows: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def from_rows(cls, batch: pa.RecordBatch, n_terms: int) -> Block:
        """From the columns ``indices``, ``values``, ``labels`` and ``fold``."""
        lengths, columns, values = SparseRows.from_arrow(
            batch["indices"], batch["values"]
        )
        features = SparseRows(lengths, _downcast_indexes(columns), values)
        by_term = features._replace(values=values.astype(np.float32)).transposed(
            n_terms
        )
        numbers = (
            batch["labels"].value_parent_indices(),
            batch["labels"].flatten(),
            batch["fold"],
        )
        return cls(
            features,
            by_term,
            *(_downcast_indexes(column.to_numpy()) for column in numbers),
        )

    def label_matrix(self, n_labels: int) -> np.ndarray:
        matrix = np.zeros((len(self.folds), n_labels), dtype=bool)
        matrix[self.labelled_rows, self.labels] = True
        return matrix


def pack_blocks(
    batches: Iterable[pa.RecordBatch], n_terms: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, by_term, *numbers = Block.from_rows(batch, n_terms)
        packed = io.BytesIO()
        for array in (*features, *by_term, *numbers):
            np.save(packed, array)
        yield pa.record_batch({"block": [packed.getvalue()]})


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for value in batch["block"]:
            packed = io.BytesIO(value.as_py())
            arrays = [np.load(packed) for _ in range(9)]
            yield Block(SparseRows(*arrays[:3]), SparseRows(*arrays[3:6]), *arrays[6:])


def census(block: Block, n_labels: int, n_folds: int) -> np.ndarray:
    """Each feature's sum, each feature's sum of squares, and per fold the label and row counts."""
    _, columns, values = block.features
    parts = [
        np.bincount(columns, values**power, len(block.by_term.lengths))
        for power in (1, 2)
    ]
    labels = block.label_matrix(n_labels)
    for fold in range(n_folds):
        parts += [
            labels[block.folds == fold].sum(axis=0),
            [np.sum(block.folds == fold)],
        ]
    return np.concatenate(parts, dtype=np.float64)


def logistic_sums(
    block: Block,
    parameters: np.ndarray,
    label_index: np.ndarray,
    held_out_fold: np.ndarray,
    n_labels: int,
    with_moments: bool,
) -> np.ndarray:
    """The log loss of a block under many models, each a column of ``parameters``.

    A column holds the weights and then the intercept. A column of the result holds the loss, its
    curvature (the second derivative by the intercept) and the gradient. ``with_moments`` appends
    the sums and the sums of squares of the features, each row weighted by its curvature.
    """
    margins = block.features @ parameters[:-1]
    has_label = block.label_matrix(n_labels)
    slopes, curvatures = np.empty((2, *margins.shape), np.float32)
    totals = np.zeros((3, len(label_index)))
    step = 1 + _CELLS_IN_CACHE // (8 * len(label_index))
    for first in range(0, len(margins), step):
        rows = slice(first, first + step)
        sign = 1.0 - 2.0 * has_label[rows].take(label_index, axis=1)
        towards_error = sign * (margins[rows] + parameters[-1])
        # An infinitely right answer adds nothing to any sum, just like a row that is left out.
        towards_error[block.folds[rows, None] == held_out_fold] = -np.inf
        odds = np.exp(-np.abs(towards_error))
        loss = np.maximum(towards_error, 0.0) + np.log1p(odds)
        error_probability = np.where(towards_error > 0, 1.0, odds) / (1.0 + odds)
        slopes[rows] = slope = sign * error_probability
        curvatures[rows] = curvature = error_probability * (1.0 - error_probability)
        totals += [loss.sum(axis=0), curvature.sum(axis=0), slope.sum(axis=0)]
    sums = [totals[:2], block.by_term @ slopes, totals[2]]
    if with_moments:
        squared = block.by_term._replace(values=block.by_term.values**2)
        sums += [block.by_term @ curvatures, squared @ curvatures]
    return np.vstack(sums)


def to_slices(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sum of the arrays, cut into numbered slices that different tasks can add up further."""
    total = None
    for array in arrays:
        total = array.ravel() if total is None else total + array.ravel()
    if total is not None:
        yield _build_slice_batch(
            dict(enumerate(np.array_split(total, min(_N_SLICES, len(total)))))
        )


def sum_slices(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """The sum of the slices that have the same number."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
            totals[number] = totals.get(number, 0.0) + np.frombuffer(cells.as_buffer())
    return totals


def merge_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _build_slice_batch(sum_slices(batches))


def _build_slice_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([values.tobytes() for values in slices.values()], pa.binary())
    return pa.record_batch(
        {"slice": pa.array(list(slices), pa.int32()), "cells": cells}
    )
