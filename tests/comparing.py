"""Helpers for comparing tables, ignoring row order."""

import numpy as np
import pyarrow as pa


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to integer microseconds and sort by all columns, floating-point columns last."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), name


def rows_of(table, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, table.select(*(columns or table.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
