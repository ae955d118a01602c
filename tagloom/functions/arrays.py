"""Array expressions, including membership tests against large word lists.

``Column.isin`` makes one JVM call per value, which takes seconds for a lexicon. A SQL expression
sends the whole list in one call, and Catalyst optimizes it into the same hash set.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, get, sort_array, transform

ColumnOrName = Column | str

_NEEDS_NO_ESCAPE = re.compile(r"[\w .#+-]*")


def sql_string(value: str) -> str:
    """Return ``value`` as a SQL literal. Text with special characters is hex-encoded so parser settings cannot alter it."""
    if _NEEDS_NO_ESCAPE.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_is_in(operand: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate that tests ``operand`` against a possibly empty set of strings."""
    literals = ", ".join(sql_string(value) for value in sorted(set(values)))
    return f"({operand} IN ({literals}))" if literals else "false"


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")


def transform_sql(items: ColumnOrName, sql_lambda: str) -> Column:
    """Apply ``transform`` with a function written as a SQL lambda."""
    return call_function("transform", items, expr(sql_lambda))


def filter_sql(items: ColumnOrName, sql_lambda: str) -> Column:
    """Apply ``filter`` with a predicate written as a SQL lambda."""
    return call_function("filter", items, expr(sql_lambda))


def filter_in(items: ColumnOrName, values: Iterable[str]) -> Column:
    """Keep the items that are in ``values``. Unlike ``array_intersect``, this preserves duplicates."""
    return filter_sql(items, f"item -> {sql_is_in('item', values)}")


def filter_not_in(items: ColumnOrName, values: Iterable[str]) -> Column:
    """Keep the items that are not in ``values``. Unlike ``array_except``, this preserves duplicates."""
    return filter_sql(items, f"item -> NOT {sql_is_in('item', values)}")


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    Catalyst would otherwise inline the value into a lambda and compute it for every element.
    """
    return get(transform(array(value), func), 0)


def count_items(items: ColumnOrName) -> Column:
    """Count each distinct item without a shuffle, returning a sorted array of ``struct<item, n>``."""
    run_lengths_sql = """
        sorted -> transform(
            array(filter(
                transform(sorted, (item, i) -> i),
                i -> NOT (sorted[i] <=> get(sorted, i + 1)))),
            ends -> transform(ends, (last, run) -> named_struct(
                'item', sorted[last], 'n', bigint(last - coalesce(get(ends, run - 1), -1))))
        )[0]"""
    return get(transform_sql(array(sort_array(items)), run_lengths_sql), 0)
