"""Conversions between tag strings, tag arrays and multi-hot label vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    get,
    lit,
    nullif,
    split,
    transform,
)

from tagloom.functions.arrays import (
    ColumnOrName,
    evaluate_once,
    filter_in,
    string_array,
)

SEPARATOR = "|"


def split_tags(tags: ColumnOrName) -> Column:
    """Split a tag string on ``|`` without normalizing. Null or empty input yields an empty array."""
    return coalesce(split(nullif(tags, lit("")), rf"\{SEPARATOR}"), string_array([]))


def join_tags(tags: ColumnOrName) -> Column:
    """Join tags with ``|``. This is the inverse of ``split_tags``."""
    return array_join(tags, SEPARATOR)


def null_if_empty(tags: ColumnOrName) -> Column:
    """Replace an empty array with null."""
    return nullif(tags, string_array([]))


def label_indexes(tags: ColumnOrName, labels: Sequence[str]) -> Column:
    """Encode tags as a sparse vector of distinct indexes into ``labels``, ignoring unknown tags."""
    label_array = string_array(labels)
    return transform(
        array_distinct(filter_in(tags, labels)),
        lambda tag: (array_position(label_array, tag) - 1).cast("int"),
    )


def binarize_labels(tags: ColumnOrName, labels: Sequence[str]) -> Column:
    """Encode tags as a multi-hot 0/1 vector in the order of ``labels``."""
    label_array = string_array(labels)
    return evaluate_once(
        tags,
        lambda row_tags: transform(
            label_array, lambda tag: array_contains(row_tags, tag).cast("int")
        ),
    )


def decode_labels(vector: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the labels with a positive value in ``vector``, in the order of ``labels``."""
    label_array = string_array(labels)
    return evaluate_once(
        vector,
        lambda values: F.filter(label_array, lambda _, index: get(values, index) > 0),
    )
