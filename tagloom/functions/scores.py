"""Convert a model's per-label margins to probabilities and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    exp,
    negative,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tagloom.functions.arrays import ColumnOrName, string_array
from tagloom.functions.tags import decode_labels


def probability(margin: ColumnOrName) -> Column:
    """Apply the sigmoid ``1 / (1 + exp(-margin))``. An infinite margin yields exactly 0 or 1."""
    return 1 / (1 + exp(negative(margin)))


def predicted_tags(margins: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the labels with a positive margin, sorted by code point. The result may be empty."""
    return sort_array(decode_labels(margins, labels))


def predictions(margins: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the labels with a positive margin as an array of ``struct<tag, probability>``."""

    def build_prediction(margin: Column, tag: Column) -> Column:
        prediction = struct(tag.alias("tag"), probability(margin).alias("probability"))
        return when(margin > 0, prediction)

    return array_compact(zip_with(margins, string_array(labels), build_prediction))


def top_k_labels(margins: ColumnOrName, labels: Sequence[str], k: int) -> Column:
    """Return the top ``k`` labels by margin as ``struct<tag, margin>``, breaking ties by tag."""
    sort_keys = zip_with(
        margins,
        string_array(labels),
        lambda margin, tag: struct(negative(margin).alias("key"), tag.alias("tag")),
    )
    return transform(
        F.slice(sort_array(sort_keys), 1, k),
        lambda entry: struct(
            entry["tag"].alias("tag"), negative(entry["key"]).alias("margin")
        ),
    )
