"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import (
    extract,
    features,
    prediction,
    quality,
    staging,
    tags,
    text,
    training,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    extract,
    staging,
    text,
    tags,
    features,
    training,
    prediction,
    quality,
    upkeep,
)


def named_queries() -> dict[str, Query]:
    """Return every function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
