"""Deterministic train/test splits that depend only on the ids and the seed, not on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    conv,
    count,
    expr,
    lit,
    pmod,
    startswith,
    substring,
    when,
)

from tagloom.settings import as_fraction
from tagloom.sources.scratch import materialize

_DIGITS_PER_PASS = 3
_MAX_SORTED_IDS = 10_000


def id_hash(seed: int) -> Column:
    """Return the MD5 hex digest of ``<seed>:<id>``."""
    return expr(f"md5(concat('{seed:d}:', id))")


def _numeric_id_hash(seed: int) -> Column:
    return conv(substring(id_hash(seed), 1, 8), 16, 10).cast("long")


def in_stable_test_set(test_fraction: float, seed: int) -> Column:
    """Return a predicate matching about ``test_fraction`` of the ids, independently of other rows."""
    return _numeric_id_hash(seed) < math.floor(as_fraction(test_fraction) * 16**8)


def assign_fold(n_folds: int, seed: int) -> Column:
    """Return the zero-based cross-validation fold of each id."""
    return pmod(_numeric_id_hash(seed), lit(n_folds)).cast("int")


def in_exact_test_set(
    df: DataFrame,
    test_fraction: float,
    seed: int,
    max_sorted_ids: int = _MAX_SORTED_IDS,
) -> Column:
    """Return a predicate matching exactly ``ceil(test_fraction * N)`` of the N distinct ids.

    The test set is the ids with the smallest hashes. The cutoff is found without a global sort:
    each pass counts ids by hash prefix to narrow the search 4,096-fold, until at most
    ``max_sorted_ids`` ids remain. The window functions only run over those 4,096 bucket counts.
    """
    fraction = as_fraction(test_fraction)
    # One-based rank of the last test id among the candidates.
    cutoff_rank = f"ceil(CAST(sum(n) OVER () AS DECIMAL(20)) * {fraction.numerator} / {fraction.denominator})"
    candidates = df.select("id").distinct().withColumn("hash", id_hash(seed))
    for prefix_length in range(_DIGITS_PER_PASS, 32, _DIGITS_PER_PASS):
        bucket = (
            candidates.groupBy(substring("hash", 1, prefix_length).alias("digits"))
            .agg(count("*").alias("n"))
            .selectExpr(
                "*",
                f"bigint({cutoff_rank}) - (sum(n) OVER (ORDER BY digits) - n) AS place",
            )
            .filter("place BETWEEN 1 AND n")
            .first()
        )
        if bucket is None:
            return lit(False)
        candidates = candidates.filter(startswith("hash", lit(bucket.digits)))
        cutoff_rank = bucket.place
        if bucket.n <= max_sorted_ids:
            break
        # Materialize the remaining 1/4,096 of the ids so later passes avoid a full scan and rehash.
        candidates = materialize(candidates)
    cutoff_id, cutoff_hash = (
        candidates.orderBy("hash", "id").offset(cutoff_rank - 1).first()
    )
    return when(id_hash(seed) < cutoff_hash, True).otherwise(
        (col("id") <= cutoff_id) & (id_hash(seed) == cutoff_hash)
    )


def assign_splits(df: DataFrame, is_test: Column) -> DataFrame:
    """Return ``id, split``, where ``split`` is ``test`` or ``train``."""
    return df.select("id", when(is_test, "test").otherwise("train").alias("split"))
