"""Approximate aggregations whose memory use and shuffle size do not grow with cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
)

from tagloom import kernels
from tagloom.functions.arrays import ColumnOrName
from tagloom.operators.evaluation import fill_missing_labels, label_scores
from tagloom.operators.ranking import top_k

_MERGE_GROUPS = 1000
# 2 ** 14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of at most 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def frequent_items(
    df: DataFrame,
    items_col: ColumnOrName,
    k: int,
    relative_error: float,
    output_col: str,
) -> DataFrame:
    """Return ``<output_col>, estimate, rank, index`` for an array column's ``k`` most frequent items.

    Each task builds a bounded-size Misra-Gries summary, and the summaries are summed by item.
    Estimates never exceed the true count, and undercount by at most ``relative_error`` times the
    total number of occurrences.
    """
    summarize = partial(
        kernels.summarize_items, size=max(k, math.ceil(1 / relative_error))
    )
    summaries = df.select(array_compact(items_col)).mapInArrow(
        summarize, kernels.ITEMS_SCHEMA
    )
    estimates = summaries.groupBy(col("item").alias(output_col)).agg(
        F.sum("seen").alias("estimate")
    )
    return top_k(estimates, k, "estimate", output_col, index="index")


def _merge_group() -> Column:
    """Return the salt for a two-stage merge, so that no single task merges every task's sketches."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))


def distinct_terms_per_label(examples: DataFrame) -> DataFrame:
    """Return the example count and a HyperLogLog estimate of the distinct term count per label."""
    return (
        examples.selectExpr("terms", "explode(array_distinct(tags)) AS tag")
        .selectExpr("tag", "posexplode_outer(terms) AS (position, term)")
        .withColumn("merge_group", _merge_group())
        .groupBy("tag", "merge_group")
        .agg(
            expr("count_if(coalesce(position, 0) = 0) AS n"),
            hll_sketch_agg("term", _HLL_REGISTER_BITS).alias("sketch"),
        )
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n_examples"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def probability_quantiles(
    scored: DataFrame, labels: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named probability quantiles per label, one column each, within 0.1% rank error."""
    quantile_cols = (
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    )
    label_stats = (
        label_scores(scored, labels)
        .withColumn("merge_group", _merge_group())
        .groupBy("tag", "merge_group")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("probability", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n_questions"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("tag", "n_questions", *quantile_cols)
    )
    return fill_missing_labels(label_stats, labels, n_questions=0)
