"""Compute counts, rankings and running totals without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from tagloom.functions.arrays import ColumnOrName
from tagloom.sources.scratch import materialize


def item_counts(
    df: DataFrame, array_col: ColumnOrName, item_col: str, weight: Column | None = None
) -> DataFrame:
    """Count each distinct array item's ``n_occurrences`` and the ``n_rows`` that contain it.

    Sorting each array identifies an item's first occurrence in a row, so one partial aggregation
    yields both counts and each task shuffles one row per item. Rows are weighted by ``weight``.
    """
    weight = lit(1) if weight is None else weight
    return (
        df.select(sort_array(array_col).alias("items"), weight.alias("weight"))
        # A non-outer explode would add a filter on the array, causing it to be evaluated twice.
        .selectExpr("*", f"posexplode_outer(items) AS (position, {item_col})")
        .filter("position IS NOT NULL")
        .groupBy(item_col)
        .agg(
            expr("sum(weight) AS n_occurrences"),
            expr(
                f"sum(IF({item_col} <=> get(items, position - 1), 0, weight)) AS n_rows"
            ),
        )
    )


def top_k(
    df: DataFrame, k: int, count_col: str, item_col: str, index: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows by ``count_col`` with a ``rank``, breaking ties by lowest ``item_col``.

    If ``index`` is set, add a zero-based index column of that name, ordered by ``item_col``. Each
    task keeps its local top ``k``, so the window functions only run over the final ``k`` rows.
    """
    order_by = [desc(count_col), item_col]
    rank_cols = {"rank": row_number().over(Window.orderBy(*order_by))}
    if index:
        rank_cols[index] = expr(f"bigint(row_number() OVER (ORDER BY {item_col}) - 1)")
    return df.orderBy(*order_by).limit(k).withColumns(rank_cols)


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add a running total for each of ``value_cols``. ``order_by`` must have no ties.

    To scale to any input size, rows are range-partitioned by ``order_by``. Totals are computed
    within each partition, then offset by the sum of the preceding partitions. The offsets table
    has one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in value_cols.items()))
        .select(
            "_range",
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = Window.partitionBy("_range").orderBy(*order_by)
    total_cols = (
        (F.sum(value).over(running_window) + coalesce(f"_before_{name}", lit(0))).alias(
            name
        )
        for name, value in value_cols.items()
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, *total_cols
    )
