"""Shared DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.schemas import Schema, to_ddl


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as one row per label, with exact size statistics for Catalyst."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Unlike a window, ``max_by`` aggregates map-side first, so even a heavily skewed key shuffles
    only one row per task. In streaming, the same aggregation's state rejects late rows.
    """
    values = struct(*(name for name in df.columns if name not in key_cols))
    latest = max_by(values, struct(*order_cols)).alias("_latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_latest.*")


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions evenly across cores before expensive text processing.

    A large table has enough partitions per core to balance the load, so it is returned without
    a shuffle. Counting partitions would execute any upstream shuffle, so ``df`` should have none.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    return (
        df
        if n_partitions >= 2 * n_cores
        else df.repartition(max(n_cores, n_partitions))
    )
