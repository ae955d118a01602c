"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    xxhash64,
)

from tagloom.llm.arrays import text_slices

MAX_BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 10_000


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def row_key() -> Column:
    """Return a non-null join key that is shared only by rows with the same id and text."""
    doc_id = col("doc_id").cast("long")
    return F.struct(
        coalesce(doc_id, lit(0)).alias("id"), xxhash64(doc_id, "text").alias("hash")
    )


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in slices of bounded byte size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(text_col)


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, weight: str | None = None
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with fixed-width columns and one row per key.

    The lookup table is counted, and broadcast if it is small. Otherwise a shuffle hash join is used. If
    ``weight`` names a column of row counts per key, the ``MAX_HOT_KEYS`` most frequent keys are broadcast
    instead to limit skew. No single key then sends more than ``1 / MAX_HOT_KEYS`` of the rows to one task.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    if weight is None:
        return df.join(lookup_df.hint("shuffle_hash"), key, how)
    hot_keys = broadcast(lookup_df.orderBy(desc(weight), key).limit(MAX_HOT_KEYS))
    shuffle_joined = df.join(hot_keys, key, "left_anti").join(
        lookup_df.hint("shuffle_hash"), key, how
    )
    if how == "left_anti":
        return shuffle_joined
    return shuffle_joined.unionByName(
        df.join(hot_keys, key, "inner" if how == "left" else how)
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class definition. The caller must limit its size."""
    return spark.sparkContext.broadcast(_PickleWrapper(value))


class _PickleWrapper:
    """Unpickles as the wrapped value. A plain broadcast would make executors import its class."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
