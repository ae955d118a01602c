"""Sampling and holdout splitting of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from tagloom.llm.tables import select_id_and_text


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for up to ``max_rows`` labelled ids, taking the smallest id hashes.

    Rows are deduplicated by id, keeping the lexicographically largest text. Values of ``label_col``
    other than 0 or 1 are ignored, and ids with conflicting labels or no valid label are excluded.
    """
    label = col(label_col).cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    consistent_labels = consistent_labels.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )
    sampled_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
