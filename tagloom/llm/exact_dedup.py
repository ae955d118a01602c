"""Exact deduplication with salted aggregation to handle skew, using only built-in DataFrame functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    translate,
    unhex,
    when,
)

from tagloom.llm.tables import MAX_HOT_KEYS, select_id_and_text, look_up
from tagloom.sources.scratch import materialize, temporary_folder


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    n_salts: int = 256,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each row of ``docs``.

    Among rows with the same normalized text, the one with the largest ``doc_id`` is kept. Duplicates
    are aggregated by digest and full content in three stages: per task, per salt, and across salts.
    Only the most frequent digests are salted, so all other texts are shuffled once. Different texts
    whose digests collide are not merged.

    Null text is treated as empty, and empty texts are duplicates of each other. Texts are never
    truncated. A null id ranks below every other id. Identical rows are all counted and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    normalized = select_id_and_text(docs).select(
        "doc_id", normalize(col("text")).alias("content")
    )
    normalized = normalized.withColumn("digest", digest(col("content")))
    with temporary_folder(docs.sparkSession, "exact-dedup") as folder:
        doc_digests = materialize(normalized.drop("content"), folder)
        groups = _aggregate_duplicate_groups(
            normalized, _find_hot_keys(doc_digests), n_salts, folder
        )
        duplicate_digests = groups.groupBy("digest").agg(
            *_merged(), count("*").alias("n_contents")
        )
        duplicate_digests = materialize(
            duplicate_digests.filter(col("group_size") > 1), folder
        )

        resolved = look_up(
            doc_digests, duplicate_digests, "digest", "left", weight="group_size"
        )
        resolved = resolved.fillna(1, ["group_size", "n_contents"]).filter(
            col("n_contents") == 1
        )
        resolved = resolved.select(
            "doc_id",
            coalesce("keep_id", "doc_id").alias("keep_id"),
            "group_size",
            "digest",
        )
        collisions = duplicate_digests.filter(col("n_contents") > 1)
        if not collisions.isEmpty():
            resolved = resolved.unionByName(
                _resolve_duplicates_by_content(
                    look_up(normalized, collisions, "digest", "left_semi")
                )
            )

        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return materialize(
            resolved.select("doc_id", "keep_id", "group_size", is_kept, "digest")
        )


def _find_hot_keys(doc_digests: DataFrame) -> DataFrame:
    duplicate_counts = doc_digests.groupBy("digest").count().filter(col("count") > 1)
    return duplicate_counts.orderBy(desc("count"), "digest").limit(MAX_HOT_KEYS)


def _aggregate_duplicate_groups(
    docs: DataFrame, hot_keys: DataFrame, n_salts: int, folder: str
) -> DataFrame:
    """Return ``digest, keep_id, group_size`` for each distinct content value."""
    # Duplicates within a task get the same salt, so partial aggregation shuffles only one of them.
    salt = when(col("count").isNotNull(), spark_partition_id() % n_salts)
    salted = docs.join(broadcast(hot_keys), "digest", "left").withColumn("salt", salt)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(*_counted())

    is_salted = col("salt").isNotNull()
    partial_groups = materialize(
        partial_groups.withColumn("content", when(is_salted, col("content"))), folder
    )
    merged_groups = (
        partial_groups.filter(is_salted).groupBy("digest", "content").agg(*_merged())
    )
    return merged_groups.unionByName(
        partial_groups.filter(~is_salted).drop("salt")
    ).drop("content")


def _resolve_duplicates_by_content(docs: DataFrame) -> DataFrame:
    return docs.join(docs.groupBy("content").agg(*_counted()), "content").drop(
        "content"
    )


def _counted() -> tuple[Column, Column]:
    return F.max("doc_id").alias("keep_id"), count("*").alias("group_size")


def _merged() -> tuple[Column, Column]:
    return F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
