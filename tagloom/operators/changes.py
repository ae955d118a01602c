"""Convert a feed of question updates into change sets for stored tables.

A change set has one row per key, with ``is_deleted`` and the columns of the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tagloom import schemas
from tagloom.frames import get_latest_rows
from tagloom.functions.lemmas import Lexicon
from tagloom.operators import extract
from tagloom.operators.documents import prepare_text
from tagloom.operators.features import term_stats
from tagloom.settings import Selection


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each question's latest update by ``updated_at``, then ``update_id``, keyed by ``id``."""
    by_id = updates.withColumnRenamed("question_id", "id")
    return get_latest_rows(by_id, ["id"], ["updated_at", "update_id"])


def filter_newer_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest update per ``id`` if it is newer than the already applied ``updated_at, update_id``."""
    applied_versions = applied.selectExpr(
        "id AS noted_id", "(updated_at, update_id) AS noted"
    )
    is_outdated = expr("id = noted_id AND (updated_at, update_id) <= noted")
    newer_updates = get_latest_updates(updates).join(
        applied_versions, is_outdated, "left_anti"
    )
    return newer_updates.withColumnRenamed("id", "question_id")


def compute_extract_changes(
    stored_extract: DataFrame, updates: DataFrame, selection: Selection
) -> DataFrame:
    """Compute the change set that advances a stored extract to the later date of ``selection``.

    Only updated questions are cleaned. The cutoff only moves forward, so a question without an
    update is never inserted. It can only expire, which is detected by filtering the stored extract.
    """
    is_retained = ~col("is_deleted") & coalesce(
        extract.is_selected(selection), lit(False)
    )
    value_columns = [
        when(is_retained, col(name)).alias(name)
        for name in schemas.EXTRACT
        if name != "id"
    ]
    updated = get_latest_updates(updates).select(
        "id", *value_columns, (~is_retained).alias("is_deleted")
    )
    expired = (
        stored_extract.filter(~extract.is_recent(selection))
        .join(updates.selectExpr("question_id AS id").distinct(), "id", "left_anti")
        .selectExpr("id", "true AS is_deleted")
    )
    return extract.clean_html_columns(updated).unionByName(
        expired, allowMissingColumns=True
    )


def diff_snapshots(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Return each key's ``change`` type (added, removed, changed or kept) and its new values."""
    value_columns = [name for name in after.columns if name != key]
    old = before.select(key, struct(*value_columns).alias("old"))
    new = after.select(key, struct(*value_columns).alias("new"))
    change_type_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        WHEN old <=> new THEN 'kept' ELSE 'changed' END AS change"""
    return old.join(new, key, "full").selectExpr(key, change_type_expr, "new.*")


def union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both DataFrames, setting ``sign`` to -1 for ``before`` rows and 1 for ``after`` rows."""
    return before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )


def compute_term_stat_deltas(
    before: DataFrame, after: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the term count deltas from replacing the extract rows ``before`` with ``after``.

    Unchanged text, such as after a vote-only update, cancels out and skips normalization.
    """
    changed_texts = (
        union_with_sign(before, after)
        .groupBy("id", *extract.TEXT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    return term_stats(
        prepare_text(changed_texts, lexicon, clean_markup=False), col("sign")
    )


def apply_count_deltas(counts: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Add ``deltas`` to ``counts`` by key, dropping keys whose ``n_occurrences`` reaches 0."""
    sums = [F.sum(name).alias(name) for name in counts.columns if name != key]
    combined = counts.unionByName(deltas.select(*counts.columns))
    return combined.groupBy(key).agg(*sums).filter("n_occurrences != 0")
