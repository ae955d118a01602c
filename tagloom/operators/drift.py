"""Report how a refresh would change the deployed model's labels and vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tagloom.frames import create_small_dataframe
from tagloom.functions.arrays import sql_is_in
from tagloom.model import Vocabulary
from tagloom.operators.features import smoothed_idf, term_stats
from tagloom.operators.labels import tag_counts
from tagloom.operators.ranking import top_k

_CHANGE_TYPE_EXPR = (
    "IF({old} IS NULL, 'added', IF(is_new, 'kept', 'dropped')) AS change"
)


def _select_old_or_top_k(
    counts: DataFrame, key: str, old_items: Sequence[str], k: int
) -> DataFrame:
    """Return the counts of ``old_items`` and the ``k`` most frequent items, flagging the latter ``is_new``.

    A single top-k query that sorts old items first fetches both sets, so the counts are computed once.
    """
    is_old = expr(sql_is_in(key, old_items))
    limit = len(old_items) + k
    candidates = counts.orderBy(is_old.desc(), desc("n_occurrences"), key).limit(limit)
    ranked = top_k(candidates, limit, "n_occurrences", key)
    return ranked.withColumn("is_new", col("rank") <= k).filter(is_old | col("is_new"))


def label_churn(
    questions: DataFrame, old_labels: Sequence[str], n_labels: int
) -> DataFrame:
    """Return the labels that a new model would add, drop or keep, with their old and new indices."""
    old_indices = create_small_dataframe(
        questions.sparkSession,
        enumerate(old_labels),
        {"old_index": "bigint", "tag": "string"},
    )
    return (
        _select_old_or_top_k(tag_counts(questions), "tag", old_labels, n_labels)
        .selectExpr(
            "*",
            "IF(is_new, count_if(is_new) OVER (ORDER BY tag) - 1, NULL) AS new_index",
        )
        .join(old_indices, "tag", "full")
        .selectExpr(
            "tag",
            _CHANGE_TYPE_EXPR.format(old="old_index"),
            "old_index",
            "new_index",
            "n_questions",
        )
        .fillna({"n_questions": 0})
    )


def vocabulary_drift(
    documents: DataFrame, old_vocabulary: Vocabulary, max_terms: int
) -> DataFrame:
    """Return the terms that a new vocabulary would add, drop or keep, with their old and new IDF."""
    old_idf = old_vocabulary.to_frame(documents.sparkSession).selectExpr(
        "term", "idf AS old_idf"
    )
    return (
        _select_old_or_top_k(
            term_stats(documents), "term", old_vocabulary.terms, max_terms
        )
        .join(old_idf, "term", "full")
        .selectExpr(
            "term", _CHANGE_TYPE_EXPR.format(old="old_idf"), "old_idf", "doc_freq"
        )
        .fillna({"doc_freq": 0})
        .withColumn("new_idf", smoothed_idf(col("doc_freq"), documents.count()))
    )
