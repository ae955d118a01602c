"""Count tags and select the most frequent ones as model labels.

Functions that take ``questions`` expect ``tags`` to be the raw string. Those that take ``labelled``
expect the output of ``keep_top_tags``, where ``tags`` is an array of labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    try_divide,
)

from tagloom.functions.arrays import filter_in, string_array
from tagloom.functions.dates import utc_day
from tagloom.functions.tags import join_tags, label_indexes, split_tags
from tagloom.operators.extract import created_through, is_selected
from tagloom.operators.ranking import item_counts, running_totals, top_k
from tagloom.settings import Selection
from tagloom.sources.scratch import materialize

_HEAD_TAGS = 1000


def flatten_tags(questions: DataFrame) -> DataFrame:
    """Explode tags into one ``id, tag_position, tag`` row per occurrence."""
    return questions.select(
        "id", posexplode(split_tags("tags")).alias("tag_position", "tag")
    )


def distinct_tags(questions: DataFrame) -> DataFrame:
    """Return the distinct tags across all questions."""
    return flatten_tags(questions).select("tag").distinct()


def tag_counts(questions: DataFrame) -> DataFrame:
    """Return ``tag, n_occurrences, n_questions``. Occurrences include duplicates in a question."""
    counts = item_counts(questions, split_tags("tags"), "tag")
    return counts.withColumnRenamed("n_rows", "n_questions")


def top_tags(questions: DataFrame, n_labels: int) -> DataFrame:
    """Return ``tag, n_occurrences, rank, label_index`` for the most frequent tags."""
    counts = (
        flatten_tags(questions).groupBy("tag").agg(count("*").alias("n_occurrences"))
    )
    return top_k(counts, n_labels, "n_occurrences", "tag", index="label_index")


def choose_labels(questions: DataFrame, n_labels: int) -> list[str]:
    """Return the most frequent tags sorted by code point, matching their ``label_index`` order."""
    return sorted(
        row.tag for row in top_tags(questions, n_labels).select("tag").collect()
    )


def restrict_tags(questions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Split ``tags`` into an array filtered to ``labels``, preserving order and duplicates."""
    return questions.withColumn("tags", filter_in(split_tags("tags"), labels))


def drop_untagged(df: DataFrame) -> DataFrame:
    """Drop the rows whose ``tags`` array is empty or null."""
    return df.filter("array_size(tags) > 0")


def keep_top_tags(questions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return questions with at least one label, replacing ``tags`` with their array of labels."""
    return drop_untagged(restrict_tags(questions, labels))


def label_coverage(questions: DataFrame, head_size: int = _HEAD_TAGS) -> DataFrame:
    """Compute, for each tag, the fraction of questions covered by all tags up to its rank.

    Each question is attributed to its top-ranked tag. The most frequent tags would skew a join, so
    they are ranked with an inline lookup. Only questions with none of them are joined to the
    counts, so no join key accounts for more than ``1 / head_size`` of all occurrences.
    """
    counts = materialize(tag_counts(questions).drop("n_questions"))
    order_by = [desc("n_occurrences"), "tag"]
    head_tags = [
        row.tag for row in counts.orderBy(*order_by).limit(head_size).collect()
    ]

    tagged = questions.select("id", split_tags("tags").alias("tags"))
    best_in_head = get(
        string_array(head_tags), array_min(label_indexes("tags", head_tags))
    )
    best_in_tail = (
        tagged.filter(size(filter_in("tags", head_tags)) == 0)
        .selectExpr("id", "explode(tags) AS tag")
        .join(counts, "tag")
        .groupBy("id")
        .agg(expr("min_by(tag, (-n_occurrences, tag)) AS tag"))
    )
    best_tags = tagged.select(best_in_head.alias("tag")).union(
        best_in_tail.select("tag")
    )
    tag_totals = (
        best_tags.selectExpr("tag", "0 AS n_occurrences", "1 AS n_added")
        .union(counts.selectExpr("tag", "n_occurrences", "0"))
        .groupBy("tag")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_added").alias("n_added"),
        )
        .filter("n_occurrences > 0")
    )
    ranked = running_totals(
        tag_totals, order_by, {"rank": lit(1), "n_covered": col("n_added")}
    )
    coverage = try_divide("n_covered", lit(questions.count()))
    return ranked.select("tag", "rank", "n_added", "n_covered", coverage.alias("share"))


def _count_label_sets(labelled: DataFrame) -> DataFrame:
    labels = expr("sort_array(array_distinct(tags)) AS labels")
    return labelled.groupBy(labels).agg(count("*").alias("n_questions"))


def label_set_counts(labelled: DataFrame) -> DataFrame:
    """Count the questions with each combination of labels."""
    total = labelled.selectExpr("count(*)").scalar()
    return _count_label_sets(labelled).select(
        join_tags("labels").alias("label_set"),
        size("labels").alias("n_labels"),
        "n_questions",
        try_divide("n_questions", total).alias("share"),
    )


def label_cooccurrence(labelled: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of labels.

    Questions are first aggregated by label set, then expanded into a co-occurrence matrix. Its
    diagonal holds the per-label counts, so the window functions only run over that matrix.
    """
    matrix = (
        _count_label_sets(labelled)
        .selectExpr("*", "posexplode(labels) AS (i, tag_a)")
        .selectExpr("*", "posexplode(slice(labels, i + 1, size(labels))) AS (j, tag_b)")
        .groupBy("tag_a", "tag_b")
        .agg(
            expr("sum(n_questions) AS n_both"),
            expr("sum(IF(i = 0 AND j = 0, n_questions, 0)) AS n_counted_once"),
        )
    )
    diagonal = "max(IF(tag_a = tag_b, n_both, 0))"
    return (
        matrix.selectExpr(
            "*",
            f"{diagonal} OVER (PARTITION BY tag_a) AS n_a",
            f"{diagonal} OVER (PARTITION BY tag_b) AS n_b",
            "double(sum(n_counted_once) OVER ()) AS n",
        )
        .filter("tag_a < tag_b")
        .selectExpr(
            "tag_a",
            "tag_b",
            "n_both",
            "n_a",
            "n_b",
            "n_both * n / (double(n_a) * n_b) AS lift",
        )
    )


def rolling_top_tags(
    questions: DataFrame, selection: Selection, dates: Sequence[date], n_labels: int
) -> DataFrame:
    """Return the labels a refresh would have selected as of each date, with their previous rank.

    A single scan counts tags per day; only those counts are replicated across overlapping windows.
    """
    dates = sorted(set(dates))
    in_any_window = is_selected(replace(selection, as_of=dates[0])) & created_through(
        dates[-1]
    )
    tag_window = "OVER (PARTITION BY tag ORDER BY step)"
    return (
        questions.filter(in_any_window)
        .select(
            utc_day("creation_date").alias("day"),
            explode(split_tags("tags")).alias("tag"),
        )
        .groupBy("day", "tag")
        .count()
        .select("*", posexplode(lit(dates)).alias("step", "as_of"))
        .filter(datediff("as_of", "day").between(0, selection.max_age_days))
        .groupBy("step", "as_of", "tag")
        .agg(F.sum("count").alias("n_occurrences"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY step ORDER BY n_occurrences DESC, tag) AS rank",
        )
        .filter(col("rank") <= n_labels)
        .selectExpr(
            "* EXCEPT (step)",
            f"IF(lag(step) {tag_window} = step - 1, lag(rank) {tag_window}, NULL) AS previous_rank",
        )
    )
