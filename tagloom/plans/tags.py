"""Queries about tags and labels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, to_json

from tagloom.functions import tags
from tagloom.operators import drift, labels, sketches
from tagloom.operators.extract import clean_html_columns
from tagloom.plans.dataset import SELECTION, SETTINGS, Dataset


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's tags as a JSON array."""
    questions = Dataset(spark, data_dir).table("questions")
    return questions.select("id", to_json(tags.split_tags("tags")).alias("tags"))


def flatten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tags of all questions into one row per occurrence."""
    return labels.flatten_tags(Dataset(spark, data_dir).table("questions"))


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags of the selected questions."""
    return labels.distinct_tags(Dataset(spark, data_dir).selected())


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag in the source table."""
    return labels.tag_counts(Dataset(spark, data_dir).table("questions"))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 50 most frequent tags among recent, answered, high-scoring questions as labels."""
    return labels.top_tags(Dataset(spark, data_dir).selected(), SETTINGS.n_labels)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels with zero-based indices assigned in code point order."""
    return top_tags(spark, data_dir).select("label_index", "tag")


def null_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected question's labels, or null if it has none."""
    data = Dataset(spark, data_dir)
    labels_col = tags.join_tags(tags.null_if_empty("tags")).alias("tags")
    return labels.restrict_tags(data.selected(), data.labels).select("id", labels_col)


def drop_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected questions that have at least one label."""
    return (
        Dataset(spark, data_dir)
        .labelled()
        .select("id", tags.join_tags("tags").alias("tags"))
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, labelled questions with columns renamed to ``Body``, ``Title`` and ``Tags``."""
    cleaned = clean_html_columns(Dataset(spark, data_dir).labelled())
    projected = cleaned.select(
        "id", "body", "title", tags.join_tags("tags").alias("tags")
    )
    return projected.withColumnsRenamed(
        {"body": "Body", "title": "Title", "tags": "Tags"}
    )


def keep_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and dropped tag count for each selected question with at least one label."""
    data = Dataset(spark, data_dir)
    with_tag_counts = data.selected().withColumn(
        "n_tags", size(tags.split_tags("tags"))
    )
    return labels.keep_top_tags(with_tag_counts, data.labels).select(
        "id",
        tags.join_tags("tags").alias("tags"),
        expr("bigint(n_tags - size(tags)) AS n_dropped"),
    )


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each question's labels and return the flags with their decoded tags."""
    data = Dataset(spark, data_dir)
    encoded = data.labelled().select(
        "id", tags.binarize_labels("tags", data.labels).alias("bits")
    )
    return encoded.select(
        "id",
        expr("array_join(CAST(bits AS ARRAY<STRING>), '') AS flags"),
        tags.join_tags(tags.decode_labels("bits", data.labels)).alias("decoded"),
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each question's multi-hot label vector into tags."""
    return binarize_labels(spark, data_dir).select("id", "decoded")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of selected questions covered by the top k tags, for every k."""
    return labels.label_coverage(Dataset(spark, data_dir).selected())


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise label co-occurrence to show the dependence that one-vs-rest ignores."""
    return labels.label_cooccurrence(Dataset(spark, data_dir).labelled())


def label_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training questions per label combination."""
    return labels.label_set_counts(Dataset(spark, data_dir).labelled())


def month_ends(end_date: date, n_months: int) -> list[date]:
    """Return ``end_date`` and the preceding ``n_months - 1`` month-end dates, oldest first."""
    dates = [end_date]
    while len(dates) < n_months:
        dates.insert(0, dates[0].replace(day=1) - timedelta(days=1))
    return dates


def rolling_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that each of the last twelve monthly refreshes would have selected."""
    questions = Dataset(spark, data_dir).table("questions")
    dates = month_ends(SELECTION.as_of, 12)
    return labels.rolling_top_tags(questions, SELECTION, dates, SETTINGS.n_labels)


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels a refresh would add, drop or keep relative to the deployed model."""
    data = Dataset(spark, data_dir)
    return drift.label_churn(data.selected(), data.model.labels, SETTINGS.n_labels)


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the source table's 50 most frequent tags in fixed memory, with 0.1% error tolerance."""
    questions = Dataset(spark, data_dir).table("questions")
    all_tags = tags.split_tags("tags")
    frequent_tags = sketches.frequent_items(
        questions, all_tags, SETTINGS.n_labels, 1e-3, "tag"
    )
    return frequent_tags.drop("index")
