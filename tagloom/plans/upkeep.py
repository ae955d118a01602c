"""Queries that incrementally update stored tables from the question change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs import upkeep
from tagloom.operators.extract import extract
from tagloom.plans.dataset import LATER_SELECTION, SELECTION, Dataset
from tagloom.sources.scratch import create_scratch_folder
from tagloom.sources.snapshots import KeyedTable


def merge_question_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into a stored copy of the questions and return the result."""
    data = Dataset(spark, data_dir)
    table = upkeep.question_table(spark, create_scratch_folder(spark, "questions"))
    table.create(data.table("questions"))
    return upkeep.merge_updates(table, data.table("question_updates"))


def _create_extract_table(data: Dataset) -> KeyedTable:
    table = upkeep.extract_table(
        data.spark, create_scratch_folder(data.spark, "extract")
    )
    table.create(extract(data.texts("questions"), SELECTION))
    return table


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance a stored extract's date window by a month and report each question's change type."""
    data = Dataset(spark, data_dir)
    updates = data.table("question_updates")
    return upkeep.advance_extract(_create_extract_table(data), updates, LATER_SELECTION)


def incremental_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored extract's term counts before and after advancing its date window by a month."""
    data = Dataset(spark, data_dir)
    extract_table = _create_extract_table(data)
    stats_table = upkeep.term_stats_table(
        spark, create_scratch_folder(spark, "term-stats")
    )

    def refresh_term_counts(prefix: str) -> DataFrame:
        counts = upkeep.update_term_stats(stats_table, extract_table, data.lexicon)
        return counts.toDF("term", f"{prefix}_occurrences", f"{prefix}_doc_freq")

    old_counts = refresh_term_counts("old")
    upkeep.advance_extract(
        extract_table, data.table("question_updates"), LATER_SELECTION
    )
    return old_counts.join(refresh_term_counts("new"), "term", "full").fillna(0)
