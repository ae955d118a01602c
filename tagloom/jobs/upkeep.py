"""Incremental table maintenance from a question change feed, with cost proportional to the feed size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom import schemas
from tagloom.functions.lemmas import Lexicon
from tagloom.operators import changes
from tagloom.operators.documents import prepare_text
from tagloom.operators.features import term_stats
from tagloom.settings import Selection
from tagloom.sources.snapshots import KeyedTable, Snapshots

_APPLIED_UPDATES_SCHEMA = {
    "id": "bigint",
    "updated_at": "timestamp",
    "update_id": "bigint",
}
_TERM_STATS_SCHEMA = {"term": "string", "n_occurrences": "bigint", "doc_freq": "bigint"}


def question_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.QUESTIONS)


def extract_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.EXTRACT)


def term_stats_table(spark: SparkSession, path: str) -> Snapshots:
    return Snapshots(spark, path, _TERM_STATS_SCHEMA)


@contextmanager
def unapplied_updates(updates: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the updates that are newer than the last applied update for each question.

    Consecutive feeds need this filter because a late row can arrive days after the rows that
    supersede it. The updates are recorded in the table at ``path`` when the ``with`` block succeeds.
    """
    applied_updates = KeyedTable(updates.sparkSession, path, _APPLIED_UPDATES_SCHEMA)
    applied_updates.create()
    pending_updates = changes.filter_newer_updates(updates, applied_updates.read())
    yield pending_updates
    applied_updates.apply(
        pending_updates.selectExpr("question_id AS id", "updated_at", "update_id")
    )


def merge_updates(questions: KeyedTable, updates: DataFrame) -> DataFrame:
    """Merge each question's latest update into the questions table and return the stored table.

    Every update must be newer than the table; see ``unapplied_updates``. Merging the same feed
    again is a no-op.
    """
    questions.apply(changes.get_latest_updates(updates))
    return questions.read()


def advance_extract(
    extract: KeyedTable, updates: DataFrame, selection: Selection
) -> DataFrame:
    """Advance a stored extract to the later as-of date of ``selection``, with the same thresholds.

    Returns every ID in the previous or current extract, with its ``change`` type and new values.
    """
    previous_state = extract.state()
    extract.apply(changes.compute_extract_changes(extract.read(), updates, selection))
    unchanged, before, after = extract.changes_since(previous_state)
    diff = changes.diff_snapshots(before, after)
    return diff.unionByName(unchanged.withColumn("change", lit("kept")))


def update_term_stats(
    stats: Snapshots, extract: KeyedTable, lexicon: Lexicon
) -> DataFrame:
    """Synchronize the stored term counts with a stored extract and return them.

    The first call does a full count. Each snapshot is numbered by the extract state it describes,
    so later calls read only the changes since that state and never count a change twice.
    """
    last_counted_state = stats.latest()
    current_state = extract.state()
    if last_counted_state is None:
        stats.write(
            current_state,
            term_stats(prepare_text(extract.read(), lexicon, clean_markup=False)),
        )
    elif last_counted_state < current_state:
        _, before, after = extract.changes_since(last_counted_state)
        deltas = changes.compute_term_stat_deltas(before, after, lexicon)
        stats.write(
            current_state, changes.apply_count_deltas(stats.read(), deltas, "term")
        )
    return stats.read()
