"""Tests for incremental table maintenance from a change feed."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, xxhash64

from tagloom.jobs import upkeep
from tagloom.operators.extract import extract
from tagloom.settings import Selection
from tagloom.sources.snapshots import KeyedTable
from tests import samples
from tests.comparing import rows_of
from tests.samples import LEXICON, SELECTION, question, update, utc

LATER_SELECTION = Selection(date(2024, 2, 29))
EXPIRING_CREATION_DATE = utc(2022, 7, 8, 23, 59)
QUESTIONS = [
    question(1, body="kept"),
    question(2, body="draft"),
    question(3, body="deleted"),
    question(4, body="aging", creation_date=EXPIRING_CREATION_DATE),
    question(5, body="promoted", score=0),
    question(6, body="redated", creation_date=EXPIRING_CREATION_DATE),
    question(7, body="same"),
]
UPDATES = [
    update(11, 2, minute=5, body="<b>edited</b>", title=None),
    update(11, 2, minute=5, body="<b>edited</b>", title=None),
    update(10, 2, minute=5, body="same instant"),
    update(12, 2, minute=1, body="late"),
    update(13, 3, minute=1, is_deleted=True),
    update(14, 5, minute=1, is_deleted=True),
    update(15, 5, minute=2, body="promoted"),
    update(16, 6, minute=1, body="redated"),
    update(17, 7, minute=1, body="same!"),
    update(18, 99, minute=1, is_deleted=True),
]


def test_changes_apply_in_order_across_compactions(spark, tmp_path):
    schema = {"id": "bigint", "value": "bigint"}
    table = KeyedTable(spark, str(tmp_path), schema, max_pending=2)
    table.create(samples.table(spark, [(1, 0), (2, 0)], schema))
    batches = [
        [(1, 1, False), (3, 1, False)],
        [(1, None, True)],
        [(1, 3, False), (2, None, True)],
    ]
    for batch in batches:
        table.apply(samples.table(spark, batch, {**schema, "is_deleted": "boolean"}))
    table.apply(samples.table(spark, [(1, -1)], schema), number=3)

    assert len(list(tmp_path.glob("base/*/*"))) == 2
    assert rows_of(table.read()) == [(1, 3), (3, 1)]
    assert rows_of(table.read(1)) == [(1, 1), (2, 0), (3, 1)]
    assert list(map(rows_of, table.changes_since(1))) == [
        [(3, 1)],
        [(1, 1), (2, 0)],
        [(1, 3)],
    ]


def test_small_changes_avoid_rewrite_and_full_scan_of_base_snapshot(spark, tmp_path):
    schema = {"id": "bigint", "value": "bigint"}
    table = KeyedTable(spark, str(tmp_path), schema, max_pending=4, bucket_rows=20_000)
    table.create(spark.range(200_000).withColumn("value", xxhash64("id")))
    for step in range(32):
        table.apply(
            spark.sql(
                f"SELECT {step % 8}L AS id, {step}L AS value, {step == 30} AS is_deleted"
            )
        )

    assert len(list(tmp_path.glob("base/*/*"))) == 1
    _, before_df, after_df = table.changes_since(31)
    assert (rows_of(before_df), rows_of(after_df)) == ([(7, 23)], [(7, 31)])
    assert [
        sum("/base/" in file for file in df.inputFiles())
        for df in (before_df, table.read())
    ] == [1, 10]
    assert len(table.read().inputFiles()) == 12
    assert rows_of(table.read().filter("id < 8")) == [
        (key, 24 + key) for key in range(8) if key != 6
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = upkeep.question_table(spark, str(tmp_path))
    table.create(samples.questions(spark, *QUESTIONS))
    updates_df = samples.updates(spark, *UPDATES)
    with pytest.raises(PySparkException, match="stopped"):
        table.apply(
            table.read().withColumn("body", expr("string(raise_error('stopped'))"))
        )
    assert table.read().count() == len(QUESTIONS)

    for _ in range(2):
        assert rows_of(
            upkeep.merge_updates(table, updates_df), "id", "title", "body"
        ) == [
            (1, "A title", "kept"),
            (2, None, "<b>edited</b>"),
            (4, "A title", "aging"),
            (5, "A title", "promoted"),
            (6, "A title", "redated"),
            (7, "A title", "same!"),
        ]


def test_stale_update_in_later_batch_does_not_overwrite_newer_data(spark, tmp_path):
    table = upkeep.question_table(spark, str(tmp_path / "questions"))
    table.create(samples.questions(spark, *QUESTIONS[:3]))
    first_batch = [
        update(1, 1, 5, body="newest"),
        update(2, 2, 5, is_deleted=True),
        update(3, 3, 5),
    ]
    second_batch = [
        update(4, 1, 1, body="late"),
        update(5, 2, 1),
        update(6, 3, 5, body="same instant"),
    ]
    for batch in (first_batch, second_batch):
        with upkeep.unapplied_updates(
            samples.updates(spark, *batch), str(tmp_path / "log")
        ) as unapplied_df:
            upkeep.merge_updates(table, unapplied_df)
    assert rows_of(table.read(), "id", "body") == [(1, "newest"), (3, "same instant")]


def test_extract_and_term_stats_apply_updates_idempotently(spark, tmp_path):
    extract_table = upkeep.extract_table(spark, str(tmp_path / "extract"))
    extract_table.create(extract(samples.questions(spark, *QUESTIONS), SELECTION))
    stats_table = upkeep.term_stats_table(spark, str(tmp_path / "stats"))
    assert ("title", 6, 6) in rows_of(
        upkeep.update_term_stats(stats_table, extract_table, LEXICON)
    )

    updates_df = samples.updates(spark, *UPDATES)
    assert rows_of(
        upkeep.advance_extract(extract_table, updates_df, LATER_SELECTION),
        "id",
        "change",
        "body",
    ) == [
        (1, "kept", "kept"),
        (2, "changed", "edited"),
        (3, "removed", None),
        (4, "removed", None),
        (5, "added", "promoted"),
        (6, "changed", "redated"),
        (7, "kept", "same"),
    ]
    body_term_stats = [
        (term, 1, 1) for term in ("edited", "kept", "promoted", "redated", "same")
    ]
    assert rows_of(upkeep.update_term_stats(stats_table, extract_table, LEXICON)) == [
        *body_term_stats,
        ("title", 4, 4),
    ]

    assert set(
        rows_of(
            upkeep.advance_extract(extract_table, updates_df, LATER_SELECTION), "change"
        )
    ) == {("kept",)}
    assert rows_of(upkeep.update_term_stats(stats_table, extract_table, LEXICON)) == [
        *body_term_stats,
        ("title", 4, 4),
    ]
