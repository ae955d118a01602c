"""Streaming tests for duplicates and late data across batches, restarts, and pre-commit crashes."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tagloom import kernels, schemas
from tagloom.functions.lemmas import LexiconTables
from tagloom.operators.scoring import tag_questions
from tagloom.sources.model_store import ModelError, ModelStore
from tagloom.sources.scratch import get_checkpoint_root
from tagloom.sources.tables import Source
from tagloom.streaming import predict, runtime, updates
from tagloom.streaming.extract import start_extract_stream
from tagloom.streaming.learn import OnlineTrainer
from tests import samples
from tests.comparing import rows_of
from tests.samples import LEXICON, SELECTION, question, make_request, update, utc

START_HOUR = "int((unix_seconds(window_start) - 1705708800) / 3600)"


class StreamHarness:
    """Runs a streaming job to completion for each batch of input rows."""

    def __init__(self, spark, folder, schema, job):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._job = job

    def deliver(self, *rows):
        input_path = str(self._folder / "inbox")
        samples.table(self._spark, rows, self._schema).write.parquet(
            input_path, mode="append"
        )
        self._job(
            Source(input_path).read_stream(self._spark, self._schema)
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the latest commit file to simulate a crash between a batch's write and its commit."""
        commits_dir = self._folder / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.fixture(params=[1000, 8], ids=["whole", "in_parts"])
def sized_store(request, spark, store):
    """Return a model store with a size limit above or below the sample model's 12 weights."""
    return ModelStore(spark, store.path, request.param)


def make_prediction_harness(spark, store, folder, lexicon=LEXICON, **options):
    paths = {
        "output": str(folder / "answers"),
        "checkpoint": str(folder / "checkpoint"),
    }
    job = partial(
        predict.start_prediction_stream,
        lexicon=lexicon,
        store=store,
        **paths,
        **options,
    )
    return StreamHarness(spark, folder, schemas.TAG_REQUESTS, job)


def test_extract_stream_writes_each_question_once(spark, tmp_path):
    paths = {
        "output": str(tmp_path / "staged"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    job = partial(start_extract_stream, selection=SELECTION, **paths)
    harness = StreamHarness(spark, tmp_path, schemas.QUESTIONS, job)
    harness.deliver(question(1).values(), question(2, score=0).values())
    harness.forget_last_commit()
    harness.deliver(question(3, creation_date=utc(2022, 6, 10), body="").values())
    assert rows_of(spark.read.parquet(paths["output"]), "id", "body") == [
        (1, "A body"),
        (3, ""),
    ]


def test_requests_are_scored_exactly_once_with_current_model(spark, store, tmp_path):
    harness = make_prediction_harness(spark, store, tmp_path)
    harness.deliver(make_request(1, "join", hour=20), (2, utc(2024, 1, 20), "{"))
    harness.forget_last_commit()
    store.save(samples.model("2024-01-31", strength=0.0))
    harness.deliver(make_request(1, "join", hour=20), make_request(3, "join", hour=0))

    responses_df = spark.read.parquet(str(tmp_path / "answers"))
    assert rows_of(responses_df, "request_id", "status", "model_version", "tags") == [
        (1, "ok", "2023-10-31", "sql"),
        (2, "malformed", "2023-10-31", None),
        (3, "ok", "2024-01-31", ""),
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_any_model_and_lexicon_size_scores_exactly_once_and_cleans_up_temp_files(
    spark, store, tmp_path
):
    lexicon_rows = zip(LEXICON.stop_words), zip(LEXICON.verbs), LEXICON.irregular_verbs
    lexicon_tables = LexiconTables(
        *(
            samples.table(spark, rows, schemas.TABLES[name])
            for rows, name in zip(lexicon_rows, LexiconTables._fields)
        )
    )
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    paths_before = set(checkpoint_root.iterdir())

    harness = make_prediction_harness(
        spark, ModelStore(spark, store.path, 8), tmp_path, lexicon_tables
    )
    harness.deliver(make_request(1, "JOINS of the JVM"), (2, utc(2024, 1, 20), "{"))
    harness.forget_last_commit()
    make_prediction_harness(spark, store, tmp_path).deliver(
        make_request(1, "JOINS of the JVM"), make_request(3, "table")
    )

    responses_df = spark.read.parquet(str(tmp_path / "answers"))
    assert rows_of(responses_df, "request_id", "tags") == [
        (1, "java|sql"),
        (2, None),
        (3, "sql"),
    ]
    assert set(checkpoint_root.iterdir()) == paths_before


def test_checkpoint_from_unsharded_model_rejects_sharded_model(spark, store, tmp_path):
    make_prediction_harness(spark, store, tmp_path).deliver(make_request(1, "join"))
    with pytest.raises(ModelError, match="outgrown"):
        make_prediction_harness(
            spark, ModelStore(spark, store.path, 8), tmp_path
        ).deliver(make_request(2, "jvm"))


def test_max_delay_does_not_drop_late_requests(spark, store, tmp_path):
    harness = make_prediction_harness(spark, store, tmp_path, max_delay="2 hours")
    harness.deliver(make_request(1, "join", hour=20))
    harness.deliver(
        make_request(1, "join", hour=20),
        make_request(2, "jvm", hour=19),
        make_request(3, "jvm", hour=0),
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answers")), "request_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_skewed_key_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "IF(id < 10, id, 7) AS request_id"
    )
    assert rows_of(runtime.drop_duplicates(skewed_df, ["request_id"])) == list(
        zip(range(10))
    )
    is_first = kernels.is_first_occurrence(
        pa.array([7, 7, 8, 7]), pa.array([1, 1, 1, 2])
    )
    assert is_first.to_pylist() == [True, False, True, True]


def test_stream_fails_to_start_without_model(spark, tmp_path):
    with pytest.raises(ModelError):
        make_prediction_harness(
            spark, ModelStore(spark, str(tmp_path)), tmp_path
        ).deliver(make_request(1, ""))
    assert not spark.streams.active


def run_monitoring_job(spark, store, folder, start_stream):
    job = partial(start_stream, lexicon=LEXICON, store=store, folder=str(folder))
    harness = StreamHarness(spark, folder, schemas.TAG_REQUESTS, job)
    harness.deliver(make_request(1, "join", hour=0), make_request(2, "jvm", hour=20))
    harness.forget_last_commit()
    late_requests = (
        make_request(3, "table help", hour=0),
        make_request(4, "x", hour=0),
        (5, utc(2024, 1, 20), "{"),
    )
    harness.deliver(make_request(1, "join", hour=0), *late_requests)


def test_hourly_counts_include_late_requests_and_ignore_duplicates(
    spark, sized_store, tmp_path
):
    run_monitoring_job(
        spark,
        sized_store,
        tmp_path,
        partial(predict.start_hourly_tags_stream, max_delay="2 hours"),
    )
    counts_df = predict.hourly_tags_table(spark, str(tmp_path)).read()
    assert rows_of(counts_df, expr(START_HOUR), "tag", "n_requests") == [
        (0, "sql", 2),
        (20, "java", 1),
    ]


def test_health_windows_include_late_requests_and_ignore_duplicates(
    spark, sized_store, tmp_path
):
    run_monitoring_job(
        spark, sized_store, tmp_path, predict.start_request_health_stream
    )
    health_df = predict.request_health_table(spark, str(tmp_path)).read()
    assert rows_of(health_df.withColumn("window_start", expr(START_HOUR))) == [
        *((hour, 4, 1, 0, 1, 3, 2, 2 / 3) for hour in range(-5, 1)),
        *((hour, 1, 0, 0, 0, 1, 1, 1.0) for hour in range(15, 21)),
    ]


QUESTIONS = [
    question(n, body="join", tags=t) for n, t in ((1, "sql|sql"), (2, "go"), (3, "sql"))
]
INITIAL_UPDATES = [
    update(1, 1, 5, body="jvm", tags="java"),
    update(2, 2, 5, is_deleted=True),
]
LATE_UPDATES = [
    update(3, 1, 1, tags="stale"),
    update(4, 2, 1, tags="stale"),
    INITIAL_UPDATES[0],
]
NEW_QUESTION_UPDATE = update(5, 4, 1, body="class", tags="java")


def test_predictions_reflect_latest_updates(spark, sized_store, tmp_path):
    initial_df = samples.questions(spark, *QUESTIONS)
    job = partial(
        updates.start_retagging_stream,
        initial_df,
        lexicon=LEXICON,
        store=sized_store,
        folder=str(tmp_path),
    )
    harness = StreamHarness(spark, tmp_path, schemas.QUESTION_UPDATES, job)
    harness.deliver(*INITIAL_UPDATES)
    harness.forget_last_commit()
    harness.deliver(*LATE_UPDATES, NEW_QUESTION_UPDATE)
    table = updates.predictions_table(spark, str(tmp_path))
    assert rows_of(table.read()) == [
        (1, 1, ["java"]),
        (3, None, ["sql"]),
        (4, 5, ["java"]),
    ]


def test_tag_ranking_retracts_superseded_counts(spark, tmp_path):
    ranking = updates.TagRanking(
        spark, str(tmp_path), SELECTION, n_labels=5, bucket_rows=1
    )
    job = partial(ranking.start, samples.questions(spark, *QUESTIONS))
    harness = StreamHarness(spark, tmp_path, schemas.QUESTION_UPDATES, job)
    harness.deliver(*INITIAL_UPDATES)
    assert rows_of(ranking.read()) == [("java", 1, 1), ("sql", 1, 2)]
    harness.forget_last_commit()
    harness.deliver(*LATE_UPDATES, NEW_QUESTION_UPDATE, update(6, 3, 1, score=None))
    assert rows_of(ranking.read()) == [("java", 2, 1)]


def test_online_learning_improves_holdout_accuracy_and_replays_idempotently(
    spark, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(samples.model(strength=0.0))
    holdout_df = samples.questions(spark, *samples.generate_corpus(100, seed=1))

    def count_correct():
        tagged_df = tag_questions(holdout_df, LEXICON, store.load(), "tags")
        return tagged_df.filter(
            "contains(tags, 'sql') = array_contains(predicted_tags, 'sql')"
        ).count()

    training_updates = [
        update(r["id"], r["id"], 0, body=r["body"], tags=r["tags"])
        for r in samples.generate_corpus(300)
    ]
    trainer = OnlineTrainer(LEXICON, store, str(tmp_path))
    harness = StreamHarness(spark, tmp_path, schemas.QUESTION_UPDATES, trainer.start)
    baseline_correct = count_correct()
    harness.deliver(*training_updates)
    trained_model = store.load()
    assert count_correct() >= max(90, baseline_correct + 20)
    assert trained_model.intercepts[-1] == -np.inf

    harness.forget_last_commit()
    harness.deliver(*training_updates)
    assert store.versions() == ["2023-10-31", "2023-10-31+step-0000000000"]
    np.testing.assert_allclose(store.load().weights, trained_model.weights, atol=1e-6)

    store.save(samples.model("2024-01-31"))
    harness.deliver(update(1000, 1000, 0, tags="old"))
    assert store.newest_version() == "2024-01-31+step-0000000000"
    assert np.isfinite(store.load().intercepts).all()
    assert trainer.history().count() == 2 + 3


def test_training_skips_superseded_updates_and_new_stream_continues_versioning(
    spark, store, tmp_path
):
    def make_trainer_and_harness(name):
        trainer = OnlineTrainer(LEXICON, store, str(tmp_path / name))
        return trainer, StreamHarness(
            spark, tmp_path / name, schemas.QUESTION_UPDATES, trainer.start
        )

    trainer, harness = make_trainer_and_harness("first")
    harness.deliver(
        update(1, 1, 5, tags="java"),
        update(2, 2, 1, tags="sql"),
        update(3, 2, 2, is_deleted=True),
    )
    harness.deliver(
        update(4, 1, 1, tags="sql"), update(5, 2, 0, body="late", tags="sql")
    )
    assert rows_of(trainer.history(), "tag", "n_examples", "n_positive") == [
        ("java", 1, 1),
        ("sql", 1, 0),
    ]

    first_model = store.load()
    make_trainer_and_harness("second")[1].deliver(
        update(6, 3, 0, body="class", tags="sql")
    )
    assert store.versions()[1:] == [first_model.version, "2023-10-31+step-0000000001"]
    np.testing.assert_array_equal(
        store.load(first_model.version).weights, first_model.weights
    )
