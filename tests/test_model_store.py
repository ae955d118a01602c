"""Tests for saving, loading and publishing models, including recovery from interrupted jobs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tagloom import schemas
from tagloom.jobs import train
from tagloom.jobs.predict import run_tagging
from tagloom.jobs.refresh import run_refresh
from tagloom.settings import TrainingSettings
from tagloom.sources.model_store import ModelError, ModelStore, list_versions
from tagloom.sources.tables import Source
from tagloom.streaming.learn import OnlineTrainer
from tests import samples
from tests.comparing import rows_of
from tests.samples import LEXICON, SELECTION


class SimulatedWriteError(Exception):
    pass


def inject_write_failure(patch, path_fragment):
    original_write = DataFrameWriter.parquet

    def failing_write(writer, path, *args, **kwargs):
        if path_fragment in path:
            raise SimulatedWriteError
        original_write(writer, path, *args, **kwargs)

    patch.setattr(DataFrameWriter, "parquet", failing_write)


def test_model_round_trip(store):
    original, loaded = samples.model(), store.load()
    assert (loaded.version, loaded.labels) == (original.version, original.labels)
    assert loaded.vocabulary.terms == original.vocabulary.terms
    np.testing.assert_array_equal(loaded.weights, original.weights)
    np.testing.assert_array_equal(loaded.intercepts, original.intercepts)


def test_load_from_empty_store_raises(spark, tmp_path):
    with pytest.raises(ModelError, match="no complete model version"):
        ModelStore(spark, str(tmp_path / "nothing")).load()


@pytest.mark.parametrize("version", ["2023-10-31", "2024-01-15"])
def test_failed_save_keeps_current_model_and_can_be_retried(
    store, monkeypatch, version
):
    new_model = samples.model(version, strength=9.0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedWriteError):
        inject_write_failure(patch, "model_labels")
        store.save(new_model)
    assert (store.versions(), store.load().weights.max()) == (["2023-10-31"], 5.0)
    roles = dict(rows_of(list_versions(store.tables()), "model_version", "role"))
    assert roles == {version: "incomplete", "2023-10-31": "current"}

    store.save(new_model)
    assert (store.newest_version(), store.load().weights.max()) == (version, 9.0)


def test_saved_versions_extend_and_override_imported_versions(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.import_tables(samples.model("b").to_tables(spark))
    store.save(samples.model("a"))
    store.save(samples.model("b", strength=7.0))
    assert (store.load().weights.max(), store.load(before="b").version) == (7.0, "a")
    version_rows = rows_of(list_versions(store.tables()))
    assert version_rows == [("a", 4, 3, 3, "previous"), ("b", 4, 3, 3, "current")]


def test_load_rejects_inconsistent_tables(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    tables = samples.model().to_tables(spark)
    store.import_tables(
        tables._replace(vocabulary=tables.vocabulary.filter("term_index < 3"))
    )
    with pytest.raises(ModelError, match="do not fit together"):
        store.load()


def test_save_rejects_invalid_models(store):
    for invalid_model in (
        samples.model("../up"),
        replace(samples.model("z"), labels=[]),
    ):
        with pytest.raises(ModelError):
            store.save(invalid_model)


def test_failed_refresh_keeps_current_model_and_can_be_retried(
    spark, store, tmp_path, monkeypatch
):
    samples.questions(spark, *samples.generate_corpus(200)).write.parquet(
        str(tmp_path / "questions")
    )
    source = Source(str(tmp_path / "questions"))

    def refresh():
        return run_refresh(
            spark, source, str(tmp_path / "staging"), LEXICON, store, SELECTION
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedWriteError):
        inject_write_failure(patch, "model_weights")
        refresh()
    assert store.load().version == "2023-10-31"

    assert set(rows_of(refresh(), "n_train")) == {(160,)}
    assert store.versions() == ["2023-10-31", "2024-01-31"]
    assert rows_of(store.report("2024-01-31"), "tag") == [("c#",), ("java",), ("sql",)]

    holdout = samples.generate_corpus(100, seed=1)
    tagged_df = run_tagging(
        samples.questions(spark, *holdout), LEXICON, store, str(tmp_path / "tagged")
    )
    predicted = dict(rows_of(tagged_df, "id", "predicted_tags"))
    exact_matches = [
        predicted[row["id"]].split("|") == sorted(row["tags"].split("|"))
        for row in holdout
    ]
    assert sum(exact_matches) >= 85


def test_failed_refit_resumes_from_checkpoint(spark, store, tmp_path, monkeypatch):
    questions_df = samples.questions(spark, *samples.generate_corpus(200))
    original_save = train.FitCheckpoint.save
    pass_counts = []

    def refit(checkpoint_name, stop_after=None):
        def save_and_record_passes(self, n_passes, fits):
            original_save(self, n_passes, fits)
            pass_counts[-1] = n_passes
            if n_passes == stop_after:
                raise SimulatedWriteError

        pass_counts.append(0)
        monkeypatch.setattr(train.FitCheckpoint, "save", save_and_record_passes)
        checkpoint_dir = str(tmp_path / checkpoint_name)
        return rows_of(
            train.run_refit(
                questions_df, LEXICON, store, "2024-01-31", checkpoint_dir, save_every=2
            )
        )

    with pytest.raises(SimulatedWriteError):
        refit("progress", stop_after=4)
    assert store.versions() == ["2023-10-31"]
    resumed = refit("progress")
    uninterrupted = refit("fresh progress")

    assert pass_counts[1] < pass_counts[2]
    for actual, expected in zip(resumed, uninterrupted, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:5] == pytest.approx(expected[3:5], rel=1e-5)
        assert actual[4] < actual[3]
    assert [row[4:] for row in resumed if row[0] == "old"] == [(0.0, 0)]
    assert store.load("2023-10-31").weights.max() == 5.0


def test_sharded_training_refit_and_online_learning_match_unsharded(spark, tmp_path):
    train_df, refit_df = (
        samples.questions(spark, *samples.generate_corpus(60, seed)) for seed in (0, 1)
    )
    source = Source(str(tmp_path / "updates"))
    updates = samples.update(1, 1, 0, body="jvm", tags="java"), samples.update(
        2, 2, 0, body="join", tags="sql"
    )
    samples.updates(spark, *updates).write.parquet(source.location)
    settings = TrainingSettings(max_terms=8)
    versions = ["a", "b", "b+step-0000000000"]

    def train_models(max_weights):
        store = ModelStore(spark, str(tmp_path / f"models-{max_weights}"), max_weights)
        report = train.train_on_extract(train_df, LEXICON, store, "a", settings)
        assert rows_of(report, "label_index", "tag") == [
            (0, "c#"),
            (1, "java"),
            (2, "sql"),
        ]
        train.run_refit(
            refit_df, LEXICON, store, "b", f"{store.path}-progress", settings
        )
        trainer = OnlineTrainer(LEXICON, store, f"{store.path}-state")
        trainer.start(
            source.read_stream(spark, schemas.QUESTION_UPDATES)
        ).awaitTermination()
        return map(ModelStore(spark, store.path).load, versions)

    for unsharded, sharded in zip(train_models(24), train_models(16), strict=True):
        assert (unsharded.labels, unsharded.vocabulary.terms) == (
            sharded.labels,
            sharded.vocabulary.terms,
        )
        np.testing.assert_allclose(sharded.weights, unsharded.weights, atol=1e-6)
        np.testing.assert_allclose(sharded.intercepts, unsharded.intercepts, atol=1e-6)


def test_save_failure_between_shards_publishes_nothing(store):
    with pytest.raises(SimulatedWriteError), store.saving("2024-01-31") as draft:
        draft.add(samples.model("2024-01-31"))
        raise SimulatedWriteError
    assert store.versions() == ["2023-10-31"]
