"""Tests for promoting a candidate model only when it outperforms the deployed model."""

from dataclasses import replace
from datetime import date

import pytest

from tagloom.jobs import release
from tagloom.operators.evaluation import compare_models_by_role
from tagloom.plans import features, prediction, training
from tagloom.plans.dataset import Dataset
from tagloom.sources.model_store import ModelStore
from tagloom.sources.tables import Source
from tests import samples
from tests.comparing import rows_of


@pytest.fixture
def run(spark, store, tmp_path):
    samples.questions(spark, *samples.generate_corpus(100)).write.parquet(
        f"{tmp_path}/questions"
    )

    def run_release_job(selection=samples.SELECTION):
        comparison_df = release.run_release(
            spark, Source(f"{tmp_path}/questions"), samples.LEXICON, store, selection
        )
        return rows_of(comparison_df, "role", "model_version", "has_won", "serving")

    return run_release_job


def test_labels_known_only_to_other_model_count_as_false_negatives(spark, store):
    rows = [
        ("sql|sql|c#|rare", ["join"]),
        ("java", ["table"]),
        ("c#", ["jvm"]),
        (None, []),
    ]
    documents_df = samples.table(
        spark, rows, {"tags": "string", "terms": "array<string>"}
    )
    other_model = replace(samples.model(), labels=["sql", "c#", "old"])
    models = {
        "in parts": ModelStore(spark, store.path, max_weights=8).load_in_parts(),
        "other": [lambda: other_model],
    }
    assert rows_of(compare_models_by_role(documents_df, models)) == [
        ("in parts", 4, 4, 1, 2, 2 / 7),
        ("other", 4, 4, 2, 1, 4 / 7),
    ]
    assert rows_of(
        compare_models_by_role(
            documents_df.filter("false"), {"other": [lambda: other_model]}
        )
    ) == [("other", 0, 0, 0, 0, 0.0)]


def test_promotion_is_idempotent_and_rejects_tied_candidate(run, store, tmp_path):
    promoted = [
        ("candidate", "2024-01-31", True, True),
        ("deployed", "2023-10-31", False, False),
    ]
    assert run() == promoted
    assert run() == promoted
    assert len(list((tmp_path / "models" / "versions" / "2024-01-31").iterdir())) == 1

    tied = run(replace(samples.SELECTION, as_of=date(2024, 2, 1)))
    assert tied == [
        ("candidate", "2024-02-01", False, False),
        ("deployed", "2024-01-31", True, True),
    ]
    assert store.versions() == ["2023-10-31", "2024-01-31"]


def test_failed_release_keeps_deployed_model_and_rerun_promotes_candidate(
    run, store, monkeypatch
):
    def failing_publish(*_):
        raise InterruptedError

    store.save(samples.model("2025-01-01"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "publish", failing_publish)
        run()
    assert store.newest_version() == "2025-01-01"
    assert run()[0] == ("candidate", "2025-01-01+2024-01-31", True, True)


def test_promote_model_metrics_match_test_split_predictions(spark, data_dir):
    data = Dataset(spark, data_dir)
    holdout_df = (
        features.train_test_split(spark, data_dir).filter("split = 'test'").select("id")
    )
    tagged_df = holdout_df.join(data.table("questions"), "id").join(
        prediction.tag_all_questions(spark, data_dir), "id"
    )
    rows = rows_of(tagged_df, "id", "tags", "predicted_tags")
    true_labels = {
        (key, tag)
        for key, tags, _ in rows
        for tag in tags.split("|")
        if tag in data.labels + data.model.labels
    }
    predicted = {
        "candidate": set(
            rows_of(
                training.holdout_predictions(spark, data_dir).filter("predicted"),
                "id",
                "tag",
            )
        ),
        "deployed": {
            (key, tag) for key, _, tags in rows for tag in tags.split("|") if tag
        },
    }
    candidate, deployed = rows_of(training.promote_model(spark, data_dir))
    for role, *counts, micro_f1, _ in (candidate, deployed):
        tp = len(predicted[role] & true_labels)
        fp = len(predicted[role] - true_labels)
        assert counts == [len(rows), len(true_labels), tp, fp]
        assert micro_f1 == pytest.approx(2 * tp / (tp + fp + len(true_labels)))
    assert (candidate[-1], deployed[-1]) == (
        candidate[-2] > deployed[-2],
        candidate[-2] <= deployed[-2],
    )
