"""Tests for evaluation metrics against their definitions, using margins with many ties and infinities."""

import numpy as np
import pytest

from tagloom.operators import evaluation
from tagloom.sources.model_store import ModelStore
from tests import samples
from tests.comparing import rows_of
from tests.samples import LEXICON, question

LABELS = ["coarse", "close", "never", "always"]
SCORED_SCHEMA = {"margins": "array<double>", "tags": "array<string>"}


@pytest.fixture(scope="module")
def margins_and_truth():
    rng = np.random.default_rng(5)
    coarse = rng.integers(-6, 7, 400) / 2
    close = rng.integers(-40, 40, 400) * 1e-4
    margins = np.column_stack(
        [coarse, close, np.full(400, -np.inf), np.full(400, np.inf)]
    )
    y_true = np.column_stack([coarse, close * 500, coarse, coarse + 99]) > rng.normal(
        size=(400, 4)
    )
    return margins, y_true


@pytest.fixture(scope="module")
def scored(spark, margins_and_truth):
    margins, y_true = margins_and_truth
    tag_lists = [
        [tag for tag, has_tag in zip(LABELS, row) if has_tag] * 2 for row in y_true
    ]
    return samples.table(spark, list(zip(margins, tag_lists)), SCORED_SCHEMA)


def test_auc_equals_fraction_of_correctly_ranked_pairs(scored, margins_and_truth):
    metrics_by_tag = {
        row[0]: row[1:] for row in rows_of(evaluation.tag_auc(scored, LABELS))
    }
    for tag, margins, y_true in zip(
        LABELS, *(matrix.T for matrix in margins_and_truth)
    ):
        positive = margins[y_true][:, None]
        negative = margins[~y_true]
        pair_scores = (positive > negative) + (positive == negative) / 2
        auc = pytest.approx(pair_scores.mean()) if pair_scores.size else None
        assert metrics_by_tag[tag] == (len(positive), len(negative), auc)


def test_tuned_thresholds_match_exhaustive_search(scored, margins_and_truth):
    metrics_by_tag = {
        row[0]: row[1:] for row in rows_of(evaluation.tune_thresholds(scored, LABELS))
    }
    for tag, margins, y_true in zip(
        LABELS, *(matrix.T for matrix in margins_and_truth)
    ):
        candidates = []
        for percent in range(1, 100):
            y_pred = 1 / (1 + np.exp(-margins)) > percent / 100
            tp = (y_pred & y_true).sum()
            fp = (y_pred & ~y_true).sum()
            fn = (~y_pred & y_true).sum()
            candidates.append((percent, tp, fp, fn, 2 * tp / (2 * tp + fp + fn)))
        assert metrics_by_tag[tag] == (
            *max(candidates, key=lambda metrics: metrics[-1]),
            candidates[49][-1],
        )


def test_probabilities_zero_and_one_fall_into_edge_bins(scored):
    bins = rows_of(
        evaluation.calibration_bins(scored, LABELS), "tag", "bin", "n_questions"
    )
    assert {("always", 9, 400), ("never", 0, 400)} <= set(bins)


def test_empty_input_returns_one_row_per_label(spark):
    model = samples.model()
    empty_df = samples.questions(spark)
    scored = evaluation.score_against_truth(empty_df, LEXICON, model)
    for metric_fn, expected in (
        (evaluation.per_tag_quality, (0, 0, 0, 0, None, None, None)),
        (evaluation.tag_auc, (0, 0, None)),
        (evaluation.tune_thresholds, (1, 0, 0, 0, 0.0, 0.0)),
    ):
        assert rows_of(metric_fn(scored, model.labels)) == [
            (t, *expected) for t in sorted(model.labels)
        ]
    at_k_df = evaluation.precision_at_k(scored, model.labels, 2)
    assert rows_of(at_k_df) == [(k, 0, None, None, None) for k in (1, 2)]
    overall_df = evaluation.compare_quality(empty_df, LEXICON, [model])
    assert rows_of(overall_df) == [
        (model.version, 0, 3, None, None, None, 0.0, None, None)
    ]


def test_overall_metrics_match_hand_computed_values(spark):
    questions_df = samples.questions(
        spark,
        question(1, body="join", tags="sql|sql|unknown"),
        question(2, body="join", tags="java"),
        question(3, body="help", tags=None),
    )
    [metrics] = rows_of(
        evaluation.compare_quality(questions_df, LEXICON, [samples.model()])
    )
    assert metrics[1:] == pytest.approx(
        (3, 3, 1 / 2, 1 / 2, 1 / 2, 2 / 9, 2 / 9, 2 / 3)
    )


def test_models_over_size_limit_produce_same_metrics(spark, store, tmp_path):
    store.save(samples.model("2024-01-31", strength=2.5))
    limited_store = ModelStore(spark, store.path, max_weights=8)
    questions_df = samples.questions(spark, *samples.generate_corpus(60))
    assert [
        len(model_store.load_in_groups()) for model_store in (store, limited_store)
    ] == [1, 4]

    def compute_metrics(model_store):
        overall_df = evaluation.compare_quality_in_groups(
            questions_df, LEXICON, model_store.load_in_groups()
        )
        scored = evaluation.score_parts_against_truth(
            questions_df, LEXICON, model_store.load_in_parts()
        )
        return rows_of(overall_df), rows_of(evaluation.per_tag_quality(*scored))

    assert compute_metrics(limited_store) == compute_metrics(store)
    target_store = ModelStore(spark, str(tmp_path / "copy"), max_weights=1)
    target_store.copy_version(ModelStore(spark, store.path, max_weights=1))
    assert rows_of(target_store.version_tables().to_frame()) == rows_of(
        store.load().to_frame(spark)
    )
