"""Queries that evaluate the deployed model using author-assigned tags as ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import evaluation, sketches
from tagloom.parallel import run_concurrently
from tagloom.plans.dataset import Dataset


def _score_questions(
    spark: SparkSession, data_dir: str, selected_only: bool = True
) -> tuple[DataFrame, list[str]]:
    data = Dataset(spark, data_dir)
    questions = data.selected_texts() if selected_only else data.texts("questions")
    lexicon, model_parts = run_concurrently(
        spark, [lambda: data.lexicon, data.store.load_in_parts]
    )
    return evaluation.score_parts_against_truth(questions, lexicon, model_parts)


def evaluate_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall and F1 on the selected questions."""
    return evaluation.per_tag_quality(*_score_questions(spark, data_dir))


def evaluate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall metrics for each complete model version to inform promotion or rollback."""
    data = Dataset(spark, data_dir)
    return evaluation.compare_quality_in_groups(
        data.selected_texts(), data.lexicon, data.store.load_in_groups()
    )


def tag_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each label."""
    return evaluation.tag_auc(*_score_questions(spark, data_dir))


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes F1 for each label."""
    return evaluation.tune_thresholds(*_score_questions(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate per tag and bin."""
    return evaluation.calibration_bins(*_score_questions(spark, data_dir))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and hit rate of the top k suggestions for k from 1 to 5."""
    return evaluation.precision_at_k(*_score_questions(spark, data_dir), 5)


def tag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of false negative and false positive tags on the same question."""
    return evaluation.tag_confusion(*_score_questions(spark, data_dir))


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics and label coverage by question month to show when a refresh is due."""
    return evaluation.monthly_quality(*_score_questions(spark, data_dir))


def retag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely missing or incorrect tags across all questions."""
    return evaluation.retag_candidates(
        *_score_questions(spark, data_dir, selected_only=False)
    )


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-label probability quantiles over all questions for volume-based thresholds."""
    scored, labels = _score_questions(spark, data_dir, selected_only=False)
    return sketches.probability_quantiles(
        scored, labels, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
