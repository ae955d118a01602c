"""Queries that train models."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tagloom.jobs.predict import run_prediction
from tagloom.jobs.refresh import run_refresh
from tagloom.jobs.release import run_release
from tagloom.jobs.train import run_refit, run_training
from tagloom.learning import experiments, trainer
from tagloom.learning.training_set import Problem
from tagloom.operators.labels import choose_labels
from tagloom.plans.dataset import SELECTION, SETTINGS, STAGING_PREFIX, VERSION, Dataset
from tagloom.settings import TrainingSettings
from tagloom.sources.scratch import create_scratch_folder

BACKTEST_DATES = (date(2023, 4, 30), date(2023, 7, 31), date(2023, 10, 31))
_FITTED = ("n_train", "n_positive", "weight", "intercept")


def _build_examples(
    data: Dataset, settings: TrainingSettings = SETTINGS
) -> trainer.Examples:
    return trainer.build_examples(data.selected_texts(), data.lexicon, settings)


def fit_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for the most frequent tag and return one row per term."""
    data = Dataset(spark, data_dir)
    examples = _build_examples(data)
    problems = [
        Problem(examples.labels.index(tag)) for tag in choose_labels(data.selected(), 1)
    ]
    training = trainer.fit_one_vs_rest(examples, SETTINGS, problems=problems)
    return training.weight_rows(spark).select("term", "tag", *_FITTED)


def fit_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for each of the 50 labels and return one row per label and term."""
    training = trainer.fit_one_vs_rest(
        _build_examples(Dataset(spark, data_dir)), SETTINGS
    )
    return training.weight_rows(spark).select("tag", "term", *_FITTED)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the examples and score the other 20% for every label."""
    examples = _build_examples(Dataset(spark, data_dir))
    training = trainer.fit_one_vs_rest(examples, SETTINGS)
    predictions = experiments.predict_holdout(examples.test, training)
    return predictions.select("id", "tag", "actual", "probability", "predicted")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label holdout metrics for a new model with a vocabulary fit on training data only."""
    settings = replace(SETTINGS, vocabulary_from_train_only=True)
    return experiments.holdout_metrics(
        _build_examples(Dataset(spark, data_dir), settings), settings
    )


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each label with C values of 0.1, 1 and 10 and identify the best on the holdout set."""
    examples = _build_examples(Dataset(spark, data_dir))
    sweep_results = experiments.regularization_sweep(
        examples, SETTINGS, (0.1, 1.0, 10.0)
    )
    return sweep_results.selectExpr(
        "tag", "int(rint(log10(c))) AS c_exponent", "* EXCEPT (tag, c)"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to measure how metrics vary across splits."""
    return experiments.cross_validate(
        _build_examples(Dataset(spark, data_dir)), SETTINGS, 5
    )


def backtest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three past refreshes, evaluating each on questions from the following 90 days."""
    data = Dataset(spark, data_dir)
    questions = data.texts("questions")
    return experiments.backtest(
        questions, data.lexicon, SELECTION, SETTINGS, BACKTEST_DATES, 90
    )


def fit_wide_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with 200 labels and 10,000 terms, and return a per-label report."""
    data = Dataset(spark, data_dir)
    settings = replace(SETTINGS, n_labels=200, max_terms=10_000)
    training = trainer.fit_one_vs_rest(
        _build_examples(data, settings), settings, VERSION
    )
    data.new_store().save(training.model)
    n_terms = lit(len(training.model.vocabulary)).cast("long").alias("n_terms")
    report = training.report(spark)
    return report.select(
        "tag", n_terms, "n_train", "n_positive", "objective", "n_iterations"
    )


def train_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on staged CSV files, then reload the saved model and return its parameters."""
    data = Dataset(spark, data_dir)
    files = data.table("extract_files")
    store = data.new_store()
    rejects_folder = create_scratch_folder(spark, "rejects")
    report = run_training(
        files, STAGING_PREFIX, data.lexicon, store, VERSION, SETTINGS, rejects_folder
    )
    reloaded = (
        store.version_tables(VERSION)
        .to_frame()
        .join(broadcast(report), ["label_index", "tag"])
    )
    return reloaded.select("tag", "term", "label_index", "term_index", "idf", *_FITTED)


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic refresh and return the published model's predictions for all requests."""
    data = Dataset(spark, data_dir)
    store = data.copy_of_store()
    folder = create_scratch_folder(spark, "refresh")
    source = data.source("questions")
    requests = data.texts("tag_requests")
    run_refresh(
        spark, source, f"{folder}/staging", data.lexicon, store, SELECTION, SETTINGS
    )
    predictions = run_prediction(
        requests, data.lexicon, store, f"{folder}/answers", VERSION
    )
    return predictions.select("request_id", "model_version", "tags", "top_probability")


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release job to compare a candidate with the deployed model and report which is served."""
    data = Dataset(spark, data_dir)
    comparison = run_release(
        spark,
        data.source("questions"),
        data.lexicon,
        data.copy_of_store(),
        SELECTION,
        SETTINGS,
    )
    return comparison.drop("model_version", "has_won")


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed model on the selected questions, starting from its stored weights."""
    data = Dataset(spark, data_dir)
    store = data.copy_of_store()
    checkpoint_folder = create_scratch_folder(spark, "progress")
    version = max(VERSION, f"{store.newest_version()}+refit")
    return run_refit(
        data.selected_texts(), data.lexicon, store, version, checkpoint_folder, SETTINGS
    )
