"""Periodic refresh job: extract questions, retrain from scratch and publish the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.lemmas import Lexicon
from tagloom.jobs.extract import run_extract
from tagloom.jobs.train import train_on_extract
from tagloom.settings import Selection, TrainingSettings
from tagloom.sources.model_store import ModelStore
from tagloom.sources.tables import Source


def run_refresh(
    spark: SparkSession,
    source: Source,
    staging_path: str,
    lexicon: Lexicon,
    store: ModelStore,
    selection: Selection,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the lookback window, publish a model versioned by the as-of date, and return its report.

    Prediction uses the previous model until the final write. An interrupted run is safe to retry,
    and a rerun leaves a single version for its date. The job writes the staged files itself, so it
    reads them directly, without materializing a copy to quarantine bad records.
    """
    extract = run_extract(spark, source, staging_path, selection)
    return train_on_extract(
        extract, lexicon, store, selection.as_of.isoformat(), settings
    )
