"""Release job: promote a newly trained model only if it outperforms the deployed model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom import schemas
from tagloom.frames import create_small_dataframe, rebalance_scan
from tagloom.functions.lemmas import Lexicon
from tagloom.jobs.train import publish
from tagloom.learning.trainer import build_examples, fit_one_vs_rest
from tagloom.operators.evaluation import compare_models_by_role
from tagloom.operators.extract import is_selected
from tagloom.settings import Selection, TrainingSettings
from tagloom.sources.model_store import ModelStore
from tagloom.sources.scratch import temporary_folder
from tagloom.sources.snapshots import Snapshots
from tagloom.sources.tables import Source

logger = logging.getLogger(__name__)

CANDIDATE, DEPLOYED = "candidate", "deployed"

_COMPARISON = {
    "role": "string",
    "n_test": "bigint",
    "n_true": "bigint",
    "tp": "bigint",
    "fp": "bigint",
    "micro_f1": "double",
    "model_version": "string",
    "has_won": "boolean",
}


def comparison_table(store: ModelStore, as_of: date) -> Snapshots:
    """Return the table of both models' metrics and the winner, with one snapshot per comparison for ``as_of``."""
    return Snapshots(
        store.spark, f"{store.path}/releases/{as_of.isoformat()}", _COMPARISON
    )


def run_release(
    spark: SparkSession,
    source: Source,
    lexicon: Lexicon,
    store: ModelStore,
    selection: Selection,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a candidate and publish it if its holdout micro F1 strictly exceeds the deployed model's.

    Returns the stored comparison, with ``serving`` flagging the version now used for prediction. The
    decision is written before the model is published, so an interrupted run leaves the deployed model
    in service and is safe to retry. Rerunning a date whose decision has taken effect is a no-op.
    """
    comparisons = comparison_table(store, selection.as_of)
    if not _is_already_decided(comparisons, store):
        questions = rebalance_scan(
            source.read(spark, schemas.QUESTIONS).filter(is_selected(selection))
        )
        _train_and_promote_candidate(
            questions, lexicon, store, selection.as_of, settings
        )
    return comparisons.read().withColumn(
        "serving", col("model_version") == store.newest_version()
    )


def _is_already_decided(comparisons: Snapshots, store: ModelStore) -> bool:
    """Return whether a candidate was already published or lost to the currently deployed model."""
    if comparisons.latest() is None:
        return False
    winner = comparisons.read().filter("has_won").first()
    if winner.role == CANDIDATE:
        return winner.model_version in store.versions()
    return winner.model_version == store.newest_version()


def _train_and_promote_candidate(
    questions: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    as_of: date,
    settings: TrainingSettings,
) -> None:
    deployed_version = store.newest_version()
    # Version the candidate by date, prefixed with the deployed version if needed to sort as the latest.
    candidate_version = max(
        as_of.isoformat(), f"{deployed_version}+{as_of.isoformat()}"
    )
    with temporary_folder(store.spark, "release") as scratch:
        questions = questions.withColumn("source_tags", col("tags"))
        examples = build_examples(
            questions, lexicon, settings, scratch=scratch, kept=("source_tags", "terms")
        )
        training = fit_one_vs_rest(examples, settings, candidate_version)
        holdout = examples.test.selectExpr("source_tags AS tags", "terms")
        models = {
            CANDIDATE: [lambda: training.model],
            DEPLOYED: store.load_in_parts(deployed_version),
        }
        metrics_by_role = {
            row.role: row for row in compare_models_by_role(holdout, models).collect()
        }

    candidate = metrics_by_role[CANDIDATE]
    deployed = metrics_by_role[DEPLOYED]
    is_better = candidate.micro_f1 > deployed.micro_f1
    logger.info(
        "micro F1 is %.4f for the candidate and %.4f for version %s",
        candidate.micro_f1,
        deployed.micro_f1,
        deployed_version,
    )
    comparison_rows = [
        (*candidate, candidate_version, is_better),
        (*deployed, deployed_version, not is_better),
    ]
    comparison_table(store, as_of).append(
        create_small_dataframe(store.spark, comparison_rows, _COMPARISON).coalesce(1)
    )
    if is_better:
        publish([training], store, candidate_version, settings)
