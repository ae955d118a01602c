"""Jobs that publish a model by training from scratch or refitting the deployed model."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, get, lit

from tagloom import schemas
from tagloom.frames import create_small_dataframe, union_parts
from tagloom.functions.lemmas import Lexicon
from tagloom.learning.logistic import FitResult, InitialState
from tagloom.learning.refit import extract_labelled_terms, refit, build_training_set
from tagloom.learning.trainer import TrainingResult, build_examples, fit_in_parts
from tagloom.model import TagModel
from tagloom.settings import TrainingSettings
from tagloom.sources import staged_files
from tagloom.sources.model_store import ModelStore
from tagloom.sources.scratch import materialize, temporary_folder
from tagloom.sources.snapshots import Snapshots

logger = logging.getLogger(__name__)

_TRAINING_COLUMNS = ("id", "title", "body", "tags")
_CHECKPOINT_SCHEMA = {
    "label_index": "bigint",
    "n_iterations": "int",
    "parameters": "array<double>",
}


def rejects_table(spark: SparkSession, path: str) -> Snapshots:
    """Return the table of quarantined records, with one snapshot per run."""
    return Snapshots(
        spark, path, {"file_name": "string", "problem": "string", "record": "string"}
    )


def load_staged(
    spark: SparkSession,
    staged: DataFrame | str,
    prefix: str = "",
    rejects_path: str | None = None,
    scratch: str | None = None,
    columns: Sequence[str] = tuple(schemas.EXTRACT),
) -> DataFrame:
    """Load valid records from the staged CSV files under ``prefix``, parsing each file once.

    ``staged`` is a folder or a DataFrame of ``file_name, file_text``. Only ``columns`` are kept. Bad
    records are counted in the log and written to the ``rejects_table`` at ``rejects_path``, if given.
    """
    parsed = staged_files.parse_records(
        staged_files.read_staged_records(spark, staged, prefix, scratch)
    )
    valid_records, _ = quarantine_bad_records(
        parsed.select("file_name", *columns, "record", "problem"), rejects_path, scratch
    )
    return valid_records


def quarantine_bad_records(
    parsed: DataFrame, rejects_path: str | None, scratch: str | None
) -> tuple[DataFrame, int]:
    """Materialize parsed records, quarantine bad ones, and return the valid records and the bad record count."""
    counts = Observation()
    parsed = parsed.observe(
        counts, count("problem").alias("bad"), count("*").alias("all")
    )
    parsed = materialize(parsed, scratch)
    level = logging.WARNING if counts.get["bad"] else logging.INFO
    logger.log(level, "%(bad)d of %(all)d staged records are bad", counts.get)
    if rejects_path:
        rejects_table(parsed.sparkSession, rejects_path).append(
            staged_files.select_invalid_records(parsed)
        )
    return staged_files.select_valid_records(parsed), counts.get["bad"]


def run_training(
    staged: DataFrame | str,
    prefix: str,
    lexicon: Lexicon,
    store: ModelStore,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
    rejects_path: str | None = None,
) -> DataFrame:
    """Train on the valid records of staged CSV files, publish the model, and return its report."""
    with temporary_folder(store.spark, "records") as scratch:
        records = load_staged(
            store.spark, staged, prefix, rejects_path, scratch, _TRAINING_COLUMNS
        )
        return train_on_extract(records, lexicon, store, version, settings)


def train_on_extract(
    extract: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on an extract without filtering or cleaning it again, and publish the model.

    A model that exceeds the store's ``max_weights`` is fitted and saved in parts. Returns the report.
    """
    with temporary_folder(store.spark, "examples") as scratch:
        examples = build_examples(
            extract, lexicon, settings, clean_markup=False, scratch=scratch
        )
        with closing(
            fit_in_parts(examples, settings, version, store.max_weights)
        ) as parts:
            return publish(parts, store, version, settings)


def publish(
    parts: Iterable[TrainingResult],
    store: ModelStore,
    version: str,
    settings: TrainingSettings,
) -> DataFrame:
    """Save the parts as one model, along with the training report and settings. Returns the report."""
    settings_json = lit(json.dumps(asdict(settings)))
    reports = []
    with store.saving(version) as draft:
        for part in parts:
            reports.append(part.report(store.spark, draft.n_labels))
            draft.add(part.model, reports[-1].withColumn("settings", settings_json))
    return union_parts(reports)


class FitCheckpoint:
    """Checkpoints training state every ``save_every`` passes so an interrupted fit can resume."""

    def __init__(self, spark: SparkSession, path: str, save_every: int) -> None:
        self._spark = spark
        self._snapshots = Snapshots(spark, path, _CHECKPOINT_SCHEMA)
        self._every = save_every

    def load(self, model: TagModel) -> list[InitialState] | None:
        """Return the latest checkpoint, or None if it is missing or does not match the model's shape."""
        if self._snapshots.latest() is None:
            return None
        rows = self._snapshots.read().toArrow().sort_by("label_index").to_pylist()
        if [len(row["parameters"]) - 1 for row in rows] != list(
            map(len, model.weights)
        ):
            return None
        return [
            InitialState(np.array(row["parameters"]), row["n_iterations"])
            for row in rows
        ]

    def save(self, n_passes: int, fits: list[FitResult]) -> None:
        if n_passes % self._every == 0:
            rows = [
                (
                    index,
                    fit.n_iterations,
                    np.nan_to_num(fit.parameters, posinf=0.0, neginf=0.0),
                )
                for index, fit in enumerate(fits)
            ]
            self._snapshots.append(
                create_small_dataframe(self._spark, rows, _CHECKPOINT_SCHEMA).coalesce(
                    1
                )
            )


def run_refit(
    questions: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    version: str,
    checkpoint_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    save_every: int = 5,
) -> DataFrame:
    """Refit the latest model before ``version`` on the questions and publish it as ``version``.

    An interrupted run resumes from its checkpoint. Returns one row per label, with the
    objective before and after refitting.
    """
    spark = questions.sparkSession
    base_version = store.newest_version(before=version)
    reports = []
    with temporary_folder(spark, "refit") as scratch, store.saving(version) as draft:
        documents = materialize(
            extract_labelled_terms(questions, lexicon, store.labels(base_version)),
            scratch,
        )
        for load_part in store.load_in_parts(base_version):
            model = load_part()
            checkpoint = FitCheckpoint(
                spark,
                f"{checkpoint_dir}/{base_version}/{version}/from-{draft.n_labels}",
                save_every,
            )
            with build_training_set(documents, model) as training_set:
                training, start_objectives = refit(
                    training_set,
                    model,
                    version,
                    settings,
                    checkpoint.load(model),
                    checkpoint.save,
                )
            reports.append(
                _with_start_objectives(training.report(spark), start_objectives)
            )
            draft.add(training.model, reports[-1])
    return union_parts(reports)


def _with_start_objectives(
    report: DataFrame, start_objectives: list[float]
) -> DataFrame:
    return report.select(
        "tag",
        "n_train",
        "n_positive",
        get(lit(start_objectives), col("label_index").cast("int")).alias(
            "start_objective"
        ),
        col("objective").alias("final_objective"),
        "n_iterations",
    )
