"""Online training on newly tagged questions between full refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagloom.frames import create_small_dataframe
from tagloom.functions.lemmas import Lexicon
from tagloom.learning.refit import (
    extract_labelled_terms,
    partial_fit,
    build_training_set,
)
from tagloom.operators.changes import get_latest_updates
from tagloom.settings import TrainingSettings
from tagloom.sources.model_store import ModelStore
from tagloom.sources.scratch import materialize, scratch_scope
from tagloom.sources.snapshots import KeyedTable, Snapshots
from tagloom.streaming import runtime
from tagloom.streaming.updates import BUCKET_ROWS

_STEP_SEPARATOR = "+step-"
_TRAINED_EXAMPLE_SCHEMA = {"id": "bigint", "content": "bigint"}
_HISTORY_SCHEMA = {
    "model_version": "string",
    "tag": "string",
    "n_examples": "bigint",
    "n_positive": "bigint",
    "log_loss_before": "double",
    "log_loss_after": "double",
}


class OnlineTrainer:
    """Incrementally trains the deployed model on each batch of updates and publishes a new version.

    Step numbers continue from the store's latest version: ``2024-01-31`` is followed by
    ``2024-01-31+step-0000000000``, which sorts after its base and before the next date. A full refresh
    therefore becomes the base for further training as soon as it is published. A store supports only
    one training stream at a time. A step that has not converged in ``max_iterations`` logs a warning.
    """

    def __init__(
        self,
        lexicon: Lexicon,
        store: ModelStore,
        folder: str,
        c: float = TrainingSettings.c,
        max_iterations: int = TrainingSettings.max_iterations,
    ) -> None:
        self._lexicon = lexicon
        self._store = store
        self._folder = folder
        self._c = c
        self._max_iterations = max_iterations
        self._taught = KeyedTable(
            store.spark,
            f"{folder}/taught",
            _TRAINED_EXAMPLE_SCHEMA,
            list(_TRAINED_EXAMPLE_SCHEMA),
            bucket_rows=BUCKET_ROWS,
        )
        self._versions = Snapshots(
            store.spark, f"{folder}/batch_versions", {"model_version": "string"}
        )
        self._history = Snapshots(store.spark, f"{folder}/history", _HISTORY_SCHEMA)

    def history(self) -> DataFrame:
        """Return the mean batch loss before and after training for each published version and label.

        The loss before training is measured on examples that the model has not seen.
        """
        return self._history.read_all()

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start training. Each question is used once per distinct text and tags, not once per vote.

        The state store keeps each question's latest update, including deletes, so updates that are
        already superseded on arrival are never used for training.
        """
        self._store.newest_version()
        self._taught.create()
        latest_updates = get_latest_updates(
            updates.drop("answer_count", "score", "creation_date")
        )
        writer = latest_updates.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )
        return runtime.start(
            self._store.spark, writer, f"{self._folder}/checkpoint", interval
        )

    def _take_batch(self, latest_updates: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            tagged_df = latest_updates.filter("NOT is_deleted AND tags != ''")
            tagged_df = materialize(
                tagged_df.selectExpr("*", "xxhash64(title, body, tags) AS content")
            )
            new_examples = tagged_df.join(
                self._taught.look_up(tagged_df, batch_id),
                list(_TRAINED_EXAMPLE_SCHEMA),
                "left_anti",
            )
            self._learn(new_examples, batch_id)
            self._taught.apply(new_examples, batch_id + 1)

    def _learn(self, examples: DataFrame, batch_id: int) -> None:
        """Train on a batch. A replay restarts from the preceding version, so it is applied only once."""
        spark, version, history_rows = self._store.spark, self._version_of(batch_id), []
        base_version = self._store.newest_version(before=version)
        documents = materialize(
            extract_labelled_terms(
                examples, self._lexicon, self._store.labels(base_version)
            )
        )
        if documents.isEmpty():
            return
        self._versions.write(
            batch_id,
            create_small_dataframe(spark, [(version,)], {"model_version": "string"}),
        )
        with self._store.saving(version) as model_writer:
            for load_part in self._store.load_in_parts(base_version):
                model = load_part()
                with build_training_set(documents, model) as training_set:
                    model, metrics = partial_fit(
                        training_set, model, version, self._c, self._max_iterations
                    )
                model_writer.add(model)
                history_rows += metrics
        self._history.write(
            batch_id,
            create_small_dataframe(
                spark, [(version, *entry) for entry in history_rows], _HISTORY_SCHEMA
            ).coalesce(1),
        )

    def _version_of(self, batch_id: int) -> str:
        """Return the version assigned to the batch before a restart, or else the store's next version."""
        if self._versions.latest(batch_id) == batch_id:
            return self._versions.read(batch_id).first().model_version
        base_version, _, step = self._store.newest_version().partition(_STEP_SEPARATOR)
        return f"{base_version}{_STEP_SEPARATOR}{int(step or -1) + 1:010d}"
