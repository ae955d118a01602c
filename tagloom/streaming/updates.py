"""Tables maintained incrementally from the stream of question updates.

Each update is first projected to the columns the job needs. The streaming state then keeps the
latest update per question, so a late or duplicate update never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagloom.functions.lemmas import Lexicon
from tagloom.functions.tags import split_tags
from tagloom.operators.changes import union_with_sign, get_latest_updates
from tagloom.operators.extract import is_selected
from tagloom.operators.labels import tag_counts
from tagloom.operators.ranking import item_counts, top_k
from tagloom.operators.scoring import decide_in_parts, tag_questions
from tagloom.settings import Selection
from tagloom.sources.model_store import ModelStore
from tagloom.sources.scratch import scratch_scope
from tagloom.sources.snapshots import KeyedTable, Snapshots
from tagloom.streaming import runtime

_UPDATE_KEYS = ("question_id", "update_id", "updated_at")
BUCKET_ROWS = 250_000


def predictions_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = {"id": "bigint", "update_id": "bigint", "predicted_tags": "array<string>"}
    return KeyedTable(spark, f"{folder}/predictions", schema)


def start_retagging_stream(
    questions: DataFrame,
    updates: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies question inserts, updates and deletes to ``predictions_table``.

    The first run backfills predictions for all ``questions``. After that only updates are scored.
    """
    model_parts = store.load_in_parts()
    checkpoint = f"{folder}/checkpoint"
    table = predictions_table(updates.sparkSession, folder)

    def predict_tags(batch_df: DataFrame, *keep_cols: str) -> DataFrame:
        return decide_in_parts(
            batch_df,
            model_parts,
            lambda df, model: tag_questions(df, lexicon, model, *keep_cols),
        )

    def score_updates(batch_df: DataFrame) -> DataFrame:
        return predict_tags(batch_df, *_UPDATE_KEYS, "is_deleted").drop(
            "model_version", "top_probability"
        )

    def build_writer(scored_df: DataFrame) -> DataStreamWriter:
        writer = get_latest_updates(scored_df).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: table.apply(batch_df, batch_id + 1)
        )

    if not table.exists():
        with scratch_scope():
            table.create(
                predict_tags(questions, "id").withColumn(
                    "update_id", lit(None).cast("long")
                )
            )
    return runtime.start_scoring(
        updates,
        score_updates,
        build_writer,
        checkpoint,
        interval,
        runtime.fits_in_task_memory(lexicon, model_parts),
    )


class TagRanking:
    """An incrementally maintained ranking of the most frequent tags of the selected questions.

    Alongside the ranking, it stores the count of every tag and the tags counted for each question,
    so they can be retracted when the question changes. A micro-batch reads those tags only from
    the buckets containing its questions, and writes only the counts of the affected tags.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        selection: Selection,
        n_labels: int,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        counted_schema = {"id": "bigint", "tags": "string"}
        counts_schema = {"tag": "string", "n_occurrences": "bigint"}
        self._spark = spark
        self._folder = folder
        self._selection = selection
        self._n_labels = n_labels
        self._counted = KeyedTable(
            spark, f"{folder}/counted", counted_schema, bucket_rows=bucket_rows
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", counts_schema, ["tag"])
        self._rankings = Snapshots(
            spark, f"{folder}/ranking", {**counts_schema, "rank": "int"}
        )

    def read(self) -> DataFrame:
        """Return the latest published ranking."""
        return self._rankings.read()

    def start(
        self, questions: DataFrame, updates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``updates``. The first run backfills the counts from all ``questions``."""
        if self._rankings.latest() is None:
            self._counted.create(questions.filter(self._is_counted()))
            self._counts.create(tag_counts(self._counted.read(0)))
            self._publish(0)
        should_delete = col("is_deleted") | ~coalesce(self._is_counted(), lit(False))
        latest_updates = get_latest_updates(
            updates.select(*_UPDATE_KEYS, should_delete.alias("is_deleted"), "tags")
        )
        writer = latest_updates.writeStream.outputMode("update").foreachBatch(
            self._apply
        )
        return runtime.start(
            self._spark, writer, f"{self._folder}/checkpoint", interval
        )

    def _is_counted(self) -> Column:
        return is_selected(self._selection) & isnotnull("tags")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to version ``batch_id`` to produce the next. A replay starts from the same version."""
        self._counted.apply(batch_df, batch_id + 1)
        _, before, after = self._counted.changes_since(batch_id)
        deltas = item_counts(
            union_with_sign(before, after), split_tags("tags"), "tag", col("sign")
        ).drop("n_rows")
        counts = (
            self._counts.look_up(deltas, batch_id).unionByName(deltas).groupBy("tag")
        )
        counts = counts.agg(F.sum("n_occurrences").alias("n_occurrences"))
        self._counts.apply(
            counts.withColumn("is_deleted", col("n_occurrences") == 0), batch_id + 1
        )
        self._publish(batch_id + 1)

    def _publish(self, version: int) -> None:
        self._rankings.write(
            version,
            top_k(self._counts.read(version), self._n_labels, "n_occurrences", "tag"),
        )
