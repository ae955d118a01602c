"""Streaming jobs that score incoming requests and monitor the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, inline, try_divide, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagloom.functions.lemmas import Lexicon
from tagloom.functions.messages import MALFORMED, NO_QUESTION
from tagloom.functions.scores import predictions
from tagloom.operators.requests import (
    format_answers,
    score_requests_in_parts,
    tag_requests,
)
from tagloom.operators.scoring import decide_in_parts
from tagloom.sources.model_store import ModelStore
from tagloom.sources.snapshots import KeyedTable
from tagloom.streaming import runtime

_HOURLY_TAGS_SCHEMA = {
    "window_start": "timestamp",
    "tag": "string",
    "n_requests": "bigint",
    "mean_probability": "double",
}
_REQUEST_HEALTH_SCHEMA = {
    "window_start": "timestamp",
    "n_requests": "bigint",
    "n_malformed": "bigint",
    "n_no_question": "bigint",
    "n_empty": "bigint",
    "n_terms": "bigint",
    "n_known": "bigint",
    "known_share": "double",
}


def _deduplicate_requests(df: DataFrame, max_delay: str | None) -> DataFrame:
    """Deduplicate by request id, within and across batches.

    Requests are never dropped as late data. By default, ids stay in state indefinitely. ``max_delay``,
    such as ``"7 days"``, expires an id that long after arrival; a later duplicate is treated as new.
    """
    return runtime.drop_duplicates(df, ["request_id"], max_delay)


def start_prediction_stream(
    requests: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_delay: str | None = None,
    clean_markup: bool = False,
    version: str | None = None,
) -> StreamingQuery:
    """Append one response per request to the Parquet table ``output``.

    The model (``version``, or the latest complete one) is resolved once at startup. To switch or roll
    back, stop the query and call this again with the same checkpoint; earlier responses are preserved.
    """
    model_parts = store.load_in_parts(version)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return decide_in_parts(
            batch_df,
            model_parts,
            lambda df, model: tag_requests(df, lexicon, model, clean_markup),
        )

    def build_writer(tagged_df: DataFrame) -> DataStreamWriter:
        responses = format_answers(_deduplicate_requests(tagged_df, max_delay))
        return responses.writeStream.format("parquet").option("path", output)

    return runtime.start_scoring(
        requests,
        score_batch,
        build_writer,
        checkpoint,
        interval,
        runtime.fits_in_task_memory(lexicon, model_parts),
    )


def hourly_tags_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/windows", _HOURLY_TAGS_SCHEMA, ["window_start", "tag"]
    )


def start_hourly_tags_stream(
    requests: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    folder: str,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Upsert prediction counts per tag and UTC hour into ``hourly_tags_table``."""
    model_parts = store.load_in_parts()
    checkpoint = f"{folder}/checkpoint"

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df, labels = score_requests_in_parts(batch_df, lexicon, model_parts)
        return scored_df.select(
            "request_id",
            "received_at",
            predictions("margins", labels).alias("predictions"),
        )

    def build_writer(predictions_df: DataFrame) -> DataStreamWriter:
        counts = (
            _deduplicate_requests(predictions_df, max_delay)
            .select("received_at", inline("predictions"))
            .groupBy(window("received_at", "1 hour"), "tag")
            .agg(
                count("*").alias("n_requests"),
                avg("probability").alias("mean_probability"),
            )
        )
        return _upsert_windows(counts, hourly_tags_table(store.spark, folder))

    return runtime.start_scoring(
        requests,
        score_batch,
        build_writer,
        checkpoint,
        interval,
        runtime.fits_in_task_memory(lexicon, model_parts),
    )


def request_health_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/windows", _REQUEST_HEALTH_SCHEMA, ["window_start"]
    )


def start_request_health_stream(
    requests: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    folder: str,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Upsert metrics into ``request_health_table`` for six-hour windows that slide every hour.

    The metrics cover rejected requests, empty predictions and the fraction of in-vocabulary terms.
    """
    model_parts = store.load_in_parts()
    checkpoint = f"{folder}/checkpoint"

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df, _ = score_requests_in_parts(batch_df, lexicon, model_parts)
        return scored_df.selectExpr(
            "request_id",
            "received_at",
            "status",
            "array_max(margins) <= 0 AS is_empty",
            "size(terms) AS n_terms",
            "n_known",
        )

    def build_writer(scored_df: DataFrame) -> DataStreamWriter:
        health_metrics = (
            _deduplicate_requests(scored_df, max_delay)
            .groupBy(window("received_at", "6 hours", "1 hour"))
            .agg(
                expr("count(*) AS n_requests"),
                expr(f"count_if(status = '{MALFORMED}') AS n_malformed"),
                expr(f"count_if(status = '{NO_QUESTION}') AS n_no_question"),
                expr("count_if(is_empty) AS n_empty"),
                expr("sum(n_terms) AS n_terms"),
                expr("sum(n_known) AS n_known"),
            )
            .withColumn("known_share", try_divide("n_known", "n_terms"))
        )
        return _upsert_windows(
            health_metrics, request_health_table(store.spark, folder)
        )

    return runtime.start_scoring(
        requests,
        score_batch,
        build_writer,
        checkpoint,
        interval,
        runtime.fits_in_task_memory(lexicon, model_parts),
    )


def _upsert_windows(windowed_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the window aggregates updated by each micro-batch."""
    table.create()
    return (
        windowed_df.withColumn("window_start", col("window.start"))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: table.apply(batch_df, batch_id + 1))
    )
