"""Shared helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence, Sized
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagloom.functions.lemmas import Lexicon, LexiconTables
from tagloom.kernels import is_first_occurrence
from tagloom.sources.folders import Folder
from tagloom.sources.model_store import ModelError
from tagloom.sources.scratch import is_local, scratch_scope

# State grows with the number of requests or updated questions, so keep it on disk and upload only
# each batch's changes. A state store already configured on the session takes precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes the backlog and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session's settings at startup, so the overrides are only needed until then.
    with _query_start_lock, _override_settings(spark, _get_state_settings(spark)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def fits_in_task_memory(lexicon: Lexicon | LexiconTables, model_parts: Sized) -> bool:
    """Check whether the lexicon and the whole model fit in each task, making scoring a projection."""
    return isinstance(lexicon, Lexicon) and len(model_parts) == 1


def start_scoring(
    stream_df: DataFrame,
    score_batch: Callable[[DataFrame], DataFrame],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    interval: str | None,
    is_projection: bool,
) -> StreamingQuery:
    """Start the query ``build_writer(score_batch(stream_df))``. The writer must deduplicate its input.

    Scoring that needs joins or multiple passes cannot run in a streaming plan. In that case, each
    micro-batch is scored as a static DataFrame and relayed through files in the checkpoint to a second
    query, which finishes before the batch commits. A replayed batch only relays duplicates.

    The two modes keep different state. A relay checkpoint stays in relay mode with any model, while
    one created in projection mode cannot be used with a model or lexicon that requires the relay.
    """
    spark = stream_df.sparkSession
    checkpoint_folder = Folder(stream_df.sparkSession, checkpoint)
    relay_folder = checkpoint_folder / "relay"
    if not relay_folder.exists():
        if is_projection:
            return start(
                spark, build_writer(score_batch(stream_df)), checkpoint, interval
            )
        if (checkpoint_folder / "offsets").names():
            raise ModelError(
                f"the model or lexicon has outgrown the stream in {checkpoint}; start a new one"
            )
    staging_path = (relay_folder / "rows").create().path

    def relay_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            scored_df = score_batch(batch_df)
            scored_df.write.parquet(staging_path, mode="append")
        relayed_df = spark.readStream.schema(scored_df.schema).parquet(staging_path)
        start(
            spark, build_writer(relayed_df), (relay_folder / "checkpoint").path, None
        ).awaitTermination()

    return start(
        spark, stream_df.writeStream.foreachBatch(relay_batch), checkpoint, interval
    )


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_SETTINGS.items()
    }
    if is_local(spark):
        # State partitions are never coalesced, and one machine gains nothing from more partitions than cores.
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
        )
    return settings


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drop_duplicates(
    stream_df: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate on the integer ``keys`` across batches, keeping the first row for each key.

    Streaming ``dropDuplicates`` does no partial aggregation and would send every duplicate of a hot key
    to one task. Each Arrow batch is therefore deduplicated first; only the keys leave the JVM for that.

    ``state_ttl`` bounds the state size. The watermark uses processing time, so no row is dropped as late.
    """
    is_first = arrow_udf(is_first_occurrence, "boolean").asNondeterministic()
    prefiltered_df = stream_df.filter(is_first(*keys))
    if state_ttl is None:
        return prefiltered_df.dropDuplicates(list(keys))
    watermarked_df = prefiltered_df.withColumn(
        "_arrived_at", current_timestamp()
    ).withWatermark("_arrived_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived_at")
