"""Read and write a corpus as one Simple-8b-encoded stream of token ids in ``doc_id`` order.

``segments/`` stores the stream, with one file per shard and one record per segment of whole documents::

    shard, first_id     the segment's shard and its token offset within that shard
    n_ids               the number of token ids in the segment
    doc_ids, lengths    the id and token count of each document
    words               Simple-8b words, little-endian
    block_offsets       the word offset of each block, followed by the total word count
    escapes             the token ids referenced by escape words

``shards/`` stores each shard's global token offset. It is written last, so it marks a complete corpus.
Records are stored as uncompressed Parquet, so that Spark's commit protocol makes task retries safe
on every file system that it can write to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64
from pyspark.sql.window import Window

from tagloom.llm import simple8b
from tagloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    split_batches,
)
from tagloom.llm.tables import select_id_and_text, look_up, share
from tagloom.llm.tokenizing import BATCH_BYTES, ID_TYPE, TextEncoder

_SEGMENTS_SCHEMA = (
    "shard long, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "words binary, block_offsets array<long>, escapes array<long>"
)
_SHARDS_SCHEMA = "shard long, shard_start long"

# Records are large, so the writer must check the row group size after every record.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(docs: DataFrame, encoder: TextEncoder, path: str) -> None:
    """Tokenize each text without truncation and write the token ids to a new directory.

    Null or empty text yields only the EOS token. Null document ids sort first, and rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored. Empty input produces an
    empty corpus.
    """
    spark = docs.sparkSession
    broadcast_encoder = share(spark, encoder)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in split_batches(batches, BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            encoded = simple8b.encode(ids)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "first_id": [token_offset],
                    "n_ids": [len(ids)],
                    "doc_ids": _singleton_list_array(batch["doc_id"]),
                    "lengths": _singleton_list_array(np.diff(offsets)),
                    "words": [encoded.words.tobytes()],
                    "block_offsets": _singleton_list_array(encoded.block_offsets),
                    "escapes": _singleton_list_array(encoded.escapes),
                }
            )
            token_offset += len(ids)

    rows = select_id_and_text(docs).withColumn("tie", xxhash64("text"))
    sorted_rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_rows.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    # The unpartitioned window is safe because there is only one row per shard.
    shard_sizes = (
        _read_segments(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document as ``doc_id, start, n_tokens, ids``, with ``ids`` as little-endian uint32."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, encoded in _parse_segments(batches):
            lengths = segment["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": binary_array(
                        simple8b.decode(encoded).astype(ID_TYPE), offsets
                    ),
                }
            )

    return _read_segments_with_offsets(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return ``start, ids`` for each segment's overlap with ``[start, stop)``, decoding only the blocks needed."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, encoded in _parse_segments(batches):
            segment_start = segment["start"].as_py()
            n_ids = segment["n_ids"].as_py()
            ids = simple8b.decode(
                encoded, max(start - segment_start, 0), min(stop - segment_start, n_ids)
            )
            yield pa.record_batch(
                {
                    "start": [max(start, segment_start)],
                    "ids": [ids.astype(ID_TYPE).tobytes()],
                }
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_ids"), lit(stop)
    )
    return (
        _read_segments_with_offsets(spark, path)
        .filter(overlaps)
        .mapInArrow(decode_range, "start long, ids binary")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    segments = look_up(_read_segments(spark, path), shards, "shard", "inner")
    return segments.withColumn("start", col("shard_start") + col("first_id"))


def _singleton_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array(values, np.array([0, len(values)]))


def _parse_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, simple8b.EncodedBlocks]]:
    for batch in batches:
        for segment in batch.to_struct_array():
            words = np.frombuffer(segment["words"].as_py(), "<u8")
            block_offsets, escapes = (
                segment[name].values.to_numpy() for name in ("block_offsets", "escapes")
            )
            yield segment, simple8b.EncodedBlocks(words, block_offsets, escapes)
