"""Best-fit packing of documents into training sequences, with sequence counts checked against a lower bound.

``chunk_documents`` tokenizes, ``pack_chunks`` assigns chunks to sequences and ``assemble_sequences``
concatenates the token ids. Packing needs only lengths, so drop the ids first if you only need the layout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tagloom.frames import union_parts
from tagloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tagloom.llm.bin_packing import best_fit_decreasing, lower_bound
from tagloom.llm.tables import select_id_and_text, look_up, share, temp_column_name
from tagloom.llm.tokenizing import BATCH_BYTES, TextEncoder
from tagloom.sources.scratch import materialize, temporary_folder

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "row long, length long, sequence_id long, offset long, gap long, offered boolean"
)


def chunk_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id, piece, start, length, ids``, with ``ids`` as little-endian uint32.

    Each document ends with the EOS token. Only documents longer than ``capacity`` are split, into
    full chunks and a remainder. Null or empty text yields only the EOS token. Rows with a null or
    duplicate id are processed normally. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = concat_ranges(0, n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": chunk_lengths,
                    "ids": binary_array(ids, lengths_to_offsets(chunk_lengths)),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    chunks_per_partition: int = 16_384,
    max_repack_rounds: int = 4,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``gap`` to rows with a ``length`` from 1 to ``capacity``.

    Chunks are hash-partitioned into groups of about ``chunks_per_partition``. Each partition is packed
    by best-fit decreasing and compared with its lower bound: ``gap`` is the number of sequences above
    the bound in the partition that placed the chunk, so 0 proves that partition is packed optimally.

    A partition with a gap then marks the chunks of all its underfilled sequences for repacking, and an
    optimal one only those of its emptiest. The marked chunks are repartitioned and packed again. A round
    is kept only if it reduces the sequence count; repacking stops at the first round that does not.

    Chunks of equal length are placed in input order, and duplicate rows are placed separately.
    Other columns pass through, except those that the three new ones replace.
    """
    row_id_col = temp_column_name()
    with temporary_folder(chunks.sparkSession, "packing") as folder:
        chunks = chunks.drop("sequence_id", "offset", "gap").withColumn(
            row_id_col, monotonically_increasing_id()
        )
        chunks = materialize(chunks, folder)

        def pack(items: DataFrame, n_items: int, seed: int) -> DataFrame:
            partition = pmod(
                xxhash64("row", lit(seed)),
                lit(max(1, -(-n_items // chunks_per_partition))),
            )
            grouped = items.select(
                "row", "length", partition.alias("partition")
            ).groupBy("partition")
            return materialize(
                grouped.applyInArrow(
                    lambda table: _pack_partition(table, capacity), _PLACEMENTS_SCHEMA
                ),
                folder,
            )

        n_items = chunks.count()
        finalized, current = [], pack(
            chunks.select(col(row_id_col).alias("row"), col("length").cast("long")),
            n_items,
            0,
        )
        for repack_round in range(1, max_repack_rounds + 1):
            if n_items <= chunks_per_partition:
                break
            to_repack = current.filter("offered")
            n_items = to_repack.count()
            repacked = pack(to_repack, n_items, repack_round)
            if _count_sequences(repacked) >= _count_sequences(to_repack):
                break
            finalized.append(current.filter(~col("offered")))
            current = repacked

        placements = union_parts([*finalized, current]).select(
            col("row").alias(row_id_col), "sequence_id", "offset", "gap"
        )
        return materialize(
            look_up(chunks, placements, row_id_col, "inner").drop(row_id_col)
        )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, lengths`` from packed chunks. Each group holds at most one sequence."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _count_sequences(placements: DataFrame) -> int:
    return placements.filter(col("offset") == 0).count()


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by("row")
    row_ids = items["row"].to_numpy()
    lengths = items["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = np.bincount(bins, lengths)
    gap = len(bin_loads) - lower_bound(lengths, capacity, achieved=len(bin_loads))

    # Use the first chunk's row id as the sequence id, so that it is unique across partitions.
    sequence_ids = np.empty(len(bin_loads), np.int64)
    sequence_ids[bins[offsets == 0]] = row_ids[offsets == 0]
    return pa.table(
        {
            "row": row_ids,
            "length": lengths,
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "gap": np.full(len(row_ids), gap),
            "offered": (bin_loads[bins] < capacity)
            & ((gap > 0) | (bins == bin_loads.argmin())),
        }
    )
