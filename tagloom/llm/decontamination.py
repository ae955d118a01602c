"""Benchmark decontamination of training documents using BM25 retrieval and n-gram verification.

Questions and answers are split into short entries and indexed. Each document is split into
passages that overlap by one entry length, so a copied entry is fully contained in one passage. Each
passage retrieves all entries above a score threshold, and their items are verified by n-gram overlap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    reverse,
    right,
    struct,
    xxhash64,
)

from tagloom.frames import union_parts
from tagloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, split_batches
from tagloom.llm.bm25 import Bm25Index
from tagloom.llm.tables import look_up, row_key, share, temp_column_name
from tagloom.llm.words import Words, ngram_hashes
from tagloom.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "doc_id long, row_key struct<id: long, hash: long>, item_id long, score double, "
    "question_overlap double, answer_overlap double, n_words long, first_word long, last_word long"
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Retrieval and verification settings. Words are case-insensitive runs of letters and digits.

    Entries have at most ``entry_words`` words. A passage starts every ``stride_words`` words and
    retrieves an entry if it scores at least ``min_score`` times the entry's BM25 self-score. The
    overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``ngram_words`` that also occur in the matched region of the document.

    An item has leaked if its question or answer reaches ``min_overlap``, and either the whole question
    or at least ``min_shared_words`` words of the item match. A question or item shorter than
    ``min_distinctive_words`` would appear in any large corpus, so it is not evidence on its own.
    """

    entry_words: int = 32
    stride_words: int = 64
    min_score: float = 0.5
    ngram_words: int = 4
    min_overlap: float = 0.5
    min_shared_words: int = 13
    min_distinctive_words: int = 8
    max_index_bytes: int = 16 << 20


def split_answers(items: DataFrame) -> DataFrame:
    """Return ``item_id, question, answer``, using the last sentence of each item's ``text`` as the answer."""
    answer_length = length(
        regexp_extract(reverse("text"), r"(?s)^(\s*+\S.*?\s)[.?!:]", 1)
    )
    return items.select(
        "item_id",
        left("text", length("text") - answer_length).alias("question"),
        right("text", answer_length).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per match between a ``docs`` row and a benchmark item (``item_id, question, answer``).

    Each row has the best retrieval ``score``, both overlaps, the number of matched item words
    (``n_words``) and the positions of the first and last matched words in the document. Document text
    is not shuffled. Items are indexed in shards of about ``max_index_bytes``, and each shard is
    broadcast for one scan of ``docs``.

    Null texts, questions and answers are treated as empty, and texts are never truncated. Rows with a
    null or duplicate id are searched normally, while items are deduplicated. Other columns are
    ignored. The result is empty if either input is empty.
    """
    spark = docs.sparkSession
    docs = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        col("text").cast("string"),
    )
    items = (
        items.select(col("item_id").cast("long"), "question", "answer")
        .fillna("")
        .distinct()
    )
    n_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer") + 8)).first()[
            0
        ]
        or 0
    )
    n_shards = 1 + n_bytes // settings.max_index_bytes

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard
        )
        broadcast_index = share(spark, _BenchmarkIndex(shard_items.toArrow(), settings))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield from broadcast_index.value.leaks(batch)

        leaks = materialize(docs.mapInArrow(search_partition, _LEAKS_SCHEMA))
        broadcast_index.destroy()
        return leaks

    return union_parts(find_shard_leaks(shard) for shard in range(n_shards))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_words`` and the item with the most matched words for each ``docs`` row."""
    top_leak = F.max(
        struct("n_words", "item_id", "question_overlap", "answer_overlap")
    ).alias("worst")
    top_leak = materialize(
        leaks.groupBy("row_key").agg(top_leak, count("*").alias("n_rows"))
    )
    flagged = look_up(
        docs.select("doc_id", row_key().alias("row_key")),
        top_leak,
        "row_key",
        "left",
        weight="n_rows",
    )
    return flagged.select(
        "doc_id", isnotnull("worst").alias("contaminated"), "worst.*"
    ).fillna(0, ["n_words"])


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` found no match, unchanged."""
    join_key = temp_column_name()
    leak_counts = materialize(leaks.groupBy(col("row_key").alias(join_key)).count())
    return look_up(
        docs.withColumn(join_key, row_key()),
        leak_counts,
        join_key,
        "left_anti",
        weight="count",
    ).drop(join_key)


class _BenchmarkIndex:
    """N-gram hashes for a set of benchmark items and a BM25 index of their entries."""

    def __init__(self, items: pa.Table, settings: DecontaminationSettings) -> None:
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        questions, answers = (
            _split_word_hashes(Words.folded(items[name].combine_chunks()))
            for name in ("question", "answer")
        )
        self.question_lengths = [len(question) for question in questions]
        self.ngrams = [
            ngram_hashes(np.concatenate(parts), settings.ngram_words)
            for parts in zip(questions, answers, strict=True)
        ]

        entries = [
            (item_idx, entry)
            for item_idx, parts in enumerate(zip(questions, answers, strict=True))
            for part in self._distinctive(parts)
            or self._distinctive([np.concatenate(parts)])
            for entry in np.array_split(part, -(-len(part) // settings.entry_words))
        ]
        # Entries of similar length have similar impact scores, so sorting keeps the block-max bounds tight.
        entries.sort(key=lambda pair: len(pair[1]))
        self.item_of_entry = [item_idx for item_idx, _ in entries]
        self.index = Bm25Index([entry for _, entry in entries]) if entries else None

    def leaks(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if self.index is None:
            return
        words = Words.folded(docs["text"])
        hashes, matches = words.hashes(), []
        ngram_size = self.settings.ngram_words
        ngrams = ngram_hashes(hashes, ngram_size)
        for (doc_idx, item_idx), hits in self._retrieve(hashes, words.offsets).items():
            starts, scores = zip(*hits, strict=True)
            margin = len(self.ngrams[item_idx])
            start = max(0, min(starts) - margin)
            stop = (
                max(starts)
                + self.settings.stride_words
                + self.settings.entry_words
                + margin
            )
            window_ngrams = ngrams[
                words.offsets[doc_idx] : max(
                    0, words.offsets[doc_idx + 1] - ngram_size + 1
                )
            ][start:stop]
            if overlap := self._verify(item_idx, window_ngrams, start):
                matches.append(
                    (doc_idx, item_idx, {"score": min(max(scores), 1.0), **overlap})
                )
        if matches:
            doc_indices, item_indices, metrics = map(list, zip(*matches, strict=True))
            key_columns = {
                name: docs[name].take(doc_indices) for name in ("doc_id", "row_key")
            }
            metric_columns = pa.RecordBatch.from_pylist(metrics).to_pydict()
            yield pa.record_batch(
                {
                    **key_columns,
                    "item_id": self.item_ids.take(item_indices),
                    **metric_columns,
                }
            )

    def _distinctive(self, parts) -> list[np.ndarray]:
        return [
            part for part in parts if len(part) >= self.settings.min_distinctive_words
        ]

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each (document, item) pair to the word offset and score of every passage that retrieved the item."""
        stride = self.settings.stride_words
        terms = self.index.term_numbers(hashes)
        in_vocab_positions = np.flatnonzero(terms >= 0)
        doc_idx = offsets_to_segment_ids(offsets)[in_vocab_positions]
        terms = terms[in_vocab_positions]
        passage_offsets = lengths_to_offsets(-(-np.diff(offsets) // stride))
        passage_in_doc, position_in_passage = np.divmod(
            in_vocab_positions - offsets[doc_idx], stride
        )
        passages = passage_offsets[doc_idx] + passage_in_doc
        in_overlap = (passage_in_doc > 0) & (
            position_in_passage < self.settings.entry_words
        )

        passages, entries, scores = self.index.search(
            np.append(passages, passages[in_overlap] - 1),
            np.append(terms, terms[in_overlap]),
            self.settings.min_score,
        )
        doc_indices = offsets_to_segment_ids(passage_offsets)[passages]
        starts = (passages - passage_offsets[doc_indices]) * stride
        hits = defaultdict(list)
        for doc_idx, entry, start, score in zip(
            *(x.tolist() for x in (doc_indices, entries, starts, scores)), strict=True
        ):
            hits[doc_idx, self.item_of_entry[entry]].append((start, score))
        return hits

    def _verify(
        self, item_idx: int, window_ngrams: np.ndarray, window_start: int
    ) -> dict | None:
        """Return overlap metrics for the window starting at word ``window_start``, or None if there is no leak."""
        settings = self.settings
        ngram_size = self.settings.ngram_words
        if set(self.ngrams[item_idx].tolist()).isdisjoint(window_ngrams.tolist()):
            return None

        match_positions = np.flatnonzero(np.isin(window_ngrams, self.ngrams[item_idx]))
        is_shared = (
            np.convolve(
                np.isin(self.ngrams[item_idx], window_ngrams[match_positions]),
                np.ones(ngram_size),
            )
            > 0
        )
        question_mask, answer_mask = np.split(
            is_shared, [self.question_lengths[item_idx]]
        )
        overlaps = [
            mask.sum() / max(1, len(mask)) for mask in (question_mask, answer_mask)
        ]
        is_full_match = any(
            mask.all() for mask in self._distinctive([question_mask, is_shared])
        )
        if max(overlaps) < settings.min_overlap or not (
            is_full_match or is_shared.sum() >= settings.min_shared_words
        ):
            return None
        return {
            "question_overlap": overlaps[0],
            "answer_overlap": overlaps[1],
            "n_words": is_shared.sum(),
            "first_word": window_start + match_positions[0],
            "last_word": window_start + match_positions[-1] + ngram_size - 1,
        }


def _split_word_hashes(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes(), words.offsets[1:])[:-1]
