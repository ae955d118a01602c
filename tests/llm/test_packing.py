import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import packing, queries
from tagloom.llm.bin_packing import best_fit_decreasing, lower_bound
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.test_tokens import as_bytes, encoder, reference_token_ids


def min_bin_count(lengths, capacity):
    def count_next_fit_bins(order):
        n_bins = remaining = 0
        for length in order:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


def reference_pieces(rows, text_encoder, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(text, text_encoder)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), as_bytes(chunk)


def count_contiguous_sequences(packed_df, capacity):
    end_offsets = {}
    for row in (
        packed_df.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


def test_best_fit_assigns_item_to_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert bins.tolist() == [1, 0, 1, 1] and offsets.tolist() == [9, 0, 5, 0]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=7)
        )
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound(np.array(lengths), capacity)
        <= min_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_query_packs_all_chunks_with_near_optimal_sequence_count(
    spark, data_dir, given_documents
):
    packed_df = queries.packed_documents(spark, data_dir)
    chunks = list(
        reference_pieces(given_documents, encoder("word_bpe_49k.json", 0), 2048)
    )
    expected = sort_rows((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_contiguous_sequences(packed_df, 2048)
        <= sum(chunk[3] for chunk in chunks) / 2048 + 2
    )


def test_exchange_reduces_sequence_count_for_partitions_with_gaps(spark):
    rng = random.Random(1)
    chunks_df = spark.createDataFrame(
        [(i, rng.randint(15, 70)) for i in range(3000)], "id long, length int"
    )
    baseline_df, exchanged_df = (
        packing.pack_chunks(chunks_df, 100, 40, max_exchanges)
        for max_exchanges in (0, 4)
    )
    assert baseline_df.filter("gap > 0").count() > 0
    assert count_contiguous_sequences(exchanged_df, 100) < count_contiguous_sequences(
        baseline_df, 100
    )
    assert collect_sorted_rows(exchanged_df, "id", "length") == collect_sorted_rows(
        chunks_df
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_tables_assemble_into_complete_sequences(
    spark, rows, no_small_tables
):
    packed_df = packing.pack_chunks(
        packing.chunk_documents(documents(spark, rows, clashing=True), encoder(), 512),
        512,
    )
    expected = list(reference_pieces(rows, encoder(), 512))
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)

    sequences = packing.assemble_sequences(packed_df).collect()
    assert len(sequences) == count_contiguous_sequences(packed_df, 512)
    unpacked_chunks = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in sequences
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, np.cumsum(row.lengths), strict=True
        )
    ]
    assert sort_rows(unpacked_chunks) == sort_rows(
        (chunk[0], chunk[4]) for chunk in expected
    )
