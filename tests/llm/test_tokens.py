"""Tests for tokenization, Simple-8b encoding and token file storage."""

import zlib
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tagloom.llm import queries, simple8b, token_files
from tagloom.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

FRAGMENTS = [
    *"aZéÉßµ世🙂1.,!?'|\n\t\r\x0b\x1c\x85  ́　Σ",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name="byte_bpe_50k.json", end_id=2):
    return TextEncoder.from_file(name, end_id)


@cache
def _tokenizer(text_encoder):
    return Tokenizer.from_str(text_encoder.definition)


def reference_token_ids(text, text_encoder):
    return [
        *_tokenizer(text_encoder).encode(text or "", add_special_tokens=False).ids,
        text_encoder.end_id,
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).splits_at_words
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(t, encoder(name)) for t in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_whitespace_before_text_boundary_or_added_token_matches_reference(name):
    texts = list(
        map(
            "".join,
            product(["", "\n", "\n\n", " ", "a", ".", "<", "<|endoftext|>"], repeat=4),
        )
    )
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(t, encoder(name)) for t in texts
    ]


def test_context_dependent_tokenizer_encodes_full_texts():
    definition = (
        _tokenizer(encoder())
        .to_str()
        .replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    prefix_encoder = TextEncoder(definition, 2)
    assert not prefix_encoder.splits_at_words
    assert prefix_encoder.encode(pa.array(["", "a.\nb"]))[0].tolist() == [
        2,
        *reference_token_ids("a.\nb", prefix_encoder),
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=8), st.data()
)
def test_codec_round_trip_from_any_position(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 2**bits, count, np.uint64) for bits, count in [(0, 0), *runs]
    ]
    ids = np.concatenate(parts).view(np.int64)
    encoded = simple8b.encode(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_simple8b_word_layout():
    encoded = simple8b.encode(np.array([1, 2, 2**20 - 1, -100, *[0] * 120]))
    assert encoded.words.tolist() == [
        3 << 60 | (2**20 - 1) << 40 | 2 << 20 | 1,
        0,
        15 << 60,
    ]
    assert encoded.escapes.tolist() == [-100] and encoded.block_offsets.tolist() == [
        0,
        3,
    ]


def test_query_matches_reference_tokenizer(spark, data_dir, given_documents):
    expected, start = [], 0
    for doc_id, text in sorted(given_documents):
        ids = reference_token_ids(text, encoder())
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_tables_round_trip_in_order(spark, tmp_path, rows):
    token_files.write_token_files(
        documents(spark, rows, clashing=True), encoder(), str(tmp_path)
    )
    stored = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(
        (doc_id, as_bytes(reference_token_ids(text, encoder())))
        for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda i: (i is not None, i or 0)
    )
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [row.n_tokens for row in stored]
    ).tolist()


def test_range_read_spans_segments_and_overwrite_is_rejected(spark, tmp_path):
    docs = documents(spark, [(i, generate_text(i, 60_000)) for i in range(12)])
    token_files.write_token_files(docs, encoder(), str(tmp_path))
    stream = b"".join(
        row.ids
        for row in token_files.read_token_files(spark, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    stop = len(stream) // 4 - 1500
    segments = (
        token_files.read_token_range(spark, str(tmp_path), 3000, stop)
        .orderBy("start")
        .collect()
    )
    assert (
        len(segments) > 1
        and b"".join(segment.ids for segment in segments) == stream[4 * 3000 : 4 * stop]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(docs, encoder(), str(tmp_path))
