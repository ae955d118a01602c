import math
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.bm25 import Bm25Index
from tagloom.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_answers,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_score(query, entry, doc_freq, n_entries, mean_length):
    def bm25(terms):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(1 + (n_entries - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * 2.2
            * tf
            / (tf + norm)
            for term, tf in Counter(entry).items()
            if term in terms
        )

    return bm25(set(query)) / bm25(set(entry))


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.integers(1, 70),
    st.sampled_from([1, 4, 32]),
    st.sampled_from([0.05, 0.3, 0.6, 1]),
)
def test_bm25_search_matches_brute_force(seed, n_entries, block_entries, threshold):
    rng = np.random.default_rng(seed)
    texts = [
        (rng.zipf(1.2, rng.integers(1, 40)) % 900).tolist()
        for _ in range(n_entries + 20)
    ]
    entries = texts[:n_entries]
    query_texts = texts[n_entries:]
    query_texts.append(entries[-1] + query_texts[0])
    index = Bm25Index([np.array(entry, np.uint64) for entry in entries], block_entries)
    terms = index.term_numbers(np.concatenate(query_texts).astype(np.uint64))
    query_ids = np.repeat(np.arange(len(query_texts)), list(map(len, query_texts)))
    actual = {
        (q, e): score
        for q, e, score in zip(
            *index.search(query_ids[terms >= 0], terms[terms >= 0], threshold)
        )
    }

    stats = (
        Counter(term for entry in entries for term in set(entry)),
        n_entries,
        np.mean(list(map(len, entries))),
    )
    scores = {
        (q, e): reference_bm25_score(query_texts[q], entries[e], *stats)
        for q, e in np.ndindex(len(query_texts), n_entries)
    }
    assert actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= threshold - 1e-9}
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, corpus_db, given_documents
):
    def normalize(text):
        return " ".join(regex.findall(r"[\p{L}\p{N}]+", (text or "").casefold()))

    items = [
        normalize(text)
        for (text,) in corpus_db.sql(
            "SELECT text FROM benchmark WHERE text <> ''"
        ).fetchall()
    ]
    texts = [(doc_id, normalize(text)) for doc_id, text in given_documents]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)
    assert any(flag for _, flag in expected)


@pytest.mark.parametrize(
    "max_index_bytes", [1 << 20, 2000], ids=["one index", "shards"]
)
def test_detects_leaks_at_any_offset(spark, max_index_bytes):
    question = generate_text("q", 29) + " straße"
    answer = generate_text("a", 5)
    long_answer = generate_text("long item", 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, None, long_answer),
        (3, "yes or no", "no"),
        (None, None, None),
    ]
    words = question.split()
    contaminated_rows = [
        *(
            (
                100 + n,
                f"{generate_text(n, n)} {question} {answer} {generate_text(-n, 50)}",
            )
            for n in range(0, 130, 7)
        ),
        (10, f"{generate_text('start', 100_000)}\n“{question.upper()}”"),
        (None, " ".join([*words[:14], "changed", *words[15:]])),
        (11, long_answer),
        (11, long_answer),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (11, "yes or no? no"),
        (12, " ".join(reversed(words))),
        (13, " ".join([*words[:7], "x", answer])),
    ]
    docs = documents(spark, [*contaminated_rows, *clean_rows], clashing=True)
    index_settings = DecontaminationSettings(max_index_bytes=max_index_bytes)
    leaks = find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA), index_settings)

    assert collect_sorted_rows(
        leaks, "doc_id", "item_id", "question_overlap", "answer_overlap", "first_word"
    ) == sort_rows(
        [
            *((100 + n, 1, 1.0, 1.0, n) for n in range(0, 130, 7)),
            (10, 1, 1.0, 0.0, 100_000),
            (None, 1, 29 / 30, 0.0, 0),
            *[(11, 2, 0.0, 1.0, 0)] * 2,
        ]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, leaks), "doc_id", "text"
    ) == sort_rows(clean_rows)
    assert collect_sorted_rows(
        flag_contaminated(docs, leaks), "doc_id", "contaminated"
    ) == sort_rows(
        (row[0], row in contaminated_rows) for row in [*contaminated_rows, *clean_rows]
    )


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, generate_text(0, 20), "")], ITEMS_SCHEMA)
    assert find_leaks(documents(spark, []), items).count() == 0
    assert (
        find_leaks(
            documents(spark, [(1, generate_text(0, 20))]), items.limit(0)
        ).count()
        == 0
    )


def test_split_answers_uses_last_sentence_as_answer(spark):
    texts = [(1, "One. Is it 2.5? It is. "), (2, "No stop."), (3, None)]
    items = spark.createDataFrame(texts, "item_id long, text string")
    assert collect_sorted_rows(split_answers(items)) == [
        (1, "One. Is it 2.5?", " It is. "),
        (2, "No stop.", ""),
        (3, None, None),
    ]
