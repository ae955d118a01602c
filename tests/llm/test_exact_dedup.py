import string

import pytest
from pyspark.sql.functions import length

from tagloom.llm import queries_sql
from tagloom.llm.__main__ import main
from tagloom.llm.exact_dedup import find_exact_duplicates
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
)

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_exact_dedup(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(ASCII_LOWERCASE_MAP), []).append(
            doc_id
        )
    decisions = []
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        decisions += [(doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids]
    return sort_rows(decisions)


def test_cli_query_matches_reference_sql(spark, data_dir, corpus_db, tmp_path):
    main(["exact_duplicates", "--data", data_dir, "--output", f"{tmp_path}/result"])
    expected = corpus_db.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_same_table(spark.read.parquet(f"{tmp_path}/result").toArrow(), expected)


def test_case_folding_is_ascii_only(spark):
    docs = documents(
        spark,
        [(1, "Été A"), (2, "Été a"), (3, "été a"), (4, "ABC"), (5, "abc"), (6, "abc ")],
    )
    assert collect_sorted_rows(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 5),
        (5, 5),
        (6, 6),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, rows):
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows, clashing=True)), *DECISION_COLUMNS
    ) == reference_exact_dedup(rows)


def test_handles_hot_keys_and_hash_collisions(spark, no_small_tables, monkeypatch):
    monkeypatch.setattr("tagloom.llm.exact_dedup.MAX_HOT_KEYS", 2)
    rows = [(i, "hot" if i % 3 else str(i % 200)) for i in range(900)]
    rows += [(900, "on its own"), (901, "pair"), (902, "PAIR")]
    result_df = find_exact_duplicates(documents(spark, rows), digest=length, n_salts=2)
    assert collect_sorted_rows(result_df, *DECISION_COLUMNS) == reference_exact_dedup(
        rows
    )
