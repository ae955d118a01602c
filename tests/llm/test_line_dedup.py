import pytest

from tagloom.llm import queries, queries_sql
from tagloom.llm.line_dedup import (
    MAX_BROADCAST_LINES,
    find_boilerplate,
    remove_boilerplate,
)
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
)

parametrize_plans = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_LINES, -1], ids=["broadcast", "join"]
)


def test_query_matches_reference_sql(spark, data_dir, corpus_db):
    expected = corpus_db.sql(queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE).to_arrow_table()
    assert_same_table(
        queries.documents_without_boilerplate(spark, data_dir).toArrow(), expected
    )


@parametrize_plans
def test_removes_only_lines_meeting_min_sites(spark, limit):
    cases = [
        (10, "a", "Menu\none\n\nlocal\nMenu", "one\n\nlocal", 2),
        (11, "b", " Menu\r\ntwo\r\n\nlocal\n", "two\r\n\nlocal\n", 1),
        (12, "c", "Menu", "", 1),
        (12, "c", "Menu", "", 1),
        (12, "c", "menu\n\nMenu", "menu\n", 1),
        (None, None, "local\nMenu", "local", 1),
        (13, "a", "local\nMenu\n" * 50_000, "local\n" * 50_000, 50_000),
        *((doc_id, None, text, text, 0) for doc_id, text in make_edge_case_rows()),
    ]
    docs = documents(
        spark, [(doc_id, text, site) for doc_id, site, text, *_ in cases], clashing=True
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3, max_broadcast_lines=limit)
    assert cleaned_df.columns == docs.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_removed") == sort_rows(
        (case[0], *case[3:]) for case in cases
    )


@parametrize_plans
def test_empty_table(spark, limit):
    assert (
        remove_boilerplate(documents(spark, []), max_broadcast_lines=limit).count() == 0
    )


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark, no_small_tables):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"site{site}")
        for site in range(900)
    ]
    boilerplate_df = find_boilerplate(
        documents(spark, rows), min_sites=300, sketch_bits=6
    )
    assert collect_sorted_rows(boilerplate_df, "n_lines", "is_exact") == sort_rows(
        [*((n, True) for n in range(300, 311)), (900, False)]
    )
    assert boilerplate_df.filter("is_exact AND n_sites <> n_lines").count() == 0
