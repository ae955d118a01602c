"""Check that every named query expressible in SQL returns the same rows as its DuckDB reference."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagloom.plans.catalog import named_queries
from tests.comparing import assert_same_table


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the selected queries and yield their futures, keyed by query name.

    Queries run concurrently because planning dominates their runtime on small datasets.
    """
    selected_tests = [
        item for item in request.session.items if item.obj is test_query_matches_its_sql
    ]

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, duck, name):
    expected = duck.sql(get_reference_sql(QUERIES_WITH_SQL[name])).to_arrow_table()
    assert_same_table(results[name].result(), expected)


def test_only_training_and_approximate_queries_lack_reference_sql():
    for name, query in named_queries().items():
        is_training_query = query.__module__.endswith(".training")
        assert (name in QUERIES_WITH_SQL) != (
            is_training_query or name.startswith("approx_")
        ), name
