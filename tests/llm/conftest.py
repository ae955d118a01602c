import duckdb
import pytest

from tagloom.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus_db(data_dir):
    """A DuckDB connection with a view for each corpus table in the data directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection


@pytest.fixture(scope="session")
def given_documents(corpus_db):
    return corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.fixture
def no_small_tables(monkeypatch):
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr("tagloom.llm.tables.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("tagloom.llm.tables.MAX_HOT_KEYS", 2)
