import os
from pathlib import Path

import duckdb
import pytest

from tagloom import schemas
from tagloom.session import build_session
from tagloom.sources.model_store import ModelStore
from tagloom.sources.tables import table_path
from tests import samples


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--spark-conf", action="append", default=[], help="a KEY=VALUE Spark setting"
    )


@pytest.fixture(scope="session")
def spark(request):
    conf_overrides = dict(
        setting.split("=", 1)
        for setting in request.config.getoption("--spark-conf", [])
    )
    session = build_session(
        "tagloom-tests",
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional-hour UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Australia/Eucla",
            **conf_overrides,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--data-set", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection with a view for each table in the data directory."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection


@pytest.fixture
def store(spark, tmp_path):
    """A model store that holds the sample model."""
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(samples.model())
    return store
