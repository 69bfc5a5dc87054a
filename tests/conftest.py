"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tallylake.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables, write_tables
from tests.support import LARGE_TABLE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with small-table query plans and with large-table query plans."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: one month of realistic data, about 10,000 rows per table."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of a dataset ten times the sample's size, with enough fraud to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("empty")
    write_tables(path, {})
    return str(path)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test twice: on the sample tables, and on the edge-case tables with large-table query plans."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
