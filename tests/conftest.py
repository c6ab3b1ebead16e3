"""Pytest fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starstreak.session import build_session
from tests.support.observatory import Observatory
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that retries tasks once and uses a zone far from UTC to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    """The directory of sample tables for query tests. Set TEST_TABLES to use another dataset."""
    return str(data_root / os.environ.get("TEST_TABLES", "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """A directory of small edge-case tables. Parsing their schemas requires an active session."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_folder(data_root, tmp_path_factory) -> str:
    """A directory of empty tables with the same schemas as the sample tables."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), empty_dir / table_path.name
        )
    return str(empty_dir)


@pytest.fixture
def site(spark, tmp_path) -> Observatory:
    """An observatory with an empty archive."""
    return Observatory(spark, tmp_path)
