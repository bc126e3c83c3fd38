"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptally.session import build_session
from shoptally.sources.collections import CountCollections
from shoptally.sources.event_store import EventStore
from tests.odd_shop import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        # A half-hour offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.showConsoleProgress": "false",
    }
    # The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables, which come in several sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of edge cases and return its directory."""
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> EventStore:
    """Return an event store that doesn't exist on disk yet."""
    return EventStore(spark, str(tmp_path / "events"))


@pytest.fixture
def collections(spark: SparkSession, tmp_path: Path) -> CountCollections:
    """Return count collections that don't exist on disk yet."""
    return CountCollections.in_folder(spark, str(tmp_path))
