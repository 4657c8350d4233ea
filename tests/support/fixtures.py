"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakeworks.session import build_session, setting
from tests.support.odd_tables import generate_edge_case_rows, write_tables

_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The suite runs thousands of tiny jobs, which finish faster with only the C1 JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -Dderby.stream.error.method=java.io.Writer.nullWriter"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("lakeworks tests", "local[4]", _SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset paths by name: three scale factors, ``awkward`` (edge cases) and ``empty``."""
    root = os.environ["TEST_DATA_DIR"]
    data_dirs = {
        scale_factor: f"{root}/{scale_factor}"
        for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
    }
    for name, rows_by_table in (("awkward", generate_edge_case_rows()), ("empty", {})):
        data_dirs[name] = write_tables(
            tmp_path_factory.mktemp(name), data_dirs["sf0.001"], rows_by_table
        )
    return data_dirs


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as at scale."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession, many_tasks: None) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
