"""Shared fixtures: a local Spark session for all tests and the datasets under ``TEST_DATA_DIR``."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from newsloom.sources.store import Store
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    os.environ.setdefault(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.driver.memory=6g pyspark-shell"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone that observes DST and is far from the data's, to expose any dependence on this setting.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return dataset("sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def nothing_fits(spark) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the code paths meant for very large ones."""
    limits_conf = {
        "spark.newsloom.broadcastBytes": -1,
        "spark.newsloom.hotKeyRows": 5,
        "spark.newsloom.blockRows": 12,
        "spark.newsloom.edgesPerTask": 8,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    with session_settings(spark, limits_conf):
        yield
