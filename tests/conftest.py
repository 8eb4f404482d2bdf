"""Shared fixtures for the Spark session and test directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import settings
from tripmart.sources.lake import Lake

# On tiny inputs the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session that deliberately uses a non-UTC time zone and strict date parsing."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripmart tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.legacy.timeParserPolicy", "EXCEPTION")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` exports."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake whose root path needs escaping in URIs and SQL."""
    return Lake(spark, str(tmp_path / "the lake's root+100%"))


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(request, spark):
    """Run a test twice: with automatic broadcast joins enabled, then disabled."""
    threshold = "10m" if request.param == "broadcast" else -1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.param
