from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from nutrilake.operators.sizing import SMALL_TABLE_SETTING
from nutrilake.operators.skew import LARGE_GROUP_SETTING
from nutrilake.session import build_session
from nutrilake.sources.partitions import PARTITION_SETTING
from tests import handmade

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # The suite runs thousands of tiny jobs, which finish faster without the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}
# Lower the size thresholds and disable coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    SMALL_TABLE_SETTING: "-1",
    LARGE_GROUP_SETTING: "15",
    PARTITION_SETTING: "30000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Some test files have accented names, which Java can resolve only in a UTF-8 locale.
    os.environ["LC_ALL"] = "C.UTF-8"
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session configured to use the large-data code paths."""
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return handmade.write_tables(
        tmp_path_factory.mktemp("odd"), **handmade.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return handmade.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
