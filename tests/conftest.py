"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tickscope.series.groups import MAX_GROUP_ROWS_SETTING
from tickscope.session import build_session, session_settings

pytest.register_assert_rewrite("tests.compare")

# Tests run many tiny jobs, which are too short to benefit from the optimizing JIT or parallel GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    """Return the path to the smallest recorded dataset."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a recorded dataset with enough labels and symbols to evaluate models."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with skew, ties, boundary cases and bad records; return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the group size limit to force the plans that split a group across multiple tasks."""
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: str(awkward.TINY_TASK_ROWS)}):
        yield
