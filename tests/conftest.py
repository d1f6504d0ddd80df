"""Fixtures for the shared Spark session and the sample table directories."""

import os
import time

import pytest

from quartercast.operators.skew import HOT_GROUP_SETTING
from quartercast.session import session_builder
from tests.messy_tables import write_messy_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        session_builder("quartercast-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_tables():
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    """Return the path to a dataset with enough series to evaluate the trained models."""
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def small_hot_limit(spark):
    """Lower the hot-group threshold so that groups of more than a few rows take the skew-handling path."""
    with settings(spark, {HOT_GROUP_SETTING: "5"}):
        yield
