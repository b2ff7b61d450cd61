"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from bidyard.runtime import ROWS_PER_TASK
from bidyard.session import build_session
from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries a failed task once, to mimic retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("bidyard-tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and limit rows per task so that small tables exercise large-table code paths."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "25"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def tables_dir():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    """Return the path to the smallest sample dataset."""
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(tables_dir):
    """Return the path to a dataset whose listing count exceeds every fixed sample size."""
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small market dataset with nulls, duplicates, ties and unparseable strings."""
    return markets.write(
        markets.make_edge_case_market(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a market dataset with saved models but no records."""
    return markets.write(markets.make_empty_market(), tmp_path_factory.mktemp("empty"))
