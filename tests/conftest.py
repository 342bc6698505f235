"""Shared fixtures for the Spark session, test data directories and warehouse."""

import os

import pytest

from almoner.session import build_session
from almoner.sinks.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Limit AQE coalescing so that tiny inputs still use multiple partitions and tasks, as large ones do.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Use a time zone far from UTC to expose accidental dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("almoner-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the medium-sized dataset, which covers every kind of dirty data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), "test")
