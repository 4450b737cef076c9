"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from aerolake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerolake-tests-", dir="/tmp")
    session = build_session(
        "aerolake-tests", "local[4]",
        **{"spark.sql.shuffle.partitions": "4",
           "spark.sql.warehouse.dir": f"{scratch}/warehouse",
           "spark.checkpoint.dir": f"{scratch}/checkpoints",
           "spark.driver.memory": "6g",
           "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
           "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="aerolake-wh-", dir="/tmp")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def recent(spark, sf0001) -> str:
    """The smallest landing zone with the last days only, so that date-partitioned tables have few folders."""
    root = tempfile.mkdtemp(prefix="aerolake-recent-", dir="/tmp")
    since = {"measurements": "datetime_utc >= '2024-12-17' OR datetime_utc IS NULL", "measurement_pages": "date_from >= '2024-12-17'"}
    for name in ("locations", "sensors", "location_docs", "sensor_docs", "measurements", "measurement_pages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where(since.get(name, "TRUE")).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path
