"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderflow.session import configure

RECORD_SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture(scope="session")
def tables_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(tables_root) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(tables_root) -> str:
    return os.path.join(tables_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-test-ckpt-"))
    configure(session)
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="orderflow-test-")


def records_df(spark, values, keys=None, times=None):
    """Topic records with the given JSON values, one partition, offsets 0..n-1."""
    import datetime as dt

    n = len(values)
    keys = keys or [f"k{i}" for i in range(n)]
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    times = times or [base + dt.timedelta(seconds=i) for i in range(n)]
    rows = [(keys[i], values[i], "order-created", 0, i, times[i]) for i in range(n)]
    return spark.createDataFrame(rows, RECORD_SCHEMA).withColumnRenamed("timestamp", "record_time")
