"""Shared test setup: one local Spark session, a new scratch folder per test, the table folder."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from landfall.session import plain_local_files


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("landfall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="landfall-warehouse-"))
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-checkpoints-"))
    plain_local_files(session)
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir())


@pytest.fixture
def table_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS landfall_tests")
    return f"landfall_tests.t_{uuid.uuid4().hex[:12]}"


@pytest.fixture(scope="session")
def tables_dir():
    """The folder of test tables at the smallest scale, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
