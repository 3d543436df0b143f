"""Fixtures of all tests: one local Spark session and a fresh folder."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from hourglass.session import apply_recommended_conf


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hourglass-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourglass-tests-"))
    apply_recommended_conf(session)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="hourglass-test-")
