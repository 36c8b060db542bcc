"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("profcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="profcast-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    """Folder of the smallest stored tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid() -> str:
    """Folder of the mid-size stored tables."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(_data_root(), "odd")
