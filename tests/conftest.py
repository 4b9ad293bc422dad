"""Shared fixtures: one local session for the whole run and the stored test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("gambit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # A test session may have no shared checkpoint location; give it one.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="gambit-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gambit-test-")


ENVELOPE = "feed_id bigint, seq bigint, ts timestamp_ntz, value string"


def envelope(spark, lines, feed_id=0):
    """An envelope from message texts, ``seq`` = line number from 1."""
    rows = [(feed_id, i + 1, None, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, ENVELOPE)
