"""Shared fixtures: a local Spark session and the table folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tidemark-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
