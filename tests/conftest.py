"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read those tables skip when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eventloom-tests-")
    session = build_session(
        "eventloom-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": checkpoints,
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def small_tables(request):
    """The smallest scale, and the copy of it with extra nulls, repeats and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
