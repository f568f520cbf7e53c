"""Shared fixtures: one local Spark session and the folder of input tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with NULLs, repeats and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tallybayes.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="tallybayes-tests", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return value


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
