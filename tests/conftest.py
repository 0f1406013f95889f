"""Shared Spark session for the tests: local mode, eight shuffle partitions, no UI."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from basketry.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketry-tests-")
    session = local_session(
        "basketry-tests",
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.local.dir": f"{scratch}/local"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark) -> str:
    """A new, unused folder for files written by one test."""
    return tempfile.mkdtemp(prefix="case-", dir=tempfile.gettempdir())
