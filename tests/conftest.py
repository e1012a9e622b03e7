"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 (and ``odd``) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from plantpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "plantpulse-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def rows_of(df, order=None):
    """Collected rows as plain tuples, sorted for order-free comparison."""
    cols = order or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
