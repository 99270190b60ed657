"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import get_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(DATA_DIR, f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = get_session(
        "local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": os.path.join(scratch, "shared"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return sf_dir("0.01")
