"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from premiumlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="premiumlake-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="premiumlake-test-")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()
