"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from emporium.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8,
                            app_name="emporium-tests",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
