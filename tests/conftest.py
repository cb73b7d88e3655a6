"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A URI, as on a cluster, so that every stored folder goes through Spark's file systems.
    ckpt = "file://" + tempfile.mkdtemp(prefix="eventlens-test-ckpt-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
