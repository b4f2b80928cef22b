"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd; tests
that read those tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from zoneflow.plans.workspace import Workspace
from zoneflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="zoneflow-tests", shuffle_partitions=8)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zoneflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return value


@pytest.fixture(scope="session")
def sf001(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(test_data_dir):
    return os.path.join(test_data_dir, "odd")


@pytest.fixture
def ws(spark, tmp_path):
    """A workspace in a fresh temporary folder with its own database."""
    return Workspace.create(spark, "test", root=str(tmp_path / "ws"))
