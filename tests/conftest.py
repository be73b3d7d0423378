"""Shared fixtures: one local SparkSession and the test table folders."""

from __future__ import annotations

import tempfile

import pytest

from storeledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="storeledger-tests",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local folder is the shared folder here.
        folder = tempfile.mkdtemp(prefix="storeledger-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's sinks and checkpoints."""
    return str(tmp_path)
