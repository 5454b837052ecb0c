"""Shared fixtures: one local SparkSession for the whole run, with its own checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedframe-ckpt-"))
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request):
    """Landed tables: one regular scale, and a small copy with NULLs, repeated rows and repeated keys."""
    root = _data_root()
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def sf_dir():
    """The regular sf0.01 tables only."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
