"""Shared fixtures: one local Spark session and the sample-table folders.

TEST_DATA_DIR names the folder that holds the sample folders (sf0.001,
sf0.01, sf0.1 and odd); it has no default.
"""

from __future__ import annotations

import os
import sys
import time

import pytest

# Collected timestamps come back as naive datetimes in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from shopfloor.session import build_session
    session = build_session("local[4]", shuffle_partitions=4, app_name="shopfloor-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
