"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy) comes from the
TEST_DATA_DIR environment variable.
"""

import os
import tempfile

import pytest

from shelfdocs.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfdocs-tests-")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf_odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfdocs-case-")
