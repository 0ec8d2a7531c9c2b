from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from riverbed.session import build_session

    session = build_session(
        app_name="riverbed-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.default.parallelism": "4"},
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="riverbed-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request) -> str:
    """A tables folder: the sf0.01 scale, and the small copy with nulls and repeats."""
    path = os.path.join(_data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in TEST_DATA_DIR")
    return path
