import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from kestrel.session import build_session

    session = build_session("local[4]", app_name="kestrel-tests", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="kestrel-test-out-")
