import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tessel.session import build_session, ensure_checkpoint_dir


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tessel-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
