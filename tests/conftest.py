import os

import pytest

from orderlake.config import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[*]", "orderlake-tests", 8,
                            {"spark.checkpoint.dir": str(checkpoints)})
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows")
    return path
