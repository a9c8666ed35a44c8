import os
import tempfile

import pytest

from holdlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="holdlens-test-")}
    session = build_session("local[4]", shuffle_partitions=8, **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
