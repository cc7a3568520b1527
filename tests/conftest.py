import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from orrery.session import build_session
    session = build_session("local[8]", extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
