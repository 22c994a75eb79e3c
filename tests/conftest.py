import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    from affinis.session import build_session
    ckpt = tempfile.mkdtemp(prefix="affinis-test-ckpt-")
    s = build_session("affinis-tests", master="local[8]", shuffle_partitions=8, extra={
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": ckpt,
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="affinis-test-wh-"),
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
