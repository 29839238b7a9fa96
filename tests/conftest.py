import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = build_session("local[4]", "ledgerline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else odd


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-run-")
