import os
import tempfile

import pytest

from stockflow.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd); must be given by the environment."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[*]",
        app_name="stockflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{data_root()}/odd"
