import os
import tempfile

import pytest

from marketlens.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marketlens-tests-")
    s = build_session(master="local[4]", shuffle_partitions=4, conf={"spark.checkpoint.dir": work})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
