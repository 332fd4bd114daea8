import os
import tempfile

import pytest

from postingflow.session import builder


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        builder("local[4]", "postingflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pf-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(params=["sf0.001", "odd"])
def tables_root(request):
    return os.path.join(data_dir(), request.param) if request.param != "odd" else os.path.join(data_dir(), "odd")
