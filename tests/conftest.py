import os
import tempfile
from pathlib import Path

import pytest

from dispatchlake.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 feed folders (and odd)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dispatchlake-tests-")
    session = build_session("dispatchlake-tests", master="local[4]")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
