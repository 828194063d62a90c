import os
import tempfile
import time

import pytest

from clickguard.session import build_session


def data_folder(sf: str) -> str:
    """Folder holding the Parquet tables at scale ``sf`` (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "clickguard-tests", {"spark.sql.shuffle.partitions": "4"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickguard-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickguard-test-")


@pytest.fixture
def console(request):
    """Call it for what this process and Spark's tasks have printed since the last call, once ``done`` holds for it or after 20 seconds."""
    capture = request.config.pluginmanager.getplugin("capturemanager")

    def read(done):
        text, end = "", time.monotonic() + 20
        while True:
            text += "".join(capture.read_global_capture())
            if done(text) or time.monotonic() > end:
                return text
            time.sleep(0.1)

    return read
