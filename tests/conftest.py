import os
import tempfile

import pytest

from learnflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(tempfile.mkdtemp(prefix="learnflow-test-"), cores=8, partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"
