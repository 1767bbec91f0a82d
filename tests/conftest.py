import os
import tempfile

import pytest

from wattline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
