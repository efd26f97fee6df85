import os
import tempfile

import pytest

from streamlearn.session import build_session, ensure_checkpoint_dir, ship_package


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="streamlearn-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="streamlearn-ckpt-"))
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
