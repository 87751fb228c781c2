import os
import tempfile

import pytest

from themeweave.session import build_session, use_checkpoint_dir_if_unset


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="themeweave-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
