import os
import tempfile

import pytest

from strayline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strayline-test-")
    session = build_session("local[4]", app_name="strayline-tests", shuffle_partitions=4,
                            extra={"spark.local.dir": scratch})
    # Tests run in local mode, where no shared checkpoint folder is configured.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="strayline-case-")
