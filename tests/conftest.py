import os
import tempfile

import pytest

from loom.session import build_session


def data_root(sf: str) -> str:
    """Folder of the input tables at one scale (``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loom-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="loom-case-")
