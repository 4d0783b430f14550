import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("set TEST_DATA_DIR to the folder holding the table sets", returncode=2)
    return Path(value)


@pytest.fixture(scope="session")
def tables():
    """Function giving the folder of one table set by name (sf0.001, odd, ...)."""
    root = data_root()
    return lambda name: str(root / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from erawise.session import local_session

    session = local_session(4, shuffle_partitions=8, app_name="erawise-tests")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
