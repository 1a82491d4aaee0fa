import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

import martlet.session as _session


@pytest.fixture(scope="session")
def spark():
    session = _session.local_session(cores=4, shuffle_partitions=8, app="martlet-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


def ts(text):
    import datetime as dt
    return dt.datetime.fromisoformat(text)
