import tempfile

import pytest

from tabkit.session import build_session
from tests.compare import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app="tabkit-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g", "spark.sql.ansi.enabled": "true"},
    )
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabkit-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return data_root("odd")
