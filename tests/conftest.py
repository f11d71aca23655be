import os

import pytest

from signalbox.session import build_local_session
from signalbox.streaming.runner import StreamSettings
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Results must not depend on the session time zone, so use an unusual one with DST transitions.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    session = build_local_session(4, "4g", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build(seed=1))


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """Return the input folder, parametrized over the realistic sample and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def drain(tmp_path) -> StreamSettings:
    return StreamSettings(
        str(tmp_path / "progress"), drain=True, restarts=0, restart_delay_s=0
    )
