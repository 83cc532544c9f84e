import os
from pathlib import Path

import pytest

from gatehold.session import CHECKPOINT_DIR_KEY, build_session
from tests import made_up

# Use a time zone far from UTC, with daylight saving, to expose results that depend on the session time zone.
_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/Denver",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    "spark.driver.memory": "4g",
    # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    session = build_session(
        "gatehold-tests", {**_SPARK_CONF, CHECKPOINT_DIR_KEY: str(checkpoint_dir)}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with about 20,000 flights."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table exists but is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
