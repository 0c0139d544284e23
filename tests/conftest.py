"""Fixtures for the shared Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            # The tests run many tiny jobs, for which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}"
            ),
            # Use a zone with DST to expose any step that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables at sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small, output_dir)
    return str(output_dir)


@pytest.fixture(params=["medium", "rough"])
def data_dir(request) -> str:
    """Parametrize a test over the regular sample tables and the dirty tables."""
    return request.getfixturevalue(request.param)
