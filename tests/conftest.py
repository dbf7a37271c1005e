"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from stormledger.session import start_session
from tests import messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with daylight saving time to expose time zone dependencies."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a few thousand events with a typical rate of data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return the path to a few hundred events with many edge-case values, ties and duplicate keys."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **messy_tables.generate_tables(seed=7)
    )
