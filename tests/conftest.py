"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from speclink.session import build_session
from tests.awkward import generate_edge_case_rows, write_sources
from tests.support import SqlResults


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_dir) -> str:
    """Return a directory containing the smallest sample with edge-case rows added to every source."""
    return write_sources(
        tmp_path_factory.mktemp("data"),
        sample_dir,
        generate_edge_case_rows(seed=1),
        with_sample=True,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    """Return a directory of empty source tables."""
    return write_sources(tmp_path_factory.mktemp("empty"), sample_dir, {})


@pytest.fixture(scope="session")
def sql(data_dir):
    """Provide the reference SQL results for ``data_dir``."""
    return SqlResults(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
