"""Shared Spark session and data directory fixtures."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martwright import workspace
from martwright.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_raw_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data execution paths on small tables."""
    session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scratch_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, monkeypatch
) -> Path:
    """Return a per-test directory for scratch tables, isolated from other processes."""
    workspace.shared_folder(spark)
    folder = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(workspace, "shared_folder", lambda session: str(folder))
    return folder
