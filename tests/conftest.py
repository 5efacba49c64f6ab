"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from farelens.session import build_session
from tests.awkward import write_edge_case_tables
from tests.comparison import open_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "farelens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Tests run a lot of short-lived generated code, so the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # This zone has a DST transition in the default period, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.crossJoin.enabled": "false",
            # Many clusters enable dynamic partition overwrite, and full-table overwrites must work regardless.
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_folders() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(table_folders) -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return str(table_folders / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(table_folders, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(table_folders / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def typical_db(typical_dir):
    with open_tables(typical_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def awkward_db(awkward_dir):
    with open_tables(awkward_dir) as connection:
        yield connection
