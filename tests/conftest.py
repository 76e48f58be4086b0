"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from boothplan.session import build_session
from boothplan.sources.store import Store
from tests.tables import DirtyTables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic sample dataset with 200 facilities."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return DirtyTables(seed=1).all()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    """Path to a small dirty dataset with nulls, duplicates, ties and misspellings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def target(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "target"))
