"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from repotally.session import build_session
from repotally.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.support import get_env_or_skip, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Disable the optimising JIT compiler, which does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with build_session("repotally tests", "local[*]", settings=settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a realistic, medium-sized dataset."""
    return os.path.join(get_env_or_skip("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small edge-case dataset with many nulls, ties, duplicates and boundary values."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset whose five tables are empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
