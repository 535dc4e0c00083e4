"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from quayside.session import build_session
from quayside.workspace import Workspace
from tests.hostile_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def hostile_spark(spark):
    """Return a session that uses a time zone with DST and shuffles even tiny tables into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark):
    return Workspace.create(spark)


@pytest.fixture
def target(workspace):
    return workspace.table("target")
