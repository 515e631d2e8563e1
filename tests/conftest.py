import os

import pytest

from tabflow.execution import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tabflow.session import create_session_builder
from tabflow.sources.store import RunStore
from tests import awkward_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.full()
    )


@pytest.fixture(scope="session")
def barren_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("barren"), awkward_tables.barren()
    )


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path / "store"))


@pytest.fixture
def large_data_plans(spark):
    """Lower the size thresholds so that every operator uses its execution plan for large datasets."""
    settings = {
        MAX_GROUP_ROWS: "3",
        MAX_BROADCAST_BYTES: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
