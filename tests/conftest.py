import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barkeep.operators.skew import ROWS_PER_TASK_SETTING
from barkeep.session import build_session
from barkeep.storage.warehouse import Warehouse
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barkeep-tests",
        {
            # Allow two attempts per task, so failed tasks are retried as they are on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """A session that simulates large, skewed tables: a few rows make a hot key, and auto-broadcast is disabled."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def narrow_spark(spark) -> SparkSession:
    """An under-partitioned session, with two shuffle partitions and a capacity of 200 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "10")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
