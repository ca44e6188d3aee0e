import pytest
from pyspark.sql import SparkSession

from barkeep.llm.frames import MAX_BROADCAST_VALUES_SETTING
from barkeep.operators.skew import ROWS_PER_TASK_SETTING


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """A session that exercises the large-corpus code paths, with optional broadcasts disabled and small batches."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_VALUES_SETTING, "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "60")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)
