from pyspark.sql.functions import array_repeat, col, spark_partition_id, when

from barkeep.llm.frames import (
    MAX_BROADCAST_VALUES_SETTING,
    bounded_sample,
    broadcast_if_small,
    join_groups,
    stored,
)
from tests.llm.corpus import physical_plan
from tests.support import collect_sorted_tuples, collect_tuples


def test_join_groups_avoids_skew_from_hot_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    bucket = col("id") % 3
    df = session.range(9_000, numPartitions=8).withColumn(
        "key", when(bucket == 0, -1).when(bucket == 1, col("id"))
    )
    counts_df = stored(df.where("id != 1").groupBy("key").count(), "groups")
    joined_df = join_groups(df, counts_df, ["key"], "count", how="left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(counts_df, "key", "left")
    )
    assert (
        max(collect_tuples(joined_df.groupBy(spark_partition_id()).count(), "count"))[0]
        < 600
    )


def test_array_elements_count_towards_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_VALUES_SETTING, "100")
    for array_size, expect_broadcast in ((10, True), (200, False)):
        df = session.range(2).withColumn("values", array_repeat("id", array_size))
        assert (
            "Broadcast"
            in physical_plan(session.range(9).join(broadcast_if_small(df), "id"))
        ) == expect_broadcast


def test_bounded_sample_is_independent_of_partitioning(spark):
    df = spark.range(5_000).toDF("doc_id")
    sample = collect_sorted_tuples(bounded_sample(df, 100, 5_000))
    assert len(sample) == 100 and sample == collect_sorted_tuples(
        bounded_sample(df.repartition(3), 100, 5_000)
    )
    assert bounded_sample(df, 9_000, 5_000).count() == 5_000
