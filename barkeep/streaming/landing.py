"""Helpers for streaming from a landing folder and replaying a recorded table into one."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from barkeep.schemas import to_ddl
from barkeep.scratch import new_scratch_path
from barkeep.sources.writes import landing_interval_filters
from barkeep.storage import folders
from barkeep.storage.keyed_table import KeyedTable

# Caps the micro-batch size, and therefore the input to any single task. Remaining files go to the next micro-batch.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Caps the number of revisions a micro-batch has to scan, regardless of how long the stream has been running.
REVISIONS_PER_COMPACTION = 50

# The state store can hold an entry for every response ever seen, so it must be kept off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def read_landed(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """Recursively read the Parquet files under `folder` as a stream, regardless of file age."""
    folders.make_folder(spark, folder)
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    return reader.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    ).parquet(folder)


def start(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch, resuming from `checkpoint_path`.

    If `every` is a trigger interval such as "5 minutes", the query keeps running; otherwise it stops once all
    available data is processed. Spark replays the last micro-batch after a failure, so `process_batch` must be
    idempotent. STATE_SETTINGS provides this query's defaults for any keys the session has not set.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    # A query copies the session config when it starts.
    with _query_start_lock:
        missing_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()
        finally:
            for key in missing_keys:
                conf.unset(key)


def with_compaction(
    table: KeyedTable, process_batch: Callable[[DataFrame], object]
) -> Callable[[DataFrame], None]:
    """Wrap `process_batch`, which upserts into `table`, to compact periodically, as the stream is the only writer."""

    def process_and_compact(batch: DataFrame) -> None:
        process_batch(batch)
        table.compact(min_revisions=REVISIONS_PER_COMPACTION)

    return process_and_compact


def replay(
    rows: DataFrame,
    folder: str,
    start_job: Callable[[], StreamingQuery],
    increments: int = 3,
) -> None:
    """Replay `rows` into `folder` in roughly equal increments ordered by `landed_at`, running the job after each.

    The job stops between increments and resumes from its checkpoint, as a scheduled job would.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(rows.sparkSession, "increments")
    quantiles = [i / increments for i in range(1, increments)]
    cutoffs = (
        rows.agg(percentile_approx("landed_at", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    increment_exprs = [
        when(condition, i)
        for i, condition in enumerate(landing_interval_filters(cutoffs or []))
    ]
    rows.withColumn("increment", coalesce(*increment_exprs)).write.partitionBy(
        "increment"
    ).parquet(staging_path)
    folders.make_folder(spark, folder)
    for i in range(len(increment_exprs)):
        if folders.exists(spark, f"{staging_path}/increment={i}"):
            folders.move(
                spark, f"{staging_path}/increment={i}", f"{folder}/{uuid.uuid4().hex}"
            )
        start_job().awaitTermination()
