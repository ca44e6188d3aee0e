"""Scratch storage for intermediate results, kept in a shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barkeep.storage import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without and gets a temporary one."""
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
                )
            folder = tempfile.mkdtemp(prefix="barkeep-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage. Use when a result is reused or its source is about to change."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


@contextmanager
def written(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` as Parquet to allow column pruning on wide rows. The files are deleted on context exit."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        file_system, path = folders.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
