"""Recovery of partition overwrites whose application was killed during the final commit.

Spark writes the new partitions to a staging folder, marks it complete, and then swaps them in one by one. An
interrupted swap leaves a partition missing or partially deleted, with all its rows still in the staging folder.
"""

import logging

from pyspark.sql import SparkSession

from barkeep.storage import folders

log = logging.getLogger(__name__)

# Spark names the staging folder after the job ID, which also appears in the name of each file that the job writes.
_STAGING_PREFIX = ".spark-staging-"
_COMPLETE_MARK = "_SUCCESS"


def recover_interrupted_swaps(spark: SparkSession, table_path: str) -> None:
    """Move all fully staged partitions into the table. Only the table's single writer may call this.

    Nothing is deleted: replaced files are backed up in the staging folder, which is hidden from readers.
    """
    for name in folders.list_child_names(spark, table_path):
        staging_path, job_id = f"{table_path}/{name}", name.removeprefix(
            _STAGING_PREFIX
        )
        if name.startswith(_STAGING_PREFIX) and folders.exists(
            spark, f"{staging_path}/{_COMPLETE_MARK}"
        ):
            log.warning("Finishing a write to %s that was cut off", table_path)
            for partition in (
                child
                for child in folders.list_child_names(spark, staging_path)
                if "=" in child
            ):
                _swap_in_partition(spark, partition, staging_path, table_path, job_id)
            folders.move(
                spark, f"{staging_path}/{_COMPLETE_MARK}", f"{staging_path}/_FINISHED"
            )


def _swap_in_partition(
    spark: SparkSession, partition: str, staging_path: str, table_path: str, job_id: str
) -> None:
    source = f"{staging_path}/{partition}"
    target = f"{table_path}/{partition}"
    backup = f"{staging_path}/replaced/{partition}"
    folders.make_folder(spark, target)
    folders.make_folder(spark, backup)
    existing_files = folders.list_child_names(spark, target)
    for file in existing_files:
        if job_id not in file:
            folders.move(spark, f"{target}/{file}", f"{backup}/{file}")
    for file in set(folders.list_child_names(spark, source)) - set(existing_files):
        folders.move(spark, f"{source}/{file}", f"{target}/{file}")
