"""Read and write a landing folder with one JSON file per ticker, named `daily-<symbol>.json`.

All symbol characters except uppercase letters, digits, dots and hyphens are percent-encoded. This keeps slashes and
spaces out of paths and prevents `abc` and `ABC` from colliding on case-insensitive file systems. Names that are too
long are split across subfolders, as in `daily-<start>~/daily-<rest>.json`.

The folder is read recursively. Files are written to subfolders by a hash of the symbol, so that they can be listed
in parallel.
"""

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    unix_micros,
)

from barkeep.storage import folders

SUBFOLDERS = 32

_MAX_SEGMENT_LENGTH = 200
_FILE_GLOB = "daily-*.json"
_PATH_SEGMENTS_PATTERN = r"((?:/daily-[^/]*~)*/daily-[^/]*)\.json$"

# Spark assigns each file a 4 MB open cost, so by default a task would read only about 30 of these small files.
_SPLITS_PER_TASK = 64


def file_name(symbol: str, num_subfolders: int = SUBFOLDERS) -> str:
    """Return the path of the symbol's document relative to the landing folder."""
    encoded = re.sub(
        r"[^A-Z0-9.-]",
        lambda match: "%" + match.group().encode().hex("%").upper(),
        symbol,
    )
    segments = [
        encoded[start : start + _MAX_SEGMENT_LENGTH]
        for start in range(0, len(encoded), _MAX_SEGMENT_LENGTH)
    ]
    return f"{zlib.crc32(symbol.encode()) % num_subfolders}/daily-{'~/daily-'.join(segments)}.json"


def land_files(
    documents: DataFrame, folder: str, num_subfolders: int = SUBFOLDERS
) -> int:
    """Write the `body` of each `symbol` to its file, from the executors, and return the number of files.

    Each file is moved to its final path only once it is complete, and task retries are idempotent.
    Set `num_subfolders` to about one per 100,000 symbols, and keep it constant for a given folder.
    """
    folders.make_folder(documents.sparkSession, folder)
    uri = folders.qualify_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for symbol, body in zip(batch["symbol"].to_pylist(), batch["body"]):
                relative_path = file_name(symbol, num_subfolders)
                temp_path = f"{path}/_{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(body.as_buffer())
                file_system.create_dir(f"{path}/{relative_path.rpartition('/')[0]}")
                file_system.move(temp_path, f"{path}/{relative_path}")
            yield batch.select(["symbol"])

    return (
        documents.select("symbol", "body")
        .mapInArrow(write_partition, "symbol string")
        .count()
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as a single (`symbol`, `body`, `modified_at`) row, including multiline and empty files."""
    files = spark.read.text(
        folder, wholetext=True, pathGlobFilter=_FILE_GLOB, recursiveFileLookup=True
    ).select(
        # The path is a URI, so the file names in it are double-encoded.
        _percent_decode(col("_metadata.file_path")).alias("path"),
        col("value").alias("body"),
        unix_micros("_metadata.file_modification_time").alias("micros"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    all_files = files.coalesce(num_partitions).unionByName(
        _list_empty_files(spark, folder)
    )
    encoded_symbol = regexp_replace(
        regexp_extract("path", _PATH_SEGMENTS_PATTERN, 1), "~?/daily-", ""
    )
    return all_files.select(
        _percent_decode(encoded_symbol).alias("symbol"),
        "body",
        expr(
            "TIMESTAMP_NTZ '1970-01-01 00:00:00' + micros * INTERVAL '0.000001' SECOND"
        ).alias("modified_at"),
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List empty files, which Spark's scans skip. One task lists the root, then subfolders are listed in parallel."""
    uri = folders.qualify_uri(spark, folder)
    schema = "path string, micros bigint, is_folder boolean"

    def list_entries(path: str | None = None) -> Iterator[pa.RecordBatch]:
        """Yield the empty files under `path` recursively or, by default, the root's empty files and subfolders."""
        file_system, root = FileSystem.from_uri(uri)
        entries = file_system.get_file_info(
            FileSelector(path or root, recursive=path is not None)
        )
        rows = [
            {
                "path": entry.path,
                "micros": (entry.mtime_ns or 0) // 1000,
                "is_folder": not entry.is_file,
            }
            for entry in entries
            if _is_empty_document(entry)
            or (path is None and entry.type == FileType.Directory)
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def scan_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            for subfolder in batch.filter(batch["is_folder"])["path"].to_pylist():
                yield from list_entries(subfolder)

    top_level = spark.range(1, numPartitions=1).mapInArrow(
        lambda _: list_entries(), schema
    )
    listing = top_level.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(scan_subfolders, schema)
    return listing.where(~col("is_folder")).select(
        "path", lit("").alias("body"), "micros"
    )


def _is_empty_document(entry: FileInfo) -> bool:
    return (
        entry.is_file
        and entry.size == 0
        and re.search(_PATH_SEGMENTS_PATTERN, entry.path) is not None
    )


def _percent_decode(text: Column) -> Column:
    """Percent-decode `text`, preserving `+`. Invalid input, such as a manually named file's bare `%`, is unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
