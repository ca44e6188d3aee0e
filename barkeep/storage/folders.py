"""File utilities built on the Hadoop file system that Spark uses for a path (local, HDFS, S3 and so on)."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve_hadoop_path(spark, source)
    if not file_system.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve_hadoop_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_new_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file and any missing parent folders. Fails if the file exists."""
    file_system, path = resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so that Arrow resolves the same path inside a task."""
    file_system, path = resolve_hadoop_path(spark, location)
    scheme, _, rest = (
        file_system.makeQualified(path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
