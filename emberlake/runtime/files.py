"""File utilities built on the Hadoop FileSystem API, so they work on HDFS, object stores and local disk."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def first_child(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the first entry in ``folder`` that matches the glob ``pattern``, or ``None``."""
    file_system, path = resolve_path(spark, f"{folder}/{pattern}")
    matches = file_system.globStatus(path)
    return matches[0].getPath().getName() if matches else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file into driver memory. Intended for small files."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
