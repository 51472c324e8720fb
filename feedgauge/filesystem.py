"""File and directory operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

_GLOB_ESCAPE_TABLE = str.maketrans(
    {character: f"\\{character}" for character in "\\*?[]{}"}
)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the entries under ``directory`` that match a glob pattern, as sorted relative paths."""
    fs, path = _resolve_hadoop_path(
        spark, f"{directory.translate(_GLOB_ESCAPE_TABLE)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(path) or ()
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or ()
    )


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def create_temp_directory(spark: SparkSession, location: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a working directory created by this application."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. Raise ``FileExistsError`` if the destination exists."""
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
