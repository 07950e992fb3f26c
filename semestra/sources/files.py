"""Helpers for small control files on any file system that Spark is configured for."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def read_last_file(spark: SparkSession, pattern: str) -> str | None:
    """Read the last file, by name, matching a glob pattern. Return None if nothing matches."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(path)
    if not matches:
        return None
    stream = file_system.open(matches[-1].getPath())
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder created by this process."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.delete(path, True)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
