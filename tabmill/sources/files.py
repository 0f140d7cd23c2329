"""File utilities for any Hadoop-compatible filesystem accessible to Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List a directory's entry names or a file's own name; return ``[]`` for a missing path."""
    fs, path = _resolve_hadoop_path(spark, location)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getLen() for status in fs.globStatus(path) or []]


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
