"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path without the URI scheme or host."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def create_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file, raising an error if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory if it exists. Use only on directories the caller named and created."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)
