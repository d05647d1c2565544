"""File system helpers for any Hadoop-compatible URI."""

import json
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def glob_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the names matching a glob pattern in descending order, fetching each lazily."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(path) or ())
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def subfolder_sizes(spark: SparkSession, location: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subdirectory, keyed by name."""
    file_system, path = resolve_hadoop_path(spark, location)
    subdirs = (
        status.getPath()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    )
    return {
        subdir.getName(): file_system.getContentSummary(subdir).getLength()
        for subdir in subdirs
    }


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file; fail if it exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def write_json(spark: SparkSession, location: str, value: object) -> None:
    """Create a small JSON file; fail if it exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, location: str):
    """Read and parse a small JSON file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
