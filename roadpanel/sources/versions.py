"""Versioned outputs that are replaced atomically.

Every write goes to a new folder ``<path>/v<number>`` and ends with a commit marker. Readers only
use committed folders, so a partial write is never visible and the previous version stays readable.
Nothing is renamed or deleted, which also suits object stores. Concurrent writers to the same path
are not supported.

The folders are not named like partitions, so reading ``<path>`` directly finds no files rather than
all versions at once. External consumers read the current version through the catalog.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpanel.runtime import create_local_dataframe
from roadpanel.sources import files

COMMIT_MARKER = "_COMMITTED"
_PARAMETERS = "_PARAMETERS"
_VERSION_DIGITS = 9

_log = logging.getLogger(__name__)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder and commit it if the block exits without an exception."""
    last_version = int(
        next(_list_versions_descending(spark, path), "v0").removeprefix("v")
    )
    folder = f"{path}/v{last_version + 1:0{_VERSION_DIGITS}d}"
    yield folder
    files.touch(spark, f"{folder}/{COMMIT_MARKER}")
    _log.info("Committed %s", folder)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version, or ``None`` if there is none."""
    folders = (f"{path}/{name}" for name in _list_versions_descending(spark, path))
    return next(
        (
            folder
            for folder in folders
            if files.exists(spark, f"{folder}/{COMMIT_MARKER}")
        ),
        None,
    )


def get_or_build_version(
    spark: SparkSession, path: str, build: Callable[[str], object], **parameters: object
) -> str:
    """Return the current version's folder, calling ``build`` to write one if none exists.

    ``parameters`` are the settings the output depends on. Raises ``ValueError`` if the existing
    version was built with different ones.
    """
    if existing_folder := current_version(spark, path):
        saved_parameters = files.read_json(spark, f"{existing_folder}/{_PARAMETERS}")
        if saved_parameters != parameters:
            raise ValueError(
                f"{path} was built with {saved_parameters}, not {parameters}; use a new folder"
            )
        _log.info("Keeping %s from an earlier run", existing_folder)
        return existing_folder
    with new_version(spark, path) as folder:
        build(folder)
        files.write_json(spark, f"{folder}/{_PARAMETERS}", parameters)
    return folder


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the Parquet output at ``path`` with ``df`` and return the new version's folder."""
    with new_version(df.sparkSession, path) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
    return folder


def publish_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Publish a small local collection, such as column names, as a single-file table."""
    publish(create_local_dataframe(spark, rows, schema).coalesce(1), path)


def read_published(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version at ``path``.

    If nothing has been published, return an empty DataFrame when ``schema`` is given and raise
    ``FileNotFoundError`` otherwise.
    """
    folder = current_version(spark, path)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(f"Nothing has been published at {path}")
        return create_local_dataframe(spark, [], schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(folder)


def _list_versions_descending(spark: SparkSession, path: str) -> Iterator[str]:
    return files.glob_names_descending(spark, f"{path}/v{'[0-9]' * _VERSION_DIGITS}")
