"""Spark session setup, shared scratch storage, and materialisation of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpanel.sources.files import resolve_hadoop_path

_staged_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_folders", default=None
)


def session_builder(app_name: str = "roadpanel") -> SparkSession.Builder:
    """Return a preconfigured session builder. The jobs do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="roadpanel-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, plain: bool = False) -> DataFrame:
    """Materialise ``df`` as Parquet. Prefer this to :func:`checkpoint` for large, reused results.

    ``plain`` disables dictionary encoding, which gives larger files but writes strings faster.
    """
    spark = df.sparkSession
    staging_dir = fresh_dir(spark, "stage")
    writer = df.write.option("parquet.enable.dictionary", False) if plain else df.write
    writer.parquet(staging_dir)
    if (tracked_dirs := _staged_folders.get()) is not None:
        tracked_dirs.append(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


class StagingScope:
    """Track the directories that :func:`stage` creates inside a ``with`` block for later cleanup.

    Each belongs to the innermost scope. No other paths can be tracked, so no others can be deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _staged_folders.set(self._folders)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _staged_folders.reset(self._outer)

    def free(self) -> None:
        """Delete the tracked directories. DataFrames backed by them must not be used again."""
        while self._folders:
            file_system, path = resolve_hadoop_path(self._spark, self._folders.pop())
            file_system.delete(path, True)


def free_unused_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark cleans up unreferenced shuffle files.

    Spark only detects them after a collection, which may otherwise not run for half an hour.
    """
    spark._jvm.System.gc()


def stage_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage the DataFrames concurrently and return them under the same keys."""
    if not dfs:
        return {}
    spark = next(iter(dfs.values())).sparkSession
    staged_dfs = run_concurrently(spark, *(partial(stage, df) for df in dfs.values()))
    return dict(zip(dfs, staged_dfs, strict=True))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, e.g. of model coefficients, that needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
