"""Read input tables from ``<data_dir>/<name>.parquet``, either a single file or a directory."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.runtime import run_concurrently
from roadpanel.sources.versions import current_version


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, resolving its current version if another job published it."""
    path = table_path(data_dir, name)
    return spark.read.parquet(current_version(spark, path) or path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read input tables into a dict keyed by name, listing their files concurrently."""
    tables = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
    return dict(zip(names, tables, strict=True))


def split_by_arrival(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows received before 00:00 UTC on ``cutoff`` and rows received since."""
    is_before_cutoff = F.col("received_at") < dt.datetime.combine(
        cutoff, dt.time(), dt.UTC
    )
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
