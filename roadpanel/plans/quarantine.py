"""Quarantine invalid landed rows so that data providers can correct them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.functions.dates import utc_year
from roadpanel.operators.periods import invalid_period_rows
from roadpanel.operators.reshape import union_all
from roadpanel.sources.stored import AppendTable
from roadpanel.sources.versions import publish

_MAX_ERROR_EXAMPLES = 5


class RejectedRowsError(ValueError):
    """Raised when a job running in strict mode encounters rejected rows."""


def to_quarantine_rows(df: DataFrame, source: str, reason: str) -> DataFrame:
    """Convert landed rows to the quarantine schema, with their raw values as JSON in ``record``."""
    return df.select(
        F.lit(source).alias("source"),
        F.lit(reason).alias("reason"),
        "district_id",
        "received_at",
        F.to_json(raw_record_struct(df)).alias("record"),
    )


def raw_record_struct(df: DataFrame) -> Column:
    """Return a struct of all string columns."""
    return F.struct(*(name for name, data_type in df.dtypes if data_type == "string"))


def invalid_month_rejects(raw_df: DataFrame, source: str) -> DataFrame:
    """Return quarantine records for landed rows whose month cannot be parsed."""
    return to_quarantine_rows(invalid_period_rows(raw_df), source, "bad_month")


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise :class:`RejectedRowsError` with a few examples if any rows were rejected."""
    if examples := rejected_df.take(_MAX_ERROR_EXAMPLES):
        raise RejectedRowsError(
            f"Rows were refused, such as {[row.asDict() for row in examples]}"
        )


def write_quarantine(
    rejected_dfs: Iterable[DataFrame], output_dir: str, strict: bool = False
) -> None:
    """Overwrite a job's quarantine table. In strict mode, raise afterwards if it is not empty."""
    rejected_df = union_all(rejected_dfs)
    published_path = publish(rejected_df, f"{output_dir}/quarantine")
    if strict:
        raise_if_rejected(rejected_df.sparkSession.read.parquet(published_path))


def append_quarantine(rejected_dfs: Iterable[DataFrame], output_dir: str) -> None:
    """Append rejected rows to an incremental job's quarantine table, skipping duplicates."""
    rejected_df = union_all(rejected_dfs).distinct()
    quarantine_table(rejected_df.sparkSession, output_dir).append_new(rejected_df)


def quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the quarantine table that :func:`append_quarantine` writes to."""
    schema = StructType.fromDDL(
        "source string, reason string, district_id bigint, received_at timestamp, record string"
    )
    path = f"{output_dir}/quarantine"
    return AppendTable(spark, path, schema, schema.names, "received_at", utc_year)
