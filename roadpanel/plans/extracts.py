"""Filter, sort, sample and export the model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import (
    FORECAST_YEAR,
    MODEL_COLUMNS,
    OBSERVATION_IDS,
    RATE,
    RATE_INPUTS,
)
from roadpanel.operators import sampling
from roadpanel.operators.ordering import top_n_per_group, with_global_row_number
from roadpanel.plans.observations import (
    DATE,
    ROW_KEY,
    filter_dated,
    filter_history,
    read_observations,
    read_raw_observations,
)
from roadpanel.runtime import fresh_dir
from roadpanel.sources.catalog import table_name_for
from roadpanel.sources.csv_files import read_csv, write_csv
from roadpanel.sources.versions import publish


def history_rows(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return rows from before the forecast year, with the parsed date and its calendar parts."""
    month_start = F.trunc(DATE, "month").alias("month_start")
    df = filter_history(read_observations(spark, data_dir), year)
    return df.select("row_id", "district_id", DATE, "year", "month", month_start, RATE)


def sort_by_period(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign global row numbers by date, nulls last, and write the ordered rows to ``sorted``."""
    df = read_observations(spark, data_dir).select("row_id", DATE, "district_id")
    numbered = with_global_row_number(df, [F.asc_nulls_last(DATE), "row_id"])
    sorted_df = numbered.select("row_id", "row_no", DATE, "district_id")
    publish(sorted_df, f"{output_dir or fresh_dir(spark, 'sorted-rows')}/sorted")
    return sorted_df


def first_rows_by_district(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Preview each district's earliest rows with the rate and its two inputs."""
    df = filter_dated(read_observations(spark, data_dir))
    earliest = top_n_per_group(df, ["district_id"], [DATE, "row_id"], n)
    return earliest.select("district_id", "place", "row_id", DATE, *RATE_INPUTS, RATE)


def capped_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5_000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible uniform sample of about ``size`` rows for row-level charts."""
    df = read_raw_observations(spark, data_dir).select(*OBSERVATION_IDS, "date_str")
    return sampling.capped_sample(df, ROW_KEY, size, seed)


def split_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = FORECAST_YEAR,
    train_share: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Assign each historical row to ``train`` or ``holdout`` using a reproducible random split."""
    df = filter_history(read_observations(spark, data_dir), year).select(
        "row_id", "authority_id", DATE
    )
    return sampling.split_rows(df, ROW_KEY, train_share, seed)


def export_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the model input to ``export`` as spreadsheet-compatible CSV and read it back.

    The catalog entry ``table`` always points to the latest export.
    """
    path = f"{output_dir or fresh_dir(spark, 'csv-export')}/export"
    observations = read_observations(spark, data_dir)
    df = observations.select(
        "row_id", DATE, *(c for c in MODEL_COLUMNS if c != "date_str")
    )
    write_csv(df, path, bom=True, view=table or table_name_for("export", path))
    # Restore the types: schema inference picks the narrowest fit, and string for all-null columns.
    casts = (f"CAST({name} AS {data_type}) AS {name}" for name, data_type in df.dtypes)
    return read_csv(spark, path).selectExpr(*casts)
