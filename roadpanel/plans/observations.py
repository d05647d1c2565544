"""Shared helpers for reading, cleaning and filtering the model input table, ``observations``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from roadpanel.functions.dates import parse_date
from roadpanel.functions.numeric import finite
from roadpanel.layout import (
    CLASS_CODES,
    CODE_INDEXES,
    FORECAST_YEAR,
    OBSERVATION_IDS,
    RATE,
)
from roadpanel.models.features import FeatureSet, select_features
from roadpanel.operators.columns import numeric_columns, with_columns_computed_once
from roadpanel.operators.periods import with_calendar_parts, filter_periods
from roadpanel.sources.inputs import read_table

DATE = "obs_date"
ROW_KEY = ("row_id",)


def read_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations as stored, for jobs that do not need parsed dates."""
    return read_table(spark, data_dir, "observations")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations and apply :func:`clean_observations`."""
    return clean_observations(read_raw_observations(spark, data_dir))


def clean_observations(raw_df: DataFrame) -> DataFrame:
    """Add ``obs_date``, ``year`` and ``month``, and replace non-finite rates with null."""
    df = with_columns_computed_once(raw_df, **{DATE: parse_date("date_str")})
    return with_calendar_parts(df, DATE).withColumn(RATE, finite(RATE))


def filter_dated(observations: DataFrame) -> DataFrame:
    """Return the rows with a valid date."""
    return filter_periods(observations, DATE)


def filter_labelled(observations: DataFrame) -> DataFrame:
    """Return the rows with a non-null rate."""
    return observations.filter(observations[RATE].isNotNull())


def filter_history(observations: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return the rows dated before the forecast year."""
    return filter_periods(observations, DATE, before_year=year)


def filter_recent(observations: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return the rows dated in the forecast year or later."""
    return filter_periods(observations, DATE, since_year=year)


def count_column_names(observations: DataFrame) -> list[str]:
    """Return the count columns: all numeric ones except IDs, codes, calendar parts and the rate."""
    return numeric_columns(
        observations, {*OBSERVATION_IDS, *CLASS_CODES, "year", "month", RATE}
    )


def code_column_names(observations: DataFrame) -> list[str]:
    """Return the vehicle code columns present in the table."""
    return [name for name in CLASS_CODES if name in observations.columns]


def measure_column_names(observations: DataFrame) -> list[str]:
    """Return the count columns and the rate column."""
    return [*count_column_names(observations), RATE]


def model_features(
    observations: DataFrame, exclude: Collection[str] = ()
) -> FeatureSet:
    """Select the tree model features: the counts, year, month and the two categorical codes."""
    return select_features(
        observations, RATE, CODE_INDEXES, {*OBSERVATION_IDS, *exclude}
    )
