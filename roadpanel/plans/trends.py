"""Yearly trends, seasonal profiles and rolling means of the accident rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import DENOMINATOR, FORECAST_YEAR, NUMERATOR, RATE
from roadpanel.operators import outliers, rolling
from roadpanel.operators.intervals import bootstrap_interval, mean_interval
from roadpanel.operators.profile import typical_values
from roadpanel.operators.rolling import WINDOW_DAYS
from roadpanel.plans import charts
from roadpanel.plans.observations import (
    DATE,
    ROW_KEY,
    filter_dated,
    filter_history,
    filter_labelled,
    measure_column_names,
    read_observations,
)

INTERVAL_NAMES = {"mean": "mean_rate", "low": "ci_low", "high": "ci_high"}


def rate_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate's overall yearly trend, monthly distribution and 30-day rolling mean."""
    rates_df = _read_dated_rates(spark, data_dir).select(
        DATE, F.col(RATE).alias("value")
    )
    return charts.combine_charts(
        [
            charts.year_chart(rates_df),
            charts.month_chart(rates_df),
            charts.rolling_chart(rates_df),
        ]
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's yearly mean rate with a 95% normal confidence interval."""
    means_df = mean_interval(
        _read_dated_rates(spark, data_dir), ["authority_id", "year"], RATE
    )
    return means_df.withColumnsRenamed(INTERVAL_NAMES)


def bootstrap_yearly_trend(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Return the overall yearly mean rate with a 95% bootstrap confidence interval."""
    means_df = bootstrap_interval(
        _read_dated_rates(spark, data_dir), ["year"], RATE, ROW_KEY, seed=seed
    )
    return means_df.withColumnsRenamed(INTERVAL_NAMES)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the rate for each authority and calendar month."""
    rates_df = _read_dated_rates(spark, data_dir)
    return outliers.box_stats(rates_df, ["authority_id", "month"], RATE).drop("mean")


def seasonal_profile(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Average each measure by district and calendar month, using rows from before ``year``."""
    history_df = filter_history(read_observations(spark, data_dir), year)
    return typical_values(
        history_df, ["district_id", "month"], measure_column_names(history_df)
    )


def rolling_mean(
    spark: SparkSession, data_dir: str, *, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the global rolling mean rate for each dated row, over a window ending at that row."""
    observations_df = read_observations(spark, data_dir).select("row_id", DATE, RATE)
    means_df = rolling.rolling_mean(
        observations_df, DATE, [RATE], days, tie_key="row_id"
    ).drop(RATE)
    return means_df.withColumnsRenamed(
        {f"n_{RATE}": "n", f"rolling_{RATE}": "rolling_rate"}
    )


def rolling_mean_by_authority(
    spark: SparkSession, data_dir: str, *, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return per-authority trailing means of the rate and its two inputs for each dated row."""
    aliases = {
        RATE: "rolling_rate",
        NUMERATOR: "rolling_vehicle",
        DENOMINATOR: "rolling_warnings",
    }
    observations_df = read_observations(spark, data_dir)
    means_df = rolling.rolling_mean(
        observations_df, DATE, list(aliases), days, by=["authority_id"]
    )
    rolling_columns = (
        F.col(f"rolling_{measure}").alias(name) for measure, name in aliases.items()
    )
    return means_df.select("row_id", "authority_id", DATE, "n_rows", *rolling_columns)


def _read_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(filter_dated(read_observations(spark, data_dir)))
