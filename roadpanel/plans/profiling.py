"""Data profiling for the model input: distributions, outliers and correlations between measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import OBSERVATION_IDS, RATE, RATE_INPUTS
from roadpanel.operators import correlation, grids, outliers, profile
from roadpanel.operators.columns import numeric_columns
from roadpanel.operators.ordering import top_n_per_group
from roadpanel.operators.outliers import FENCE_MULTIPLIER
from roadpanel.operators.quantiles import approx_quantiles
from roadpanel.operators.reshape import ensure_row_per_column
from roadpanel.plans.observations import (
    count_column_names,
    filter_dated,
    measure_column_names,
    read_observations,
    read_raw_observations,
)
from roadpanel.plans.warehouse import casualty_summary_aggregates


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric non-ID column: data type, count, mean, standard deviation and range."""
    observations = read_raw_observations(spark, data_dir)
    return profile.describe_columns(
        observations, numeric_columns(observations, OBSERVATION_IDS)
    )


def authority_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise casualties and severity per authority and year; undated rows have a null year."""
    observations = read_observations(spark, data_dir)
    return observations.groupBy("authority_id", "year").agg(
        *casualty_summary_aggregates()
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List count columns that are constant within a district and so add no signal to its model."""
    observations = read_raw_observations(spark, data_dir)
    return profile.constant_columns(
        observations, count_column_names(observations), by=["district_id"]
    )


def iqr_fences(
    spark: SparkSession, data_dir: str, *, fence_multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Compute the exact quartiles, IQR fences and outlier count for each measure."""
    observations = read_raw_observations(spark, data_dir)
    measure_cols = measure_column_names(observations)
    fences = outliers.outlier_counts(observations, measure_cols, k=fence_multiplier)
    return ensure_row_per_column(fences, measure_cols, {"n": 0, "n_outside": 0})


def approx_iqr_fences(
    spark: SparkSession, data_dir: str, *, fence_multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Estimate each measure's IQR fences per year from quartiles with at most 0.1% rank error."""
    df = filter_dated(read_observations(spark, data_dir))
    fences = outliers.approx_outlier_counts(
        df, measure_column_names(df), ["year"], fence_multiplier
    )
    return fences.filter(F.col("n") > 0)


def approx_medians(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each measure's median with a rank error of at most ``n / accuracy``."""
    observations = read_raw_observations(spark, data_dir)
    measure_cols = measure_column_names(observations)
    estimate = approx_quantiles(
        observations, measure_cols, {"median": 0.5}, accuracy=accuracy
    )
    return ensure_row_per_column(estimate.quantiles, measure_cols, {"n": 0})


def iqr_filter(
    spark: SparkSession, data_dir: str, *, fence_multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Keep the rows where both rate inputs are within their authority's IQR fences."""
    df = read_raw_observations(spark, data_dir).select(*OBSERVATION_IDS, *RATE_INPUTS)
    return outliers.iqr_filter(df, RATE_INPUTS, ["authority_id"], fence_multiplier)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of measures using pairwise-complete rows."""
    observations = read_raw_observations(spark, data_dir)
    return correlation.correlation_matrix(
        observations, sorted(measure_column_names(observations))
    )


def top_correlates_by_authority(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Find the count columns most strongly correlated with the accident rate for each authority.

    Columns are ranked by absolute correlation rounded to six decimals, with ties broken by name,
    so floating-point error does not affect the ranking.
    """
    df = read_raw_observations(spark, data_dir)
    correlations = correlation.correlate_with(
        df, count_column_names(df), RATE, by=["authority_id"]
    )
    sort_cols = [F.round(F.abs("r"), 6).desc(), "column_name"]
    ranked = top_n_per_group(
        correlations.dropna(subset="r"), ["authority_id"], sort_cols, top
    )
    return ranked.select(
        "authority_id", "place", F.col("column_name").alias("feature"), "n", "r"
    )


def pair_density(
    spark: SparkSession, data_dir: str, *, n_features: int = 5
) -> DataFrame:
    """Bin all rows into pairwise 2D histograms of the first ``n_features`` counts and the rate."""
    observations = read_raw_observations(spark, data_dir)
    cols = [*count_column_names(observations)[:n_features], RATE]
    return grids.pair_density(observations, cols, RATE).withColumnRenamed(
        "mean_label", "mean_rate"
    )
