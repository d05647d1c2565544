"""Reports on ``score_log``, the predictions logged by earlier model runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpanel.functions.numeric import finite, is_finite
from roadpanel.layout import RATE
from roadpanel.models import evaluation
from roadpanel.operators import grids
from roadpanel.operators.columns import drop_incomplete_rows
from roadpanel.operators.intervals import mean_interval
from roadpanel.operators.ordering import get_latest_rows
from roadpanel.operators.outliers import box_stats
from roadpanel.operators.reshape import union_all, unpivot_labelled
from roadpanel.operators.rolling import WINDOW_DAYS, rolling_mean
from roadpanel.operators.sampling import HOLDOUT, filter_segment
from roadpanel.plans import charts
from roadpanel.plans.forecasts import FUTURE
from roadpanel.plans.observations import (
    DATE,
    filter_dated,
    filter_labelled,
    read_observations,
)
from roadpanel.plans.trends import INTERVAL_NAMES
from roadpanel.sources.inputs import read_table

# Display labels for the three series in the forecast figure, keyed by column name.
SERIES = {
    "actual": "Actual",
    "rf_prediction": "RF Prediction",
    "gbt_prediction": "GBT Prediction",
}

JUDGED = ("actual", "prediction")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest RF and GBT holdout scores to one row per case, for cases that have both.

    The date and the actual rate are taken from the random forest row.
    """
    holdout = filter_segment(read_table(spark, data_dir, "score_log"), HOLDOUT)
    score = F.struct("scored_at", "score_id", DATE, *JUDGED)
    models = ("rf", "gbt")
    latest = (
        F.max(F.when(F.col("model") == model, score)).alias(model) for model in models
    )
    cases = holdout.filter(F.col("model").isin(*models)).groupBy("case_id").agg(*latest)
    return cases.dropna(subset=models).select(
        "case_id",
        f"rf.{DATE}",
        finite("rf.actual").alias("actual"),
        *(
            finite(f"{model}.prediction").alias(f"{model}_prediction")
            for model in models
        ),
    )


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each aligned holdout case into three rows: the actual rate and both predictions."""
    return _case_series(align_predictions(spark, data_dir))


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly distributions of actual and predicted rates on the same set of cases."""
    long_df = _case_series(align_predictions(spark, data_dir).dropna())
    return box_stats(long_df, ["month", "series"], "value").drop("mean")


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted holdout rates by authority and date, with 95% intervals."""
    holdout = filter_segment(_read_logged_series(spark, data_dir), HOLDOUT)
    means = mean_interval(holdout, ["authority_id", "series", DATE], "value")
    return means.withColumnsRenamed(INTERVAL_NAMES)


def rolling_comparison(
    spark: SparkSession, data_dir: str, *, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute rolling means per authority for the three holdout series and two forecast series."""
    group_cols = ["series", "authority_id", "segment"]
    means = rolling_mean(
        _read_logged_series(spark, data_dir),
        DATE,
        ["value"],
        days,
        group_cols,
        "score_id",
    )
    renamed = means.withColumnsRenamed(
        {"n_value": "n", "rolling_value": "rolling_rate"}
    )
    return renamed.select("score_id", *group_cols, DATE, "n", "rolling_rate")


def forecast_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals with both models by date, by calendar month and as rolling means."""
    return build_comparison_charts(_read_logged_series(spark, data_dir))


def model_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout RMSE and R-squared by authority and overall (null authority)."""
    scores = filter_valid_holdout_scores(read_table(spark, data_dir, "score_log"))
    groups = scores.groupingSets(
        [["model", "authority_id"], ["model"]], "model", "authority_id"
    )
    return groups.agg(*evaluation.error_figures(*JUDGED))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each model's actual and predicted holdout rates into a 2D histogram."""
    scores = filter_valid_holdout_scores(read_table(spark, data_dir, "score_log"))
    return grids.actual_vs_predicted(scores, *JUDGED, by=["model"])


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holdout score's error and residual from a per-model linear fit on actuals."""
    scores = filter_valid_holdout_scores(read_table(spark, data_dir, "score_log"))
    return evaluation.residuals(
        scores.select("score_id", "model", *JUDGED), *JUDGED, by=["model"]
    )


def forecast_against_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each authority's logged monthly forecasts with the rates observed later.

    Only the latest score per case and model is used. ``seasonal_rate`` is the baseline: the
    authority's mean rate in the same calendar month of all prior years. Errors are observed minus
    predicted.
    """
    score_log = filter_segment(read_table(spark, data_dir, "score_log"), FUTURE)
    score_log = score_log.filter(F.col("model").isin("rf", "gbt")).drop(
        "segment", "actual"
    )
    latest = get_latest_rows(
        score_log, ["case_id", "model"], order=["scored_at", "score_id"]
    )
    month = F.trunc(DATE, "month").alias("month_start")
    forecasts = drop_incomplete_rows(latest, [DATE, "prediction"]).groupBy(
        "authority_id", "model", month
    )
    forecasts = forecasts.agg(
        F.count("*").alias("n_cases"), F.avg("prediction").alias("forecast")
    )

    observed = filter_labelled(
        filter_dated(read_observations(spark, data_dir))
    ).groupBy("authority_id", month)
    observed = observed.agg(F.count("*").alias("n"), F.sum(RATE).alias("total"))
    # Both inputs are aggregated by month, so each window partition has only a few rows per year.
    seasonal_window = Window.partitionBy("authority_id", F.month("month_start"))
    same_year, prior_years = (
        seasonal_window.orderBy(F.year("month_start")).rangeBetween(*frame_bounds)
        for frame_bounds in ((0, 0), (Window.unboundedPreceding, -1))
    )
    observed_rate, seasonal_rate = (
        F.sum("total").over(w) / F.sum("n").over(w) for w in (same_year, prior_years)
    )
    comparison = union_all([forecasts, observed]).select(
        *forecasts.drop("forecast").columns,
        F.col("forecast").alias("forecast_rate"),
        F.coalesce(F.sum("n").over(same_year), F.lit(0)).alias("n_observed"),
        observed_rate.alias("observed_rate"),
        seasonal_rate.alias("seasonal_rate"),
        (observed_rate - F.col("forecast")).alias("forecast_error"),
        (observed_rate - seasonal_rate).alias("seasonal_error"),
    )
    return comparison.filter(F.isnotnull("model"))


def filter_valid_holdout_scores(score_log: DataFrame) -> DataFrame:
    """Return the holdout scores where both the actual and the predicted rate are finite."""
    return drop_incomplete_rows(filter_segment(score_log, HOLDOUT), JUDGED)


def unpivot_series_values(wide_df: DataFrame) -> DataFrame:
    """Unpivot the three series columns of dated rows to long format, keeping only finite values."""
    long_df = unpivot_labelled(wide_df, wide_df.drop(*SERIES).columns, SERIES)
    return long_df.filter(is_finite("value"))


def build_comparison_charts(long_df: DataFrame) -> DataFrame:
    """Build the three forecast charts. Rolling windows never mix holdout and future segments."""
    group_cols = ["segment", "series"]
    holdout = filter_segment(long_df, HOLDOUT)
    by_date = charts.date_chart(holdout, group_cols)
    by_month = charts.month_chart(holdout, group_cols)
    return charts.combine_charts(
        [by_date, by_month, charts.rolling_chart(long_df, group_cols)], group_cols
    )


def _case_series(cases: DataFrame) -> DataFrame:
    long_df = unpivot_labelled(cases, ["case_id", DATE], SERIES)
    return long_df.select(
        "case_id", "series", DATE, F.month(DATE).alias("month"), "value"
    )


def _read_logged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged values of the three series, including retries. Actuals come from RF rows."""
    score_log = filter_dated(read_table(spark, data_dir, "score_log"))
    model, segment = F.col("model"), F.col("segment")
    wide_df = score_log.filter(
        segment.isin(HOLDOUT, FUTURE) & model.isin("rf", "gbt")
    ).select(
        "score_id",
        "authority_id",
        segment,
        DATE,
        F.when((model == "rf") & (segment == HOLDOUT), F.col("actual")).alias("actual"),
        F.when(model == "rf", F.col("prediction")).alias("rf_prediction"),
        F.when(model == "gbt", F.col("prediction")).alias("gbt_prediction"),
    )
    return unpivot_series_values(wide_df)
