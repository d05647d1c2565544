"""Streaming monitors for observations and model scores.

These aggregations keep one state row per day or month, so state size grows with the date range
rather than the data volume, and a late row simply updates its own period.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import FORECAST_YEAR, RATE, RATE_INPUTS
from roadpanel.models.evaluation import error_figures
from roadpanel.models.trees import fit_random_forest
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.outliers import iqr_fences, is_outside_fences
from roadpanel.operators.rolling import WINDOW_DAYS
from roadpanel.plans.forecasts import build_observation_training_set
from roadpanel.plans.observations import (
    DATE,
    filter_dated,
    filter_history,
    filter_labelled,
    read_observations,
    filter_recent,
    clean_observations,
)
from roadpanel.plans.scores import JUDGED, filter_valid_holdout_scores
from roadpanel.plans.warehouse import casualty_summary_aggregates
from roadpanel.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob


def stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain monthly casualty and severity metrics in the ``summary`` table."""
    job = StreamJob(spark, "summary-stream", data_dir, output_dir, pace)
    observations_df = filter_dated(clean_observations(job.read("observations")))
    by_month = observations_df.groupBy(F.trunc(DATE, "month").alias("month_start"))
    return job.keep_current(by_month.agg(*casualty_summary_aggregates()), "summary")


def stream_rolling_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days: int = WINDOW_DAYS,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the trailing mean rate for every day whose window contains an observation.

    The streaming state holds daily totals. After every batch those few rows, rather than the raw
    observations, are exploded into their windows, aggregated and published as ``rolling_mean``.
    """
    job = StreamJob(spark, "rolling-stream", data_dir, output_dir, pace)
    rates_df = filter_labelled(
        filter_dated(clean_observations(job.read("observations")))
    )
    daily_df = rates_df.groupBy(DATE).agg(
        F.count("*").alias("n"), F.sum(RATE).alias("total")
    )

    def compute_rolling_means(totals_df: DataFrame) -> DataFrame:
        window_ends = F.explode(F.sequence(DATE, F.date_add(DATE, days - 1)))
        by_window = totals_df.withColumn("window_end", window_ends).groupBy(
            "window_end"
        )
        n = F.sum("n")
        return by_window.agg(n.alias("n"), (F.sum("total") / n).alias("rolling_rate"))

    return job.keep_current(daily_df, "rolling_mean", compute_rolling_means)


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each model's monthly holdout RMSE and R-squared in the ``errors`` table."""
    job = StreamJob(spark, "error-stream", data_dir, output_dir, pace)
    scores_df = filter_dated(filter_valid_holdout_scores(job.read("score_log")))
    by_model_month = scores_df.groupBy(
        "model", F.trunc(DATE, "month").alias("month_start")
    )
    return job.keep_current(by_model_month.agg(*error_figures(*JUDGED)), "errors")


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append rate inputs from ``year`` onwards that are outliers for their authority to ``alerts``.

    The IQR ``fences`` are fitted on historical data on the first run and saved, so new rows never
    change them. Historical row counts also identify which authorities will skew the join.
    """
    job = StreamJob(spark, "alert-stream", data_dir, output_dir, pace)

    def fit_fences(folder: str) -> None:
        history_df = filter_history(read_observations(spark, data_dir), year)
        iqr_fences(history_df, RATE_INPUTS, by=["authority_id"]).write.parquet(folder)

    join_keys = ["column_name", "authority_id"]
    fence_cols = ["lower_fence", "upper_fence"]
    fences_df = spark.read.parquet(job.learn_once("fences", fit_fences, year=year))
    recent_df = filter_recent(clean_observations(job.read("observations")), year)
    values_df = recent_df.unpivot(
        ["row_id", "authority_id", DATE], RATE_INPUTS, "column_name", "value"
    )
    key_sizes_df = fences_df.select(*join_keys, F.col("n").alias("_rows"))
    joined_df = join_lookup(
        values_df,
        fences_df.select(*join_keys, *fence_cols),
        join_keys,
        key_sizes=key_sizes_df,
    )
    alerts_df = joined_df.filter(is_outside_fences()).select(
        "row_id", *join_keys, DATE, "value", *fence_cols
    )
    return job.append(alerts_df, "alerts")


def stream_score_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Score observations from ``year`` onwards with a random forest and append to ``scores``.

    The ``model`` is trained on historical data and saved on the first run; every run loads it.
    """
    job = StreamJob(spark, "score-stream", data_dir, output_dir, pace)

    def train_model(folder: str) -> None:
        training_set = build_observation_training_set(
            filter_history(read_observations(spark, data_dir), year)
        )
        PipelineModel(
            [*training_set.preparation.stages, fit_random_forest(training_set)]
        ).save(folder)

    model = PipelineModel.load(job.learn_once("model", train_model, year=year))
    scored_df = model.transform(
        filter_recent(clean_observations(job.read("observations")), year)
    )
    actual = F.col(RATE).alias("actual")
    return job.append(scored_df.select("row_id", DATE, actual, "prediction"), "scores")
