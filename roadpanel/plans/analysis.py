"""Resumable end-to-end analysis pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import FORECAST_YEAR, PANEL_COUNTS, PANEL_KEY, RATE
from roadpanel.models import trees
from roadpanel.models.features import select_features
from roadpanel.models.training import score
from roadpanel.operators.periods import with_calendar_parts, filter_periods
from roadpanel.operators.profile import future_frame
from roadpanel.operators.reshape import union_all
from roadpanel.operators.sampling import HOLDOUT, TRAIN, filter_segment, split_rows
from roadpanel.plans.factors import TOP_FACTORS
from roadpanel.plans.forecasts import FUTURE, HISTORY_NAMES
from roadpanel.plans.observations import DATE
from roadpanel.plans.panels import rate_panel
from roadpanel.plans.scores import build_comparison_charts, unpivot_series_values
from roadpanel.runtime import StagingScope, run_concurrently, fresh_dir
from roadpanel.sources import files
from roadpanel.sources.versions import get_or_build_version

# Revised reports share a district-month, so the counts are needed to identify a panel row.
_ROW_KEY = (*PANEL_KEY, *PANEL_COUNTS)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Run the full pipeline on the landed sources and return the forecast.

    Each stage (``panel``, ``scores``, ``factors`` and ``report``) commits its tables atomically
    and reads only committed output from upstream stages. Rerunning with the same ``output_dir``
    skips completed stages. Resuming with a different ``data_dir`` or ``year`` is rejected.
    """
    output_dir = output_dir or fresh_dir(spark, "analysis")
    parameters = {"source": files.qualify_path(spark, data_dir), "year": year}

    def run_stage(name: str, build_fn, *inputs) -> str:
        path = f"{output_dir}/{name}"
        return get_or_build_version(
            spark, path, partial(build_fn, spark, *inputs), **parameters
        )

    panel_dir = run_stage("panel", build_panel, data_dir)
    scores_dir, _ = run_concurrently(
        spark,
        lambda: run_stage("scores", build_scores, panel_dir, year),
        lambda: run_stage("factors", build_factors, panel_dir),
    )
    run_stage("report", build_report, scores_dir)
    return spark.read.parquet(f"{scores_dir}/forecast")


def build_panel(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the panel to ``panel`` (CSV) and ``rows`` (Parquet), and rejects to ``quarantine``."""
    with StagingScope(spark) as staging_scope:
        rate_panel(spark, data_dir, output_dir=folder).write.parquet(f"{folder}/rows")
    staging_scope.free()


def build_scores(spark: SparkSession, panel_dir: str, year: int, folder: str) -> None:
    """Train both tree models on the panel's history; write ``holdout`` and ``forecast``."""
    history_df = filter_periods(
        _read_panel(spark, panel_dir), "month_start", before_year=year
    )
    split_df = split_rows(history_df, _ROW_KEY)
    training_set = _build_training_set(filter_segment(split_df, TRAIN))
    models = trees.fit_both(training_set)

    holdout_df = score(
        filter_segment(split_df, HOLDOUT), training_set.preparation, models
    )
    holdout_df = holdout_df.select(*PANEL_KEY, F.col(RATE).alias("actual"), *models)
    forecast_df = score(
        future_frame(history_df, year, [*PANEL_COUNTS, RATE]),
        training_set.preparation,
        models,
    )
    forecast_df = forecast_df.withColumnsRenamed(HISTORY_NAMES)
    forecast_df = forecast_df.select("month_start", *HISTORY_NAMES.values(), *models)
    run_concurrently(
        spark,
        lambda: holdout_df.write.parquet(f"{folder}/holdout"),
        lambda: forecast_df.write.parquet(f"{folder}/forecast"),
    )


def build_factors(spark: SparkSession, panel_dir: str, folder: str) -> None:
    """Write the panel's top factors by feature importance."""
    ranked_df = trees.rank_features(
        _build_training_set(_read_panel(spark, panel_dir), trees.RANKING_BINS)
    )
    ranked_df.filter(F.col("place") <= TOP_FACTORS).write.parquet(folder)


def build_report(spark: SparkSession, scores_dir: str, folder: str) -> None:
    """Write chart data comparing the actual rate with both models' predictions."""
    scored_df = union_all(
        spark.read.parquet(f"{scores_dir}/{table}").withColumn(
            "segment", F.lit(segment)
        )
        for table, segment in (("holdout", HOLDOUT), ("forecast", FUTURE))
    )
    series_df = unpivot_series_values(scored_df.withColumnRenamed("month_start", DATE))
    build_comparison_charts(series_df).write.parquet(folder)


def _read_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    return with_calendar_parts(spark.read.parquet(f"{panel_dir}/rows"), "month_start")


def _build_training_set(
    panel: DataFrame, bins: int = trees.TREE_BINS
) -> trees.TrainingSet:
    features = select_features(panel, RATE, exclude=["district_id"])
    return trees.prepare_training_set(panel, features, RATE, _ROW_KEY, bins)
