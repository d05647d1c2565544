"""Linear models of the accident rate on casualty and severity counts."""

from pyspark.sql import DataFrame, SparkSession

from roadpanel.layout import FORECAST_YEAR, PROFILE_COUNTS, RATE, SEVERITY_COUNTS
from roadpanel.models.evaluation import r_squared, residuals, rmse
from roadpanel.models.features import (
    FeatureSet,
    fit_preprocessing_pipeline,
    scaled_name,
)
from roadpanel.models.linear import backtest_by_year, fit_linear, fit_linear_by_group
from roadpanel.models.training import load_pipeline, save_pipeline
from roadpanel.operators.columns import drop_incomplete_rows
from roadpanel.operators.grids import actual_vs_predicted
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.sampling import HOLDOUT, TRAIN, filter_segment, split_rows
from roadpanel.plans.observations import (
    DATE,
    ROW_KEY,
    filter_history,
    filter_labelled,
    read_observations,
    filter_recent,
    read_raw_observations,
)
from roadpanel.runtime import run_concurrently, fresh_dir, create_local_dataframe, stage
from roadpanel.sources.versions import publish

PEOPLE_HURT = ("pds", "psg", "dri")

# Exclude the accident total to avoid multicollinearity: it is the sum of the severity counts.
SEPARATE_COUNTS = PEOPLE_HURT + SEVERITY_COUNTS


def linear_rate_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = 1234,
) -> DataFrame:
    """Fit a linear model on half the complete rows, score both halves and evaluate on the holdout.

    The holdout's ``residuals`` and its ``actual_vs_predicted`` grid are written as tables.
    """
    output_dir = output_dir or fresh_dir(spark, "linear-holdout")
    observations = read_raw_observations(spark, data_dir).withColumnRenamed(
        RATE, "actual"
    )
    split_df = split_rows(
        drop_incomplete_rows(observations, [*PROFILE_COUNTS, "actual"]),
        ROW_KEY,
        0.5,
        seed,
    )
    model = fit_linear(filter_segment(split_df, TRAIN), PROFILE_COUNTS, "actual")
    eval_cols = "actual", "prediction"
    scored = stage(
        model.as_stage().transform(split_df).select("row_id", "segment", *eval_cols)
    )

    holdout = filter_segment(scored, HOLDOUT)
    metrics = holdout.agg(
        rmse(*eval_cols).alias("holdout_rmse"),
        r_squared(*eval_cols).alias("holdout_r2"),
    )
    scored_with_metrics, *_ = run_concurrently(
        spark,
        lambda: join_lookup(scored, metrics, on=()),
        lambda: publish(residuals(holdout, *eval_cols), f"{output_dir}/residuals"),
        lambda: publish(
            actual_vs_predicted(holdout, *eval_cols),
            f"{output_dir}/actual_vs_predicted",
        ),
    )
    return scored_with_metrics


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate least-squares coefficients for the rate on the casualty and severity counts."""
    model = fit_linear(read_raw_observations(spark, data_dir), SEPARATE_COUNTS, RATE)
    terms = {"intercept": model.intercept, **model.coefficients}
    rows = [(term, model.n_rows, coefficient) for term, coefficient in terms.items()]
    return create_local_dataframe(
        spark, rows, "term string, n_rows bigint, coefficient double"
    )


def authority_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the rate on the casualty counts for each authority."""
    observations = read_raw_observations(spark, data_dir)
    return fit_linear_by_group(observations, PEOPLE_HURT, RATE, by=["authority_id"])


def yearly_backtest(
    spark: SparkSession, data_dir: str, *, min_train_rows: int = 100
) -> DataFrame:
    """Backtest the linear model by year, training on prior years with their mean as a baseline."""
    observations = read_observations(spark, data_dir)
    return backtest_by_year(observations, SEPARATE_COUNTS, RATE, DATE, min_train_rows)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Fit an imputer, scaler and linear model on historical data, then score ``year``.

    The pipeline is saved to ``model``, and scoring uses the reloaded copy, not the one in memory.
    """
    path = f"{output_dir or fresh_dir(spark, 'linear-model')}/model"
    feature_set = FeatureSet([*SEPARATE_COUNTS, "year", "month"])
    observations = read_observations(spark, data_dir)
    train = filter_labelled(filter_history(observations, year))

    preprocessor = fit_preprocessing_pipeline(train, feature_set)
    model = fit_linear(
        preprocessor.transform(train), list(map(scaled_name, feature_set.names)), RATE
    )
    save_pipeline(spark, [*preprocessor.stages, model.as_stage()], path)

    scored = load_pipeline(spark, path).transform(filter_recent(observations, year))
    return scored.select("row_id", DATE, "prediction")
