"""Forecast the accident rate with a random forest and gradient-boosted trees."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import FORECAST_YEAR, PROFILE_COUNTS, RATE
from roadpanel.models import trees
from roadpanel.models.evaluation import r_squared, rmse
from roadpanel.models.features import fit_median_imputer
from roadpanel.models.linear import fit_linear
from roadpanel.models.training import score
from roadpanel.operators.ordering import with_global_row_number
from roadpanel.operators.periods import filter_periods
from roadpanel.operators.profile import future_frame
from roadpanel.operators.reshape import union_all, unpivot_labelled
from roadpanel.operators.sampling import HOLDOUT, TRAIN, filter_segment, split_rows
from roadpanel.plans.observations import (
    DATE,
    ROW_KEY,
    code_column_names,
    count_column_names,
    filter_history,
    filter_labelled,
    measure_column_names,
    model_features,
    read_observations,
)
from roadpanel.runtime import run_concurrently, fresh_dir, create_local_dataframe, stage
from roadpanel.sources.inputs import read_table, table_path
from roadpanel.sources.versions import publish

FUTURE = "future"

# Aliases for the seasonal profile's row count and mean rate in the forecast output.
HISTORY_NAMES = {"n_rows": "history_rows", RATE: "history_rate"}


def forecast_accident_rate(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Train both tree models on 70% of history, score all of it, and forecast ``year`` by month.

    ``segment`` identifies training, holdout and future rows. Each future month is scored using the
    seasonal profile for that calendar month.
    """
    history = stage_history(spark, data_dir, year)
    labelled = split_rows(filter_labelled(history), ROW_KEY)
    training = build_observation_training_set(filter_segment(labelled, TRAIN))
    models = trees.fit_both(training)

    future = future_frame(
        history, year, count_column_names(history), code_column_names(history)
    ).withColumns({DATE: F.col("month_start"), "segment": F.lit(FUTURE)})
    scored = union_all(
        score(df, training.preparation, models) for df in (labelled, future)
    )
    return scored.select(
        "row_id", DATE, "segment", F.col(RATE).alias("actual"), *models
    )


def district_forecasts(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast ``year`` by month from each district's seasonal profile, using both tree models.

    The models are shared: they are trained on the labelled history of all districts.
    """
    history = stage_history(spark, data_dir, year)
    training = build_observation_training_set(history)
    models = trees.fit_both(training)
    future = future_frame(
        history,
        year,
        measure_column_names(history),
        code_column_names(history),
        by=["district_id"],
    )
    scored = score(future, training.preparation, models).withColumnsRenamed(
        HISTORY_NAMES
    )
    return scored.select("district_id", "month_start", *HISTORY_NAMES.values(), *models)


def forecast_to_score_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Write a new forecast to the ``score_log`` table and read it back.

    ``output_dir`` can then be used as the ``data_dir`` of any prediction report. A rerun overwrites
    the log. Holdout cases keep their observation ID. Each future case represents one
    authority-month, is scored using that authority's seasonal profile, and has a negative ID.
    """
    output_dir = output_dir or fresh_dir(spark, "score-log")
    history = stage_history(spark, data_dir, year)
    labelled = split_rows(filter_labelled(history), ROW_KEY)
    training = build_observation_training_set(filter_segment(labelled, TRAIN))
    holdout = filter_segment(labelled, HOLDOUT).withColumnRenamed("row_id", "case_id")
    models, future = run_concurrently(
        spark,
        lambda: trees.fit_both(training),
        lambda: _build_future_cases(history, year, holdout),
    )

    cases = union_all(
        score(df, training.preparation, models) for df in (holdout, future)
    )
    model_names = {column: column.removesuffix("_prediction") for column in models}
    id_columns = ["case_id", "authority_id", "segment", DATE, RATE]
    scores = stage(
        unpivot_labelled(cases, id_columns, model_names, "model", "prediction")
    )
    score_log = with_global_row_number(scores, ["case_id", "model"], "score_id").select(
        "score_id",
        "case_id",
        "authority_id",
        "model",
        "segment",
        DATE,
        F.col(RATE).alias("actual"),
        "prediction",
        F.lit(dt.datetime.now(dt.UTC)).alias("scored_at"),
    )
    publish(score_log, table_path(output_dir, "score_log"))
    return read_table(spark, output_dir, "score_log")


def compare_models_on_last_year(
    spark: SparkSession, data_dir: str, *, test_year: int = FORECAST_YEAR - 1
) -> DataFrame:
    """Backtest both tree models, linear regression and a mean baseline on a held-out year.

    All models are trained on the years before ``test_year`` to simulate a real forecast.
    """
    labelled = filter_labelled(stage_history(spark, data_dir, test_year + 1))
    train = filter_history(labelled, test_year)
    test = filter_periods(
        labelled, DATE, since_year=test_year, before_year=test_year + 1
    )

    def score_with_trees() -> DataFrame:
        training = build_observation_training_set(train)
        return score(test, training.preparation, trees.fit_both(training))

    def fit_linear_model() -> tuple:
        imputer = fit_median_imputer(train, PROFILE_COUNTS, empty=0)
        return (
            imputer,
            fit_linear(imputer.transform(train), PROFILE_COUNTS, RATE).as_stage(),
        )

    scored, (imputer, linear_model), (n_train, mean_rate) = run_concurrently(
        spark,
        score_with_trees,
        fit_linear_model,
        train.agg(F.count("*"), F.avg(RATE)).first,
    )
    scored = score(scored, imputer, {"linear_prediction": linear_model})
    metric_structs = (
        F.struct(
            F.lit(model).alias("model"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            rmse(RATE, f"{model}_prediction").alias("rmse"),
            r_squared(RATE, f"{model}_prediction").alias("r2"),
        )
        for model in ("mean", "linear", "rf", "gbt")
    )
    scored = scored.withColumn("mean_prediction", F.lit(mean_rate))
    metrics = scored.agg(F.array(*metric_structs).alias("all"))
    return metrics.select(F.inline("all"))


def boosting_error_curve(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR, n_trees: int = 50
) -> DataFrame:
    """Return training and holdout RMSE after each boosting round, to tune the number of trees."""
    # Reparsing the dates in each of these few scans is cheaper than staging all the columns.
    labelled = split_rows(
        filter_labelled(filter_history(read_observations(spark, data_dir), year)),
        ROW_KEY,
    )
    training = build_observation_training_set(
        filter_segment(labelled, TRAIN), light_passes=True
    )
    model = trees.fit_boosted_trees(training, n_trees)
    holdout = training.preparation.transform(filter_segment(labelled, HOLDOUT))
    holdout = holdout.withColumns({"label": F.col(RATE), "weight": F.lit(1.0)})
    n_rows, *curves = run_concurrently(
        spark,
        labelled.count,
        lambda: trees.staged_rmse(model, training.rows),
        lambda: trees.staged_rmse(model, holdout),
    )
    rows = [
        (round_no, n_rows, *errors)
        for round_no, errors in enumerate(zip(*curves), start=1)
    ]
    schema = "round_no int, n_rows bigint, train_rmse double, holdout_rmse double"
    return create_local_dataframe(spark, rows, schema)


def build_observation_training_set(
    df: DataFrame, light_passes: bool = False
) -> trees.TrainingSet:
    """Build a training set from observations using all model features."""
    features = model_features(df)
    return trees.prepare_training_set(
        df, features, RATE, ROW_KEY, light_passes=light_passes
    )


def stage_history(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Stage the observations before ``year`` so a forecast reads and parses them only once."""
    return stage(
        filter_history(read_observations(spark, data_dir), year).drop(
            "date_str", "received_at"
        )
    )


def _build_future_cases(history: DataFrame, year: int, holdout: DataFrame) -> DataFrame:
    """Build each authority's seasonal profile rows, with negative IDs unused by holdout cases."""
    months = future_frame(
        history,
        year,
        count_column_names(history),
        code_column_names(history),
        by=["authority_id"],
    )
    months = with_global_row_number(months, ["authority_id", "month"])
    used_ids = holdout.select("case_id").filter(F.col("case_id") < 0)
    ids = history.sparkSession.range(-months.count() - used_ids.count(), 0).toDF(
        "case_id"
    )
    free_ids = with_global_row_number(
        ids.join(used_ids, "case_id", "left_anti"), [F.desc("case_id")]
    )
    cases = months.join(free_ids, "row_no")
    return cases.withColumns({DATE: F.col("month_start"), "segment": F.lit(FUTURE)})
