"""Forecasting from a CSV file with arbitrary numeric columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import CLASS_CODES, FORECAST_YEAR, RATE
from roadpanel.models import trees
from roadpanel.models.training import score
from roadpanel.operators.profile import future_frame
from roadpanel.operators.reshape import union_all
from roadpanel.operators.sampling import TRAIN, filter_segment, split_rows
from roadpanel.plans.csv_import import import_rate_table
from roadpanel.plans.factors import TOP_FACTORS
from roadpanel.plans.forecasts import FUTURE
from roadpanel.plans.observations import (
    DATE,
    code_column_names,
    count_column_names,
    filter_history,
    filter_labelled,
    model_features,
    clean_observations,
)
from roadpanel.plans.panels import rate_panel
from roadpanel.runtime import run_concurrently, fresh_dir
from roadpanel.sources.versions import publish, publish_rows


def forecast_from_panel_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Write the rate panel as CSV to ``panel``, then forecast and rank features from that CSV."""
    output_dir = output_dir or fresh_dir(spark, "panel-forecast")
    rate_panel(spark, data_dir, output_dir=output_dir)
    return forecast_from_csv(
        spark, f"{output_dir}/panel", output_dir=output_dir, year=year
    )


def forecast_from_csv(
    spark: SparkSession,
    path: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Score the historical rows of a CSV and forecast ``year`` by month.

    The CSV must have a header, a date and a rate. Features are the year, the month and all numeric
    columns except IDs. The two vehicle codes are categorical features if both are present. Feature
    names are written to ``features``, the ten most important to ``factors``, and unparseable cells
    to ``refused_cells``.
    """
    output_dir = output_dir or fresh_dir(spark, "csv-forecast")
    df = clean_observations(
        import_rate_table(spark, path, f"{output_dir}/refused_cells")
    )
    if len(code_column_names(df)) < len(CLASS_CODES):
        df = df.drop(*CLASS_CODES)
    # The file may have no IDs, so use a composite key of the input columns, excluding the label.
    key_cols = ["district_id", DATE, *count_column_names(df), *code_column_names(df)]
    history_df = filter_history(df, year)
    features = model_features(df)
    split_df = split_rows(filter_labelled(history_df), key_cols)

    def build_training_set(train_df: DataFrame, bins: int) -> trees.TrainingSet:
        return trees.prepare_training_set(
            train_df, features, RATE, [*key_cols, RATE], bins
        )

    def build_forecast() -> DataFrame:
        training_set = build_training_set(
            filter_segment(split_df, TRAIN), trees.TREE_BINS
        )
        models = trees.fit_both(training_set)
        future_df = future_frame(
            history_df,
            year,
            count_column_names(history_df),
            code_column_names(history_df),
        )
        future_df = future_df.withColumns(
            {DATE: F.col("month_start"), "segment": F.lit(FUTURE)}
        )
        scored_df = union_all(
            score(input_df, training_set.preparation, models)
            for input_df in (split_df, future_df)
        )
        return scored_df.select(
            "district_id",
            F.trunc(DATE, "month").alias("month_start"),
            "segment",
            F.col(RATE).alias("actual"),
            F.lit(len(features.names)).alias("n_features"),
            *models,
        )

    def report_factors() -> None:
        publish_rows(
            spark, zip(features.names), "feature string", f"{output_dir}/features"
        )
        ranked_df = trees.rank_features(build_training_set(df, trees.RANKING_BINS))
        publish(
            ranked_df.filter(F.col("place") <= TOP_FACTORS), f"{output_dir}/factors"
        )

    return run_concurrently(spark, build_forecast, report_factors)[0]
