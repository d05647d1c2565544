"""Rank accident rate factors by random forest feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import OBSERVATION_IDS, RATE, RATE_INPUTS
from roadpanel.models.trees import (
    RANKING_BINS,
    constant_features,
    prepare_training_set,
    rank_features,
)
from roadpanel.operators.columns import numeric_columns
from roadpanel.operators.profile import describe_columns
from roadpanel.plans.observations import (
    ROW_KEY,
    model_features,
    read_observations,
    read_raw_observations,
    clean_observations,
)
from roadpanel.runtime import run_concurrently, fresh_dir
from roadpanel.sources.versions import publish, publish_rows

TOP_FACTORS = 10


def rank_rate_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top: int = TOP_FACTORS,
) -> DataFrame:
    """Fit a random forest on all labelled rows and return the most important features.

    Also writes the input's ``schema`` and ``statistics``, and a ``features`` table listing the
    training features. Constant features are flagged there but not dropped.
    """
    output_dir = output_dir or fresh_dir(spark, "rate-factors")
    raw_df = read_raw_observations(spark, data_dir)
    df = clean_observations(raw_df)
    training = prepare_training_set(df, model_features(df), RATE, ROW_KEY, RANKING_BINS)

    def report_input() -> None:
        schema = "column_name string, data_type string"
        publish_rows(spark, raw_df.dtypes, schema, f"{output_dir}/schema")
        statistics = describe_columns(raw_df, numeric_columns(raw_df, OBSERVATION_IDS))
        publish(statistics, f"{output_dir}/statistics")

    def report_features() -> None:
        constant_names = constant_features(training)
        flags = [(name, name in constant_names) for name in training.feature_names]
        publish_rows(
            spark,
            flags,
            "feature string, is_constant boolean",
            f"{output_dir}/features",
        )

    ranked, *_ = run_concurrently(
        spark, lambda: rank_features(training), report_input, report_features
    )
    return ranked.filter(F.col("place") <= top)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances, excluding the rate's own inputs to avoid target leakage."""
    df = read_observations(spark, data_dir)
    features = model_features(df, exclude=RATE_INPUTS)
    training = prepare_training_set(df, features, RATE, ROW_KEY, RANKING_BINS)
    n_rows = F.lit(training.n_rows).cast("bigint").alias("n_rows")
    return rank_features(training).select("feature", n_rows, "importance")
