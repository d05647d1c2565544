"""Feature engineering steps for the observations, each returning a table to inspect or reuse."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import CLASS_CODES, CODE_INDEXES, FORECAST_YEAR, RATE
from roadpanel.models import features
from roadpanel.models.features import FEATURES_COL
from roadpanel.models.training import save_pipeline
from roadpanel.operators import profile
from roadpanel.operators.quantiles import ValueCounts
from roadpanel.operators.reshape import ensure_row_per_column
from roadpanel.plans.observations import (
    DATE,
    code_column_names,
    count_column_names,
    filter_dated,
    filter_history,
    filter_labelled,
    model_features,
    read_observations,
    filter_recent,
    read_raw_observations,
    clean_observations,
)
from roadpanel.runtime import fresh_dir
from roadpanel.sources.versions import publish_rows


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each count column with its lower median; ``n_filled`` counts imputations per row."""
    observations = read_raw_observations(spark, data_dir)
    count_cols = count_column_names(observations)
    n_nulls = F.expr(" + ".join(f"int({name} IS NULL)" for name in count_cols))
    df = observations.select("row_id", *count_cols, n_nulls.alias("gaps_before"))
    imputed = features.fit_median_imputer(df, count_cols).transform(df)
    return imputed.select(
        "row_id", *count_cols, (F.col("gaps_before") - n_nulls).alias("n_filled")
    )


def impute_from_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Impute nulls in the forecast year's rows with medians fitted on historical data.

    The fitted stage is saved to ``imputer`` for reuse on other data.
    """
    observations = read_observations(spark, data_dir)
    count_cols = count_column_names(observations)
    imputer = features.fit_median_imputer(
        filter_history(observations, year), count_cols
    )
    save_pipeline(
        spark, [imputer], f"{output_dir or fresh_dir(spark, 'imputation')}/imputer"
    )
    return imputer.transform(
        filter_recent(observations, year).select("row_id", DATE, *count_cols)
    )


def feature_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion of each imputed, unscaled numeric feature and flag constant ones."""
    observations = read_observations(spark, data_dir)
    feature_cols = model_features(observations).numeric
    stats = features.compute_imputed_stats(
        ValueCounts.of(observations, feature_cols)
    ).select(
        "column_name",
        "variance",
        F.sqrt("variance").alias("std_dev"),
        (F.col("variance") == 0).alias("is_constant"),
    )
    all_stats = ensure_row_per_column(stats, feature_cols, {"is_constant": False})
    return all_stats.withColumnRenamed("column_name", "feature")


def index_categories(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Index both vehicle codes by historical frequency; null and unseen codes are indexed last."""
    observations = read_raw_observations(spark, data_dir)
    train = filter_history(clean_observations(observations), year)
    indexed = features.index_categories(train, observations, CODE_INDEXES)
    return indexed.select("row_id", *CLASS_CODES, *CODE_INDEXES.values())


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Assemble each row's numeric features into a vector.

    Features are selected by data type and their names are written to ``feature_names``. Rows with
    a missing feature are skipped, or fail the job if ``strict`` is set.
    """
    observations = read_observations(spark, data_dir)
    feature_cols = model_features(observations).numeric
    path = f"{output_dir or fresh_dir(spark, 'feature-vectors')}/feature_names"
    publish_rows(spark, enumerate(feature_cols), "position int, feature string", path)
    vectors = features.assemble_features(
        observations, feature_cols, "error" if strict else "skip"
    )
    return vectors.select(
        "row_id",
        vector_to_array(FEATURES_COL).alias(FEATURES_COL),
        F.col(RATE).alias("label"),
    )


def standardize_features(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Standardize each count column using its historical mean and standard deviation."""
    observations = read_raw_observations(spark, data_dir)
    count_cols = count_column_names(observations)
    scaler = features.fit_scaler(
        filter_history(clean_observations(observations), year), count_cols
    )
    return scaler.transform(observations.select("row_id", *count_cols))


def prepare_model_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Fit imputation, indexing and scaling on labelled history, then transform all dated rows.

    The fitted stages are saved to ``preparation`` for reuse on other data.
    """
    df = filter_dated(read_observations(spark, data_dir))
    feature_set = model_features(df)
    train = filter_labelled(filter_history(df, year))
    preprocessor = features.fit_preprocessing_pipeline(
        train, feature_set, scale_indexes=True
    )
    path = f"{output_dir or fresh_dir(spark, 'model-features')}/preparation"
    save_pipeline(spark, preprocessor.stages, path)
    select_exprs = (
        f"{features.scaled_name(name)} AS {name}" for name in feature_set.names
    )
    return preprocessor.transform(df).selectExpr("row_id", *select_exprs)


def future_frame(
    spark: SparkSession, data_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Build the model inputs for each month of ``year`` from that calendar month's history."""
    history = filter_history(read_observations(spark, data_dir), year)
    count_cols = count_column_names(history)
    code_cols = code_column_names(history)
    future_df = profile.future_frame(history, year, count_cols, code_cols)
    return future_df.select("month_start", "year", "month", *count_cols, *code_cols)
