"""Fit feature imputation, indexing and scaling on training data.

The fitted transforms are MLlib stages, so they can be saved, loaded and applied to streams.
MLlib's built-in estimators are unsuitable here: ``Imputer`` only approximates the median and fails
on an all-null column, and ``StandardScaler`` cannot skip nulls.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadpanel.functions.names import quoted
from roadpanel.models.categories import fit_code_indexes
from roadpanel.operators.columns import numeric_columns
from roadpanel.operators.profile import describe_columns
from roadpanel.operators.quantiles import ValueCounts
from roadpanel.runtime import run_concurrently

FEATURES_COL = "features"

# Whole-stage codegen would bin all features in a single method, too large for the JVM to compile.
# A lambda anywhere in the projection makes Spark generate smaller methods instead.
_UNFUSED_ZERO = "transform(array(0D), zero -> zero)[0]"


@dataclass(frozen=True)
class FeatureSet:
    """Model inputs: numeric columns, and categorical columns mapped to their index column names."""

    numeric: Sequence[str]
    categorical: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The feature names, in the order of the assembled vector."""
        return [*self.numeric, *self.categorical.values()]


def select_features(
    df: DataFrame,
    label: str,
    categorical: Mapping[str, str] | None = None,
    exclude: Collection[str] = (),
) -> FeatureSet:
    """Select features from the schema. Numeric features omit the label and categorical columns."""
    categorical_cols = {
        name: index_col
        for name, index_col in (categorical or {}).items()
        if name in df.columns
    }
    return FeatureSet(
        numeric_columns(df, exclude={label, *categorical_cols, *exclude}),
        categorical_cols,
    )


def fit_median_imputer(
    train_df: DataFrame, cols: Sequence[str], empty: float | None = None
) -> SQLTransformer:
    """Fit a stage that imputes ``cols`` with their exact lower medians in ``train_df``.

    Columns with no training values are imputed with ``empty``.
    """
    medians_df = ValueCounts.of(train_df, cols).lower_medians().dropna()
    medians = dict(medians_df.select("column_name", "median").collect())
    dtypes = dict(train_df.dtypes)
    return _make_replace_columns_transformer(
        {c: _build_impute_sql(c, dtypes[c], medians.get(c, empty)) for c in cols}
    )


def fit_scaler(train_df: DataFrame, cols: Sequence[str]) -> SQLTransformer:
    """Fit a stage that standardises ``cols`` by their training mean and sample standard deviation.

    Nulls are preserved. Columns that are constant in ``train_df`` are scaled to 0.
    """
    scale_exprs = {}
    for stats in describe_columns(train_df, cols).collect():
        std_dev = stats.std_dev if stats.min_value != stats.max_value else None
        scale_exprs[stats.column_name] = _build_scale_sql(
            quoted(stats.column_name), stats.mean, std_dev
        )
    return _make_replace_columns_transformer({name: scale_exprs[name] for name in cols})


def index_categories(
    train_df: DataFrame, df: DataFrame, index_cols: Mapping[str, str]
) -> DataFrame:
    """Add zero-based category indexes, ordered by descending frequency in ``train_df``.

    Ties are broken by string value. Null and unseen categories share the next unused index.
    """
    indexers = PipelineModel(
        [index.stage for index in fit_code_indexes(train_df, index_cols).values()]
    )
    return indexers.transform(df).withColumns(
        {c: F.col(c).cast("int") for c in index_cols.values()}
    )


def assemble_features(
    df: DataFrame, cols: Sequence[str], on_invalid: str = "skip"
) -> DataFrame:
    """Add ``cols`` as a vector. Missing values drop the row (``skip``) or raise (``error``)."""
    assembler = VectorAssembler(
        inputCols=list(cols), outputCol=FEATURES_COL, handleInvalid=on_invalid
    )
    return assembler.transform(df)


def compute_imputed_stats(value_counts: ValueCounts) -> DataFrame:
    """Compute each column's ``median``, ``mean`` and sample ``variance`` after median imputation.

    Sums are centred on the median, so imputed values contribute nothing and a constant column has
    a variance of exactly 0.
    """
    medians_df = F.broadcast(
        value_counts.lower_medians().select("column_name", "median")
    )
    median = F.col("median").cast("double")
    frequency = F.col("times")
    delta = F.coalesce(F.col("value").cast("double"), median) - median
    n = F.sum(frequency)
    sum_deltas = F.sum(frequency * delta)
    sum_squares = F.sum(frequency * delta * delta)
    return (
        value_counts.counts.join(medians_df, "column_name")
        .groupBy("column_name", "median")
        .agg(
            (median + sum_deltas / n).alias("mean"),
            F.try_divide(sum_squares - sum_deltas * sum_deltas / n, n - 1).alias(
                "variance"
            ),
        )
    )


def fit_preprocessing_pipeline(
    train_df: DataFrame,
    features: FeatureSet,
    scale_indexes: bool = False,
    bins: int | None = None,
) -> PipelineModel:
    """Fit a pipeline for median imputation, category indexing, scaling and vector assembly.

    The pipeline adds the scaled columns and the ``features`` vector, leaving other columns as is.
    Indexes stay categorical, as tree models require, unless ``scale_indexes`` is set.
    If ``bins`` is set, scaled numeric features are discretised into at most that many bins.
    """
    (stats, bin_edges), indexes = run_concurrently(
        train_df.sparkSession,
        lambda: _compute_stats_and_bin_edges(train_df, features.numeric, bins),
        lambda: fit_code_indexes(train_df, features.categorical),
    )
    dtypes = dict(train_df.dtypes)
    scale_exprs, splits = dict.fromkeys(features.numeric, "0D"), {}
    for name, median, mean, variance in stats:
        if variance:
            std_dev = math.sqrt(variance)
            scale_exprs[name] = _build_scale_sql(
                _build_impute_sql(name, dtypes[name], median), mean, std_dev
            )
            if bins:
                inner_splits = {(edge - mean) / std_dev for edge in bin_edges[name]}
                splits[name] = sorted({-math.inf, *inner_splits, math.inf})
    if scale_indexes:
        scale_exprs |= {
            c: _build_scale_sql(quoted(c), index.mean, index.deviation)
            for c, index in indexes.items()
        }

    stages = [index.stage for index in indexes.values()]
    stages.append(
        _make_add_columns_transformer(
            {scaled_name(name): sql for name, sql in scale_exprs.items()}
        )
    )
    input_cols = {
        name: scaled_name(name) if name in scale_exprs else name
        for name in features.names
    }
    if splits:
        bin_cols = {name: f"{name}_bin" for name in splits}
        bucketizer_params = {
            "inputCols": [*map(scaled_name, splits)],
            "outputCols": [*bin_cols.values()],
        }
        stages.append(Bucketizer(splitsArray=[*splits.values()], **bucketizer_params))
        # Bucketizer marks its output as categorical. Adding zero strips that metadata.
        first_col, *other_cols = bin_cols.values()
        zero_exprs = {first_col: _UNFUSED_ZERO} | dict.fromkeys(other_cols, "0D")
        stages.append(
            _make_replace_columns_transformer(
                {name: f"{quoted(name)} + {zero_exprs[name]}" for name in zero_exprs}
            )
        )
        input_cols |= bin_cols
    assembler = VectorAssembler(
        inputCols=[*input_cols.values()], outputCol=FEATURES_COL
    )
    return PipelineModel([*stages, assembler])


def scaled_name(feature: str) -> str:
    """Return the pipeline's output column name for an imputed and scaled feature."""
    return f"{feature}_scaled"


def _compute_stats_and_bin_edges(
    train_df: DataFrame, cols: Sequence[str], bins: int | None
) -> tuple[list[Row], dict[str, list[float]]]:
    """Collect :func:`compute_imputed_stats` and, if ``bins`` is set, bin edges in a single scan."""
    value_counts = ValueCounts.of(train_df, cols)
    stats, bin_edges = run_concurrently(
        train_df.sparkSession,
        lambda: compute_imputed_stats(value_counts).collect(),
        lambda: value_counts.bin_edges(bins).collect() if bins else [],
    )
    return stats, dict(bin_edges)


def _build_impute_sql(name: str, data_type: str, median: float | None) -> str:
    value_sql = quoted(name)
    if data_type in ("float", "double"):
        value_sql = f"IF(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)"
    return (
        value_sql
        if median is None
        else f"coalesce({value_sql}, CAST({median} AS {data_type}))"
    )


def _build_scale_sql(value_sql: str, mean: float | None, std_dev: float | None) -> str:
    if not std_dev:
        return f"IF({value_sql} IS NULL, NULL, 0D)"
    return f"({value_sql} - {mean}D) * {1 / std_dev}D"


def _make_add_columns_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _make_replace_columns_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    except_list = ", ".join(map(quoted, expressions))
    select_list = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    )
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({except_list}), {select_list} FROM __THIS__"
    )
