"""Ordinary least squares with an intercept, fitted from a single aggregation.

Unlike MLlib's ``LinearRegression``, this fits any number of groups in one pass and is exact for
collinear or constant features. Rows with a missing label or feature are dropped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.functions.names import quoted
from roadpanel.functions.numeric import finite
from roadpanel.models.moments import Moments
from roadpanel.operators.columns import drop_incomplete_rows
from roadpanel.operators.reshape import unpivot_by_position
from roadpanel.runtime import create_local_dataframe


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: ``intercept`` plus a weighted sum of the features."""

    intercept: float
    coefficients: dict[str, float]
    n_rows: int

    def as_stage(self) -> SQLTransformer:
        """Convert the model to a pipeline stage that adds a ``prediction`` column."""
        terms = (
            f"{weight}D * {quoted(name)}" for name, weight in self.coefficients.items()
        )
        prediction_sql = " + ".join([f"{self.intercept}D", *terms])
        return SQLTransformer(
            statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
        )


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a single model on all rows. All coefficients are 0 if there are no rows."""
    moments = _collect_moments(_compute_moments(train_df, features, label).toArrow())
    if not moments:
        return LinearModel(0.0, dict.fromkeys(features, 0.0), 0)
    intercept, coefficients = moments[0].least_squares()
    weights = dict(zip(features, coefficients.tolist(), strict=True))
    return LinearModel(float(intercept), weights, int(moments[0].n))


def fit_linear_by_group(
    train_df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    """Fit each group, returning ``n_rows``, ``intercept``, ``coef_<feature>``, ``rmse`` and ``r2``.

    Groups are reduced to their moments before the shuffle and solved on the executors.
    """
    result_cols = ["intercept", *(f"coef_{name}" for name in features), "rmse", "r2"]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            moments = Moments.from_arrow(batch)
            intercept, coefficients = moments.least_squares()
            results = [
                intercept,
                *coefficients.T,
                *moments.errors(intercept, coefficients),
            ]
            columns = [*batch.select([*by, "n"]).columns, *map(pa.array, results)]
            yield pa.record_batch(columns, names=[*by, "n_rows", *result_cols])

    schema = StructType([train_df.schema[key] for key in by]).add("n_rows", "long")
    for name in result_cols:
        schema.add(name, "double")
    models_df = _compute_moments(train_df, features, label, by).mapInArrow(
        solve_batches, schema
    )
    return models_df.withColumn("r2", finite("r2"))


def backtest_by_year(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    date_col: str,
    min_train_rows: int = 100,
) -> DataFrame:
    """Run an expanding-window backtest by year, with the training label mean as the baseline.

    Both the models and their metrics are derived from one row of moments per year, so the data is
    scanned once regardless of the number of years.
    """
    dated_df = df.filter(F.col(date_col).isNotNull()).withColumn(
        "_year", F.year(date_col)
    )
    moments_table = (
        _compute_moments(dated_df, features, label, ["_year"])
        .toArrow()
        .sort_by("_year")
    )
    years = moments_table["_year"].to_pylist()
    yearly_moments = _collect_moments(moments_table)

    results = []
    for year, test, train in zip(
        years[1:], yearly_moments[1:], accumulate(yearly_moments, Moments.pooled)
    ):
        if train.n >= min_train_rows:
            rmse, r2 = test.errors(*train.least_squares())
            baseline_rmse, _ = test.errors(train.mean[-1], np.zeros(len(features)))
            results.append((year, train.n, test.n, rmse, r2, baseline_rmse))
    schema = "year int, n_train bigint, n_test bigint, rmse double, r2 double, baseline_rmse double"
    return create_local_dataframe(df.sparkSession, results, schema).withColumn(
        "r2", finite("r2")
    )


def _compute_moments(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of :class:`Moments` per group, via one unpivoted row per variable."""
    cols = [*features, label]
    stats = F.struct(
        F.avg("value").alias("mean"),
        F.array(*(F.covar_pop("value", other) for other in cols)).alias("covariance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    variable_stats_df = (
        unpivot_by_position(drop_incomplete_rows(df, cols), cols, keep=[*by, *cols])
        .groupBy(*by, "_position")
        .agg(F.count("*").alias("n"), stats.alias("figures"))
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("_position", "figures")))[
        "figures"
    ]
    return variable_stats_df.groupBy(*by, "n").agg(
        *(sorted_stats[name].alias(name) for name in ("mean", "low", "high")),
        F.flatten(sorted_stats["covariance"]).alias("covariance"),
    )


def _collect_moments(table: pa.Table) -> list[Moments]:
    batches = filter(len, table.to_batches())
    return [group for batch in batches for group in Moments.from_arrow(batch).each()]
