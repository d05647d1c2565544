"""Outlier detection with Tukey's fences, set ``k`` interquartile ranges beyond the quartiles."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.operators.joins import join_lookup
from roadpanel.operators.quantiles import QUARTILES, ValueCounts, approx_quantiles

FENCE_MULTIPLIER = 1.5

_FENCE_QUARTILES = {"q1": 0.25, "q3": 0.75}
_FENCE_COLUMNS = ("lower_fence", "upper_fence")


def iqr_fences(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return ``n``, exact ``q1`` and ``q3``, and both fences per group and ``column_name``."""
    return _with_fences(ValueCounts.of(df, cols, by).quantiles(_FENCE_QUARTILES), k)


def outlier_counts(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return the :func:`iqr_fences` statistics and ``n_outside``, scanning ``df`` once."""
    value_counts = ValueCounts.of(df, cols, by)
    return _count_outliers(
        value_counts, _with_fences(value_counts.quantiles(_FENCE_QUARTILES), k)
    )


def approx_outlier_counts(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_MULTIPLIER,
    accuracy: int = 1_000,
) -> DataFrame:
    """Like :func:`outlier_counts`, but the quartiles have a rank error of up to ``n / accuracy``.

    ``n_outside`` is still exact for the fences that are returned.
    """
    estimate = approx_quantiles(df, cols, _FENCE_QUARTILES, by, accuracy)
    return _count_outliers(estimate.values, _with_fences(estimate.quantiles, k))


def flag_outliers(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Add ``is_outlier``, true if any of ``cols`` is missing or outside its group's fences."""
    aliases = {
        (name, side): f"_{side}_{name}" for name in cols for side in _FENCE_COLUMNS
    }
    pivot_exprs = (
        F.max(F.when(F.col("column_name") == name, F.col(side))).alias(alias)
        for (name, side), alias in aliases.items()
    )
    fences = iqr_fences(df, cols, by, k).groupBy(*by).agg(*pivot_exprs)
    range_checks = (
        F.col(name).between(
            F.col(aliases[name, "lower_fence"]), F.col(aliases[name, "upper_fence"])
        )
        for name in cols
    )
    is_outlier = ~F.coalesce(reduce(and_, range_checks), F.lit(False))
    return join_lookup(df, fences, by).select(
        *df.columns, is_outlier.alias("is_outlier")
    )


def iqr_filter(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Keep the rows in which all of ``cols`` are within their group's fences (inclusive).

    All fences are computed from the unfiltered data. Rows with a missing value are dropped.
    """
    return (
        flag_outliers(df, cols, by, k).filter(~F.col("is_outlier")).drop("is_outlier")
    )


def box_stats(
    df: DataFrame, by: Sequence[str], value: str, k: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return box plot statistics per group.

    Includes ``n``, exact quartiles, whiskers, ``n_outliers`` and ``mean``. The whiskers are the
    minimum and maximum values within the fences.
    """
    value_counts = ValueCounts.of(df, [value], by)
    fences = _with_fences(value_counts.quantiles(QUARTILES), k)
    double_value = F.col("value").cast("double")
    inlier = F.when(~is_outside_fences(), double_value)
    return (
        join_lookup(value_counts.counts, fences.drop("column_name"), by)
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            _outlier_count_expr().alias("n_outliers"),
            F.try_divide(F.sum(double_value * F.col("times")), "n").alias("mean"),
        )
    )


def is_outside_fences() -> Column:
    """Return whether ``value`` is strictly below ``lower_fence`` or above ``upper_fence``."""
    return ~F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))


def _with_fences(quartiles: DataFrame, k: float) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    margin = k * (q3 - q1)
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def _count_outliers(value_counts: ValueCounts, fences: DataFrame) -> DataFrame:
    joined = join_lookup(value_counts.counts, fences, value_counts.by)
    return joined.groupBy(*fences.columns).agg(_outlier_count_expr().alias("n_outside"))


def _outlier_count_expr() -> Column:
    return F.sum(F.when(is_outside_fences(), F.col("times")).otherwise(0))
