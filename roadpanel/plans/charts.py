"""Chart data for the report, in a common schema for plotting tools.

Each chart function takes dated rows with a finite ``value`` and returns one row per ``bucket``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.operators.intervals import mean_interval
from roadpanel.operators.outliers import box_stats
from roadpanel.operators.reshape import union_all
from roadpanel.operators.rolling import daily_rolling_mean
from roadpanel.plans.observations import DATE

_STAT_COLUMNS = ("n", "mean", "low", "q1", "median", "q3", "high")


def year_chart(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean per year, with its 95% confidence interval as ``low`` and ``high``."""
    means = mean_interval(df.withColumn("year", F.year(DATE)), [*by, "year"], "value")
    return _with_chart_labels(means, "year", F.format_string("%04d", "year"))


def date_chart(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean per date, with its 95% confidence interval as ``low`` and ``high``."""
    return _with_chart_labels(
        mean_interval(df, [*by, DATE], "value"), "date", F.col(DATE)
    )


def month_chart(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return box plot statistics per calendar month, with whiskers as ``low`` and ``high``."""
    stats_df = box_stats(df.withColumn("month", F.month(DATE)), [*by, "month"], "value")
    stats_df = stats_df.withColumnsRenamed(
        {"whisker_low": "low", "whisker_high": "high"}
    )
    return _with_chart_labels(stats_df, "month", F.format_string("%02d", "month"))


def rolling_chart(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the trailing 30-day mean for each date."""
    means = daily_rolling_mean(df, DATE, ["value"], by=by)
    means = means.withColumnsRenamed({"n_value": "n", "rolling_value": "mean"})
    return _with_chart_labels(means, "rolling", F.col(DATE))


def combine_charts(charts: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union the charts into one table. Statistics that do not apply to a chart are null."""
    return union_all(charts).select("chart", *by, "bucket", *_STAT_COLUMNS)


def _with_chart_labels(stats_df: DataFrame, chart: str, bucket: Column) -> DataFrame:
    return stats_df.withColumns(
        {"chart": F.lit(chart), "bucket": bucket.cast("string")}
    )
