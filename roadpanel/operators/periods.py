"""Parsing and filtering of month and date columns."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.dates import is_year_month, parse_year_month
from roadpanel.functions.names import quoted
from roadpanel.operators.columns import MissingColumnsError, with_columns_computed_once

# Substring that identifies a month column, as in ``YR_MTH`` or ``REF_YR_MTH``.
PERIOD_TAG = "YR_MTH"


def resolve_period_column(df: DataFrame, substring: str = PERIOD_TAG) -> str:
    """Return the first column name that contains ``substring``, ignoring case."""
    for name in df.columns:
        if substring.lower() in name.lower():
            return name
    raise MissingColumnsError([substring], df.columns)


def with_month_start(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``yyyyMM`` period and add its first day as ``month_start``."""
    period = quoted(resolve_period_column(df))
    return with_columns_computed_once(df, month_start=parse_year_month(period)).filter(
        F.isnotnull("month_start")
    )


def invalid_period_rows(df: DataFrame) -> DataFrame:
    """Return the rows with an invalid period, which :func:`with_month_start` drops."""
    return df.filter(~is_year_month(quoted(resolve_period_column(df))))


def with_calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add the ``year`` and ``month`` of a date column."""
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def filter_periods(
    df: DataFrame,
    date_col: str,
    since_year: int | None = None,
    before_year: int | None = None,
) -> DataFrame:
    """Keep rows with a non-null date from ``since_year`` (inclusive) to ``before_year`` (exclusive).

    The date is compared directly to allow predicate pushdown on a stored date column.
    """
    date = F.col(date_col)
    condition = (
        date.isNotNull() if since_year is None and before_year is None else F.lit(True)
    )
    if since_year is not None:
        condition &= date >= dt.date(since_year, 1, 1)
    if before_year is not None:
        condition &= date < dt.date(before_year, 1, 1)
    return df.filter(condition)
