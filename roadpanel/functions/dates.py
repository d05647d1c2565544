"""Month key and date expressions. Invalid date strings parse to null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.functions.names import ColumnOrName, column

_YEAR_MONTH_PATTERN = r"\A *(?!0000)[0-9]{4}(?:0[1-9]|1[0-2]) *\z"
_DATE_PATTERN = r"\A[0-9]{4}(?:/[0-9]{1,2}/[0-9]{1,2}|-[0-9]{2}-[0-9]{2})\z"
_SECONDS_PER_DAY = 86_400


def is_year_month(key: ColumnOrName) -> Column:
    """Check for a valid ``yyyyMM`` key, allowing surrounding spaces. Never returns null."""
    key = column(key)
    return key.isNotNull() & key.rlike(_YEAR_MONTH_PATTERN)


def parse_year_month(key: ColumnOrName) -> Column:
    """Parse a ``yyyyMM`` key as the first day of that month."""
    key = column(key)
    year_month = key.try_cast("int")
    return F.when(
        key.rlike(_YEAR_MONTH_PATTERN), month_start(year_month / 100, year_month % 100)
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy/M/d`` or ``yyyy-MM-dd`` text as a date. Date values pass through."""
    text = column(text).cast("string")
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month for the given year and month."""
    return F.make_date(column(year).cast("int"), column(month).cast("int"), F.lit(1))


def utc_year(instant: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    return F.year(F.date_from_unix_date(epoch_days))
