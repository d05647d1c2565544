"""Parse numbers from manually entered text cells."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.functions.names import ColumnOrName, column
from roadpanel.functions.numeric import finite

# Missing-value markers used by data providers. Matched case-sensitively against the whole cell.
MISSING_TOKENS = ("", " ", "NA", "N/A", "#N/A", "NaN", "NULL", "null", "#")

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_COUNT_PATTERN = r"\A-?[0-9]+(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def null_tokens(cell: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace cells that exactly match one of ``tokens`` with null."""
    cell = column(cell)
    return F.when(~cell.isin(*tokens), cell)


def parse_count(cell: ColumnOrName) -> Column:
    """Parse text such as ``1234``, ``-1,234`` or ``1234.0`` as a bigint, or null if invalid.

    Surrounding spaces are allowed. Fractions such as ``12.5`` are not valid counts, so they
    become null instead of being truncated.
    """
    cleaned = _clean_numeric_text(cell)
    return F.when(
        cleaned.rlike(_COUNT_PATTERN),
        F.substring_index(cleaned, ".", 1).try_cast("bigint"),
    )


def parse_integer(cell: ColumnOrName) -> Column:
    """Like :func:`parse_count`, but return null for any cell with a decimal point."""
    cleaned = _clean_numeric_text(cell)
    return F.when(cleaned.rlike(_INTEGER_PATTERN), cleaned.try_cast("bigint"))


def parse_decimal(cell: ColumnOrName) -> Column:
    """Trim and parse text such as ``12`` or ``-1,234.5`` as a double, or null if invalid."""
    cleaned = _clean_numeric_text(cell)
    return F.when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast("double"))


def parse_number(cell: ColumnOrName) -> Column:
    """Like :func:`parse_decimal`, but accept scientific notation and return null on overflow."""
    cleaned = _clean_numeric_text(cell)
    return F.when(cleaned.rlike(_NUMBER_PATTERN), finite(cleaned.try_cast("double")))


def _clean_numeric_text(cell: ColumnOrName) -> Column:
    return F.trim(F.replace(cell, F.lit(",")))
