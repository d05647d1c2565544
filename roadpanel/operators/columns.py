"""Helpers for selecting, validating and dropping columns."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadpanel.functions.names import sanitize_column_names, quoted
from roadpanel.functions.numeric import is_finite


class MissingColumnsError(ValueError):
    """Raised when required columns are missing or entirely null."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"Missing columns: {list(missing)}; available: {list(available)}"
        )
        self.missing = list(missing)
        self.available = list(available)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of numeric columns, in schema order."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def floating_columns(df: DataFrame) -> set[str]:
    """Return the names of floating-point columns, which can contain NaN and infinity."""
    return {name for name, data_type in df.dtypes if data_type in ("float", "double")}


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null, NaN or infinite."""
    float_cols = floating_columns(df)
    return df.filter(
        reduce(
            and_, (is_finite(c) if c in float_cols else F.isnotnull(c) for c in cols)
        )
    )


def empty_columns(df: DataFrame) -> list[str]:
    """Return the names of all-null columns, using a single pass."""
    non_null_counts = df.selectExpr(
        *(f"count({quoted(name)})" for name in df.columns)
    ).first()
    return [name for name, n in zip(df.columns, non_null_counts, strict=True) if n == 0]


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``."""
    return df.drop(*(name for name in empty_columns(df) if name not in keep))


def drop_marker_columns(df: DataFrame, suffix: str = "_indi") -> DataFrame:
    """Drop indicator columns, which only flag a value (for example, as provisional)."""
    return df.drop(*(name for name in df.columns if name.lower().endswith(suffix)))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert raw header names to lowercase column names that need no quoting."""
    return df.toDF(*sanitize_column_names(df.columns).values())


def require_columns(
    df: DataFrame, required: Sequence[str], filled: bool = False
) -> DataFrame:
    """Return ``df`` after validating that required columns exist and, if ``filled``, are non-empty.

    The check stops at the first non-null value, so very little of a valid table is scanned.
    """
    missing = [
        name
        for name in required
        if name not in df.columns
        or (filled and df.filter(df[name].isNotNull()).isEmpty())
    ]
    if missing:
        raise MissingColumnsError(
            missing, (drop_empty_columns(df) if filled else df).columns
        )
    return df


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Catalyst inlines a plain projection into every filter and lambda that references it, which
    re-evaluates expensive parsing. A generator acts as an optimisation barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(col.alias(name) for name, col in columns.items())))
        ),
    )
