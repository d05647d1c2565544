"""Skew-aware joins for attaching per-group aggregates to rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.runtime import checkpoint

BROADCAST_BYTES = 32 * 2**20

# Keys with at least this many rows are treated as skewed. Only the largest HEAVY_KEYS need skew
# handling, since any other key holds less than 1/10,000 of the table.
HEAVY_KEY_ROWS = 50_000
HEAVY_KEYS = 10_000

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key.

    The lookup is checkpointed and its size estimated. Up to ``BROADCAST_BYTES``, it is broadcast to
    avoid shuffling ``df``. Above that, only the entries for the most skewed keys (at most
    ``HEAVY_KEYS``) are broadcast, and the remaining rows use a sort-merge join free of skew.

    Skew is detected by counting keys in ``df``. A streaming DataFrame cannot be counted, so it
    needs ``key_sizes``: each key with its expected row count in ``_rows``. If ``on`` is empty, the
    lookup's single row is added as literal columns.
    """
    if not on:
        return _join_as_literals(df, lookup, how)
    lookup = checkpoint(lookup)
    if can_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), on, how)

    skewed_keys = (
        find_skewed_keys(df, on) if key_sizes is None else _top_skewed_keys(key_sizes)
    )
    if skewed_keys is None:
        return null_safe_join(df, lookup.hint("merge"), on, how)
    skewed_lookup = null_safe_join(lookup, F.broadcast(skewed_keys), on, "left_semi")
    skewed_df = null_safe_join(df, F.broadcast(skewed_keys), on, "left_semi")
    unskewed_df = null_safe_join(df, F.broadcast(skewed_keys), on, "left_anti")
    return null_safe_join(skewed_df, F.broadcast(skewed_lookup), on, how).unionByName(
        null_safe_join(unskewed_df, lookup.hint("merge"), on, how)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in ``BROADCAST_BYTES``, sizing nested values as JSON."""
    row_size = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_size += F.coalesce(F.octet_length(name), F.lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            row_size += F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= BROADCAST_BYTES


def find_skewed_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys with their row counts in ``_rows``, or None if there are none.

    The result is capped at ``HEAVY_KEYS`` rows, so it is safe to broadcast.
    """
    return _top_skewed_keys(df.groupBy(*on).agg(F.count("*").alias("_rows")))


def _top_skewed_keys(key_sizes: DataFrame) -> DataFrame | None:
    skewed_keys = key_sizes.filter(F.col("_rows") >= HEAVY_KEY_ROWS)
    top_keys = skewed_keys.orderBy(F.desc("_rows")).limit(HEAVY_KEYS).toArrow()
    return key_sizes.sparkSession.createDataFrame(top_keys) if len(top_keys) else None


def _join_as_literals(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    lookup_row = lookup.first()
    literals = {
        field.name: F.lit(lookup_row and lookup_row[field.name]).cast(field.dataType)
        for field in lookup.schema
    }
    return df.withColumns(literals).filter(
        F.lit(lookup_row is not None or how == "left")
    )
