"""Deterministic sampling and train/holdout splits based only on the row key and seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.numeric import uniform_draw

TRAIN = "train"
HOLDOUT = "holdout"


def capped_sample(
    df: DataFrame, key_cols: Sequence[str], size: int = 5_000, seed: int = 42
) -> DataFrame:
    """Sample rows with probability ``size / n``, or return all if there are at most ``size``.

    Sampling is independent of :func:`split_rows`, even with the same seed.
    """
    n_rows = df.count()
    draw = uniform_draw([F.lit("sample"), *key_cols], seed)
    return df if n_rows <= size else df.filter(draw < size / n_rows)


def split_rows(
    df: DataFrame, key_cols: Sequence[str], train_fraction: float = 0.7, seed: int = 42
) -> DataFrame:
    """Add ``segment``: ``train`` with probability ``train_fraction``, otherwise ``holdout``."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}"
        )
    segment = F.when(uniform_draw(key_cols, seed) < train_fraction, TRAIN).otherwise(
        HOLDOUT
    )
    return df.withColumn("segment", segment)


def filter_segment(df: DataFrame, segment: str) -> DataFrame:
    """Return the rows in the given segment."""
    return df.filter(F.col("segment") == segment)
