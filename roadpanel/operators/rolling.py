"""Rolling means over a trailing window of calendar days.

A 30-day window covers the current day and the 29 preceding days. Rows are pre-aggregated to daily
sums and counts before any window function runs, and dates are partitioned into blocks, so neither
a long series nor a skewed day ends up in a single task. Non-finite values are ignored.

Each function returns ``n_<column>`` and ``rolling_<column>`` for every requested column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpanel.functions.numeric import finite
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.ordering import SLICE_COL, slice_skewed_groups

WINDOW_DAYS = 30

_WINDOWS_PER_BLOCK = 8


def daily_rolling_mean(
    df: DataFrame,
    date_col: str,
    cols: Sequence[str],
    days: int = WINDOW_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return rolling means per group and observed date; ``n_rows`` is the window's row count."""
    terms = {"n_rows": F.lit(1), **_count_and_sum_terms(cols)}
    daily_totals = _sum_terms(
        df.filter(F.col(date_col).isNotNull()), [*by, date_col], terms
    )
    window = _block_window(by).rangeBetween(1 - days, 0)
    rolling_sums = {name: F.sum(name).over(window) for name in terms}
    return _with_means(
        _apply_window_by_block(daily_totals, date_col, days, rolling_sums), cols
    )


def rolling_mean(
    df: DataFrame,
    date_col: str,
    cols: Sequence[str],
    days: int = WINDOW_DAYS,
    by: Sequence[str] = (),
    tie_key: str | None = None,
) -> DataFrame:
    """Add rolling means to each row, dropping rows with a null date.

    Without ``tie_key``, the window includes the whole current day, so rows with the same date get
    the same result, including ``n_rows``. With ``tie_key``, a unique numeric column that orders
    rows within a day, the window ends at the current row.
    """
    dated_df = df.filter(F.col(date_col).isNotNull())
    if tie_key is None:
        return join_lookup(
            dated_df,
            daily_rolling_mean(dated_df, date_col, cols, days, by),
            [*by, date_col],
        )

    # Partition by group and day, and by slice for skewed days. A struct key makes the join
    # null-safe and lets the join and the running sum below share a single shuffle.
    partition_key = F.struct(*by, date_col, SLICE_COL).alias("_piece")
    dated_df = slice_skewed_groups(
        dated_df, [*by, date_col], tie_key
    ) or dated_df.withColumn(SLICE_COL, F.lit(0))
    terms = _count_and_sum_terms(cols)
    offsets_df = _preceding_totals(
        _sum_terms(dated_df, [*by, date_col, SLICE_COL], terms),
        date_col,
        days,
        by,
        terms,
    )
    joined_df = dated_df.select(*df.columns, partition_key).join(
        offsets_df.select(partition_key, *terms), "_piece"
    )
    window = (
        Window.partitionBy("_piece")
        .orderBy(tie_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(term).over(window) for name, term in terms.items()
    }
    return _with_means(joined_df.withColumns(running_sums).drop("_piece"), cols)


def _count_and_sum_terms(cols: Sequence[str]) -> dict[str, Column]:
    """Build expressions for a row's contribution to each column's count and sum."""
    terms = {}
    for name in cols:
        value = finite(name).cast("double")
        terms[f"n_{name}"] = value.isNotNull().cast("bigint")
        terms[f"_sum_{name}"] = F.coalesce(value, F.lit(0.0))
    return terms


def _sum_terms(
    df: DataFrame, keys: Sequence[str], terms: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )


def _with_means(totals: DataFrame, cols: Sequence[str]) -> DataFrame:
    means = {
        f"rolling_{name}": F.try_divide(f"_sum_{name}", f"n_{name}") for name in cols
    }
    return totals.withColumns(means).drop(*(f"_sum_{name}" for name in cols))


def _preceding_totals(
    totals: DataFrame,
    date_col: str,
    days: int,
    by: Sequence[str],
    terms: dict[str, Column],
) -> DataFrame:
    """For each slice, sum the preceding days in its window and the preceding slices of its day."""
    preceding_days_window = _block_window(by).rangeBetween(1 - days, -1)
    same_day_window = Window.partitionBy(*by, "_block", "_day").orderBy(SLICE_COL)
    frames = [same_day_window.rowsBetween(Window.unboundedPreceding, -1)]
    if days > 1:
        frames.append(preceding_days_window)
    preceding_sums = {
        name: sum(F.coalesce(F.sum(name).over(frame), F.lit(0)) for frame in frames)
        for name in terms
    }
    return _apply_window_by_block(totals, date_col, days, preceding_sums)


def _block_window(by: Sequence[str]):
    return Window.partitionBy(*by, "_block").orderBy("_day")


def _apply_window_by_block(
    totals: DataFrame, date_col: str, days: int, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate window expressions per date block, replicating lookback days into each block."""
    if days < 1:
        raise ValueError("A window must span at least one day")

    def get_block_id(day: Column) -> Column:
        return F.floor(day / (days * _WINDOWS_PER_BLOCK))

    day = F.col("_day")
    block_ids = F.sequence(get_block_id(day), get_block_id(day + (days - 1)))
    return (
        totals.withColumn("_day", F.unix_date(date_col))
        .withColumn("_block", F.explode(block_ids))
        .withColumns(window_exprs)
        .filter(F.col("_block") == get_block_id(day))
        .drop("_day", "_block")
    )
