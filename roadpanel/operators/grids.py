"""2D histograms for scatter plots that cover every row while staying small enough to chart."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.numeric import equal_width_bin
from roadpanel.operators.columns import drop_incomplete_rows
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.reshape import column_name_at

GRID_BINS = 20


def pair_density(
    df: DataFrame, cols: Sequence[str], label: str, bins: int = GRID_BINS
) -> DataFrame:
    """Return a binned scatter matrix: ``n`` and ``mean_label`` per column pair and non-empty cell.

    Only rows where all of ``cols`` are finite are counted. Each column uses equal-width bins over
    its own range.
    """
    valid_df = drop_incomplete_rows(df, cols)
    ranges = valid_df.agg(
        *(F.min(name).alias(f"_low_{name}") for name in cols),
        *(F.max(name).alias(f"_high_{name}") for name in cols),
    )
    binned = join_lookup(valid_df, ranges, on=()).withColumns(
        {f"_bin_{c}": equal_width_bin(c, f"_low_{c}", f"_high_{c}", bins) for c in cols}
    )
    pairs = list(combinations(cols, 2))
    cell_ids = F.array(
        *(F.col(f"_bin_{a}") * bins + F.col(f"_bin_{b}") for a, b in pairs)
    )
    cell_stats = (
        binned.select(label, F.posexplode(cell_ids).alias("_position", "_cell"))
        .groupBy("_position", "_cell")
        .agg(F.count("*").alias("n"), F.avg(label).alias("mean_label"))
    )
    cols_a, cols_b = zip(*pairs)
    return cell_stats.select(
        column_name_at(cols_a).alias("column_a"),
        column_name_at(cols_b).alias("column_b"),
        (F.col("_cell") / bins).cast("int").alias("bin_a"),
        (F.col("_cell") % bins).alias("bin_b"),
        "n",
        "mean_label",
    )


def actual_vs_predicted(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    bins: int = GRID_BINS,
) -> DataFrame:
    """Return ``n`` per group and non-empty cell. Both axes of a group span ``lo`` to ``hi``."""
    valid_df = drop_incomplete_rows(df, [label, prediction])
    ranges = valid_df.groupBy(*by).agg(
        F.min(F.least(label, prediction)).alias("lo"),
        F.max(F.greatest(label, prediction)).alias("hi"),
    )
    bin_cols = (
        equal_width_bin(label, "lo", "hi", bins).alias("actual_bin"),
        equal_width_bin(prediction, "lo", "hi", bins).alias("prediction_bin"),
    )
    cell_counts = (
        join_lookup(valid_df, ranges, by).groupBy(*by, *bin_cols, "lo", "hi").count()
    )
    n = F.col("count").alias("n")
    return cell_counts.select(*by, "actual_bin", "prediction_bin", n, "lo", "hi")
