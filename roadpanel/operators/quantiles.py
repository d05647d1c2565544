"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module first counts
each value, which distributes a group across the cluster and collapses duplicates, then derives
quantiles from the cumulative counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpanel.functions.names import quoted
from roadpanel.operators.columns import floating_columns
from roadpanel.operators.joins import join_lookup, null_safe_join
from roadpanel.operators.ordering import SLICE_COL, slice_skewed_groups
from roadpanel.operators.reshape import (
    aggregate_by_column,
    column_name_at,
    unpivot_by_position,
    union_all,
)
from roadpanel.runtime import shuffle_partitions, stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class ValueCounts:
    """Frequency table of the values in each group.

    ``counts`` has the ``by`` columns, ``value`` and ``times``. Missing values are counted under a
    null ``value`` and are excluded from all quantiles.
    """

    counts: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
    ) -> "ValueCounts":
        """Count the values of ``cols`` in one scan, adding ``column_name`` to the grouping key."""
        counts = aggregate_by_column(
            df, cols, F.count("*").alias("times"), by=[*by, "value"]
        )
        return cls(stage(counts), (*by, "column_name"))

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``n`` and the named quantiles per group. Quantiles are null when ``n`` is 0.

        Quantile p lies at position ``p * (n - 1)`` of the sorted values, interpolated linearly.
        """
        positions = {name: (F.col("n") - 1) * p for name, p in probabilities.items()}
        ranks = [
            fn(position) for position in positions.values() for fn in (F.floor, F.ceil)
        ]

        def interpolate(position: Column) -> Column:
            lower = _value_at_rank(F.floor(position)).cast("double")
            upper = _value_at_rank(F.ceil(position)).cast("double")
            return lower + (upper - lower) * (position - F.floor(position))

        groups = self._ranked(ranks).groupBy(*self.by, "n")
        return groups.agg(
            *(interpolate(pos).alias(name) for name, pos in positions.items())
        )

    def observed_quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Like :meth:`quantiles`, but take the lower adjacent value instead of interpolating."""
        ranks = {
            name: F.floor((F.col("n") - 1) * p) for name, p in probabilities.items()
        }
        groups = self._ranked(list(ranks.values())).groupBy(*self.by, "n")
        return groups.agg(
            *(_value_at_rank(rank).alias(name) for name, rank in ranks.items())
        )

    def lower_medians(self) -> DataFrame:
        """Return ``n`` and ``median`` per group, taking the lower of two middle values."""
        return self.observed_quantiles({"median": 0.5})

    def bin_edges(self, bins: int) -> DataFrame:
        """Return the inner ``edges`` of at most ``bins`` roughly equal-frequency bins per group.

        Values are binned by their midrank, and each edge is the midpoint of two adjacent values.
        """
        bin_index = F.floor((F.col("_below") + F.col("times") / 2) * bins / F.col("n"))
        min_max = F.struct(F.min("value").alias("low"), F.max("value").alias("high"))
        by_bin = self._ranked().dropna(subset="value").groupBy(*self.by, bin_index)
        ranges = by_bin.agg(min_max.alias("ends")).groupBy(*self.by)
        bounds = F.sort_array(F.collect_list("ends"))
        midpoints = F.transform(
            bounds, lambda x, i: F.get(bounds, i - 1).high / 2 + x.low / 2
        )
        return ranges.agg(F.array_compact(midpoints).alias("edges"))

    def _ranked(self, ranks: Sequence[Column] = ()) -> DataFrame:
        """Return the counts with the group size ``n`` and the number of smaller values ``_below``.

        If ``ranks`` is given, rows that cannot contain any of those ranks may be pruned.
        """
        non_null_count = F.when(F.col("value").isNotNull(), F.col("times")).otherwise(0)
        counts = self.counts.withColumn("times", non_null_count)
        sliced = slice_skewed_groups(counts, self.by, "value")
        if sliced is None:
            return _with_cumulative_counts(counts, self.by, "value")

        # For skewed groups, rank whole slices first and keep only those containing a target rank.
        # That leaves a few slices for each of a bounded number of groups, few enough to broadcast.
        unskewed = sliced.filter(F.col(SLICE_COL) == 0)
        skewed = sliced.filter(F.col(SLICE_COL) > 0)
        slice_key = [*self.by, SLICE_COL]
        slice_totals = skewed.groupBy(*slice_key).agg(F.sum("times").alias("times"))
        slices = _with_cumulative_counts(slice_totals, self.by, SLICE_COL)
        if ranks:
            target_slices = slices.filter(reduce(or_, map(_contains_rank, ranks)))
            ranked = null_safe_join(
                skewed, F.broadcast(target_slices.drop("times")), slice_key
            )
        else:
            ranked = join_lookup(skewed, slices.drop("times"), slice_key)
        ranked = ranked.withColumn(
            "_below", F.col("_below") + _preceding_count(slice_key, "value")
        )
        return _with_cumulative_counts(unskewed, self.by, "value").unionByName(ranked)


@dataclass(frozen=True)
class QuantileEstimate:
    """Approximate quantiles, along with the underlying values for downstream reuse."""

    quantiles: DataFrame
    values: ValueCounts


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> QuantileEstimate:
    """Return the exact ``n`` and approximate quantiles per group and ``column_name``.

    The rank error is at most ``n / accuracy``. Regardless of the data, no task shuffles more than
    about ``accuracy`` entries per group and column. Integer columns whose range is at most
    ``accuracy`` use value counts, which are faster and exact; other columns use a quantile sketch.
    Intended for a few large groups.
    """
    exact_cols = _find_small_range_columns(df, cols, accuracy)
    results, counts = [], []
    if exact_cols:
        value_counts = ValueCounts.of(df, exact_cols, by)
        results.append(value_counts.observed_quantiles(probabilities))
        counts.append(value_counts.counts)
    if sketch_cols := [name for name in cols if name not in exact_cols]:
        results.append(
            _sketched_quantiles(df, sketch_cols, probabilities, by, accuracy)
        )
        exprs = {"column_name": column_name_at(sketch_cols), "times": F.lit(1)}
        counts.append(
            unpivot_by_position(df, sketch_cols, by)
            .withColumns(exprs)
            .drop("_position")
        )
    return QuantileEstimate(
        union_all(results), ValueCounts(union_all(counts), (*by, "column_name"))
    )


def _find_small_range_columns(
    df: DataFrame, cols: Sequence[str], max_span: int
) -> list[str]:
    float_cols = floating_columns(df)
    integer_cols = [name for name in cols if name not in float_cols]
    spans = (f"double(max({name})) - min({name})" for name in map(quoted, integer_cols))
    _, *spans = df.selectExpr("count(*)", *spans).first()
    return [name for name, span in zip(integer_cols, spans) if (span or 0) <= max_span]


def _sketched_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str],
    accuracy: int,
) -> DataFrame:
    # A single task merges all sketches for a group and column, so the number of sketches must
    # scale with the cluster size rather than the input size.
    spark = df.sparkSession
    input_df = df.coalesce(
        max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
    sketch = F.percentile_approx("value", list(probabilities.values()), accuracy)
    quantile_exprs = (
        F.get(sketch, i).alias(name) for i, name in enumerate(probabilities)
    )
    return aggregate_by_column(
        input_df, cols, F.count("value").alias("n"), *quantile_exprs, by=by
    )


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    group_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {"n": F.sum("times").over(group_window), "_below": _preceding_count(by, order)}
    )


def _preceding_count(by: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("times").over(window) - F.col("times")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("times"))


def _value_at_rank(rank: Column) -> Column:
    return F.max(F.when(_contains_rank(rank), F.col("value")))
