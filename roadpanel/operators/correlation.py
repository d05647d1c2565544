"""Pearson correlations over the rows in which both columns are finite.

``r`` is null, never NaN, when fewer than two rows remain or either column is constant on them.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpanel.functions.numeric import clip, finite, is_finite
from roadpanel.operators.reshape import aggregate_by_column, column_name_at

# Per-partition moments of columns a and b over the rows where both are finite. Each mean is stored
# as a base plus a small offset to preserve precision for large values. ``square`` is the sum of
# squared deviations from the mean, and ``cross`` is the sum of products of both columns' deviations.
_PAIR_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n double, cross double, base_a double, base_b double, "
    "offset_a double, offset_b double, square_a double, square_b double"
)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for each column pair, with ``column_a`` the earlier one in ``cols``.

    Each task computes partial moments for all pairs with a few matrix products, which is far
    cheaper than hundreds of ``corr`` aggregates. Spark then merges the partial moments by pair.
    """
    # Append an all-null row so that a task still emits every pair when the input is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    values = df.select(*cols).unionByName(null_row, allowMissingColumns=True)
    moments = values.mapInArrow(
        _make_pair_moments_reducer(len(cols)), _PAIR_MOMENTS_SCHEMA
    )

    n = F.col("n")

    def merge_moment(moment_col: str, left: str, right: str) -> Column:
        between_partitions = n * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        return F.sum(F.col(moment_col) + between_partitions)

    def is_non_constant(side: str) -> Column:
        return (F.max(f"square_{side}") > 0) | _has_variance(F.col(f"shift_{side}"))

    r = _pearson(
        merge_moment("cross", "a", "b"),
        merge_moment("square_a", "a", "a"),
        merge_moment("square_b", "b", "b"),
        defined=is_non_constant("a") & is_non_constant("b"),
    )
    with_offsets = _with_mean_offset(_with_mean_offset(moments, "a"), "b")
    pairs = with_offsets.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n"), r.alias("r")
    )
    name_cols = (column_name_at(cols, side).alias(f"column_{side}") for side in "ab")
    return pairs.select(*name_cols, "n", "r")


def correlate_with(
    df: DataFrame, cols: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` and ``r`` for each column against ``target``, per group and ``column_name``."""
    x = F.col("value")
    y = F.when(x.isNotNull(), F.col(target))
    r = _pearson(
        F.covar_pop(x, y),
        F.var_pop(x),
        F.var_pop(y),
        _has_variance(x) & _has_variance(y),
    )
    valid_df = df.filter(is_finite(target))
    agg_exprs = F.count(x).alias("n"), r.alias("r")
    return aggregate_by_column(valid_df, cols, *agg_exprs, by=by, keep=[target])


def _with_mean_offset(moments: DataFrame, side: str) -> DataFrame:
    """Add ``shift_<side>``, the difference between each partition's mean and the global mean."""
    n = F.col("n")
    window = Window.partitionBy("a", "b")
    base = F.when(n > 0, F.col(f"base_{side}"))
    means = moments.withColumn(
        "mean", base - F.min(base).over(window) + F.col(f"offset_{side}")
    )
    global_mean = F.try_divide(
        F.sum(n * F.col("mean")).over(window), F.sum(n).over(window)
    )
    return means.withColumn(f"shift_{side}", F.col("mean") - global_mean)


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _pearson(ab: Column, aa: Column, bb: Column, defined: Column) -> Column:
    return F.when(
        defined, clip(finite(F.try_divide(ab, F.sqrt(aa) * F.sqrt(bb))), -1.0, 1.0)
    )


def _make_pair_moments_reducer(
    n_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the partition reducer from closures so that executors need not import this package.

    Entry ``[i, j]`` of each matrix describes column i over the rows where column j is also finite.
    """

    def compute_batch_moments(values: np.ndarray):
        is_valid = np.isfinite(values)
        weights = is_valid.astype(float)
        col_means = np.where(is_valid, values, 0).sum(axis=1) / np.maximum(
            weights.sum(axis=1), 1
        )
        centred = np.where(is_valid, values - col_means[:, None], 0)
        n = weights @ weights.T
        offset = centred @ weights.T / np.maximum(n, 1)
        raw_sum_sq = (centred * centred) @ weights.T
        base = np.repeat(col_means[:, None], n_cols, axis=1)
        sum_sq = raw_sum_sq - n * offset**2
        cross = centred @ centred.T - n * offset * offset.T
        # Recompute from the raw values where catastrophic cancellation lost precision. This gives
        # a constant column an exact mean and exactly zero variance.
        for i, j in zip(*np.nonzero((n > 0) & (sum_sq <= 1e-4 * raw_sum_sq))):
            x, y = values[[i, j]][:, is_valid[i] & is_valid[j]]
            base[i, j], offset[i, j] = x[0], (x - x[0]).mean()
            deviation = x - x[0] - offset[i, j]
            sum_sq[i, j] = deviation @ deviation
            cross[i, j] = cross[j, i] = deviation @ (y - y.mean())
        return n, base, offset, sum_sq, cross

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, base, offset, sum_sq, cross = np.zeros((5, n_cols, n_cols))
        for batch in batches:
            values = np.array(
                [c.to_numpy(zero_copy_only=False) for c in batch.columns], float
            )
            new_n, new_base, new_offset, new_sum_sq, new_cross = compute_batch_moments(
                values
            )
            batch_weight = new_n / np.maximum(n + new_n, 1)
            base = np.where(n > 0, base, new_base)
            delta = new_base - base + new_offset - offset
            sum_sq += new_sum_sq + n * batch_weight * delta**2
            cross += new_cross + n * batch_weight * delta * delta.T
            offset += batch_weight * delta
            n += new_n
        a, b = np.triu_indices(n_cols, k=1)
        pairs = {"a": a, "b": b, "n": n[a, b], "cross": cross[a, b]}
        for name, matrix in (("base", base), ("offset", offset), ("square", sum_sq)):
            pairs |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(pairs)

    return reduce_partition
