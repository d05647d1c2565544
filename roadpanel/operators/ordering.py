"""Order-dependent operations that avoid moving a whole table or group into a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpanel.functions.names import ColumnOrName
from roadpanel.operators.joins import find_skewed_keys, null_safe_join
from roadpanel.runtime import checkpoint, shuffle_partitions, create_local_dataframe

SLICE_COL = "_slice"

_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 100
# Part files are numbered with five digits; beyond that, filename order would not match row order.
_MAX_ORDERED_FILES = 100_000
# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, breaking ties on the remaining columns.

    Nulls sort lowest. Using an aggregation lets Spark reduce each key's rows before the shuffle.
    """
    sort_cols = [*order, *(c for c in df.columns if c not in keys and c not in order)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups cost nothing extra.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "row_no"
) -> DataFrame:
    """Sort globally and add a zero-based row number. The output partitions are in sort order.

    Rows are numbered within each partition; only the partition sizes are collected to the driver.
    """
    spark = df.sparkSession
    n_partitions = min(shuffle_partitions(spark), _MAX_ORDERED_FILES)
    sorted_df = df.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)
    local_index = F.monotonically_increasing_id() % 2**_ROW_BITS
    indexed = checkpoint(
        sorted_df.withColumns({"_run": F.spark_partition_id(), name: local_index})
    )

    partition_sizes = dict(sorted(indexed.groupBy("_run").count().collect()))
    offset_rows = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets = F.broadcast(
        create_local_dataframe(spark, offset_rows, "_run int, _start bigint")
    )
    return indexed.join(offsets, "_run").select(
        *df.columns, (F.col("_start") + F.col(name)).alias(name)
    )


def slice_skewed_groups(
    df: DataFrame, by: Sequence[str], order: str
) -> DataFrame | None:
    """Split skewed groups into slices, each a contiguous range of a numeric column.

    Adds ``SLICE_COL``, which numbers the slices from 1 and is 0 for all other groups. Returns None
    if no group is skewed. A running total can then be computed per slice in parallel and offset by
    the totals of the preceding slices. The range bounds are constants in the query plan, so slice
    assignment is deterministic across task retries.
    """
    skewed = find_skewed_keys(df, by)
    if skewed is None:
        return None
    joined = null_safe_join(df, F.broadcast(skewed), by, "left")
    is_skewed = F.isnotnull("_rows")
    (n_rows,) = skewed.agg(F.sum("_rows")).first()
    splits = _estimate_range_bounds(joined.filter(is_skewed).select(order), n_rows)
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol=SLICE_COL).transform(
        joined
    )
    slice_id = F.coalesce(F.col(SLICE_COL).cast("int"), F.lit(0)) + 1
    return bucketed.withColumn(
        SLICE_COL, F.when(is_skewed, slice_id).otherwise(0)
    ).drop("_rows")


def _estimate_range_bounds(values: DataFrame, n_rows: int) -> list[float]:
    """Estimate bounds that split a column into a few evenly sized slices per shuffle partition.

    As in Spark's range partitioner, the bounds come from a fixed-size sample. They only affect
    load balancing, never the results.
    """
    n_slices = min(4 * shuffle_partitions(values.sparkSession), _MAX_SLICES)
    fraction = min(_SAMPLES_PER_SLICE * n_slices / n_rows, 1.0)
    (samples,) = values.sample(fraction, seed=0).dropna().toArrow().columns
    bounds = sorted(samples.to_pylist())[:: math.ceil(len(samples) / n_slices) or 1]
    return sorted({-math.inf, *map(float, bounds or [0]), math.inf})
