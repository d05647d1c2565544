"""Group means with confidence intervals. Null and non-finite values are ignored."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.numeric import is_finite
from roadpanel.runtime import shuffle_partitions

BOOTSTRAP_BUCKETS = 1_024


def mean_interval(
    df: DataFrame, by: Sequence[str], value: str, level: float = 0.95
) -> DataFrame:
    """Return ``n``, ``mean`` and a normal-approximation confidence interval per group.

    The bounds ``low`` and ``high`` are null when ``n`` is 1.
    """
    z = round(NormalDist().inv_cdf((1 + level) / 2), 6)
    n, mean = F.count("*"), F.avg(value)
    margin = z * F.stddev_samp(value) / F.sqrt(n)
    return (
        df.filter(is_finite(value))
        .groupBy(*by)
        .agg(
            n.alias("n"),
            mean.alias("mean"),
            (mean - margin).alias("low"),
            (mean + margin).alias("high"),
        )
    )


def bootstrap_interval(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    key: Sequence[str],
    level: float = 0.95,
    resamples: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """Return ``n``, ``mean`` and the percentile bootstrap interval (``low``, ``high``) per group.

    Resampling rows would multiply the data by the number of resamples. Instead, rows are hashed by
    their unique ``key`` into ``BOOTSTRAP_BUCKETS`` buckets in one pass, and the bucket totals are
    resampled. Buckets are i.i.d., so the resampled mean has the same variance as with row-level
    resampling, at a cost independent of the data size (Chamandy et al., "Estimating Uncertainty
    for Massive Data Streams", 2012).
    """
    bucket_id = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(BOOTSTRAP_BUCKETS)).alias(
        "_bucket"
    )
    bucket_stats = (
        df.filter(is_finite(value))
        .groupBy(*by, bucket_id)
        .agg(
            F.count("*").alias("n"),
            F.sum(value).alias("total"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    sorted_buckets = F.array_sort(F.collect_list(F.struct("_bucket", "n", "total")))
    group_stats = bucket_stats.groupBy(*by).agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        sorted_buckets["n"].alias("_sizes"),
        sorted_buckets["total"].alias("_totals"),
    )
    group_cols = [*by, "n", "mean", "least", "greatest"]
    means = _resampled_means(group_stats, group_cols, resamples, seed)

    def clamped_percentile(probability: float):
        # Clamp to the observed range, which floating-point summation error could otherwise exceed.
        return F.least(
            F.greatest(F.percentile("_mean", probability), "least"), "greatest"
        )

    tail = (1 - level) / 2
    bounds = clamped_percentile(tail).alias("low"), clamped_percentile(1 - tail).alias(
        "high"
    )
    return means.groupBy(*group_cols).agg(*bounds).drop("least", "greatest")


def _resampled_means(
    group_stats: DataFrame, group_cols: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Return ``_mean`` per group and resample, drawing n of a group's n buckets with replacement."""
    n_tasks = min(shuffle_partitions(group_stats.sparkSession), resamples)
    n_buckets = F.size("_sizes")
    index = F.pmod(F.xxhash64(F.lit(seed), "_resample", "_draw"), n_buckets).cast("int")
    return (
        group_stats.withColumn("_lane", F.explode(F.sequence(F.lit(1), F.lit(n_tasks))))
        .repartition(n_tasks)
        .withColumn(
            "_resample",
            F.explode(F.sequence("_lane", F.lit(resamples), F.lit(n_tasks))),
        )
        .withColumn("_draw", F.explode(F.sequence(F.lit(1), n_buckets)))
        .groupBy(*group_cols, "_resample")
        .agg(
            (F.sum(F.get("_totals", index)) / F.sum(F.get("_sizes", index))).alias(
                "_mean"
            )
        )
    )
