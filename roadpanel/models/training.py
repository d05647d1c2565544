"""Partition training data for iterative estimators, and fit, score and persist models."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import batched

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.runtime import checkpoint, run_concurrently, free_unused_shuffles
from roadpanel.sources.versions import current_version, new_version

# Session config key and default for training rows per partition. Each training pass runs one task
# per partition, so increase it until there are only a few partitions per core.
ROWS_PER_PARTITION_SETTING = "spark.roadpanel.training.rowsPerPartition"
ROWS_PER_PARTITION = 25_000

# Lightweight passes use a multiple of this task count, which is divisible by common core counts.
LIGHT_PASS_TASKS = 24
LIGHT_PASS_ROWS_PER_TASK = 1_500_000


def checkpoint_deterministic(
    df: DataFrame,
    key_cols: Sequence[str],
    cols: Sequence[str],
    n_rows: int,
    light_passes: bool = False,
) -> DataFrame:
    """Checkpoint ``cols`` with partitioning and row order determined only by ``key_cols``.

    MLlib draws random numbers per partition and in row order, so a seed only reproduces a model
    on the same layout. Checkpointing also avoids recomputing the input on each training pass or
    after executor loss. ``light_passes`` caps the partition count up front so that
    :func:`coalesce_for_light_passes` does not need another shuffle.
    """
    rows_per_partition = df.sparkSession.conf.get(
        ROWS_PER_PARTITION_SETTING, str(ROWS_PER_PARTITION)
    )
    n_partitions = max(math.ceil(n_rows / int(rows_per_partition)), 1)
    if light_passes:
        n_partitions = min(n_partitions, _light_pass_partition_count(n_rows))
    partitioned_df = df.select(
        F.xxhash64(*key_cols).alias("_place"), *cols
    ).repartition(n_partitions, "_place")
    return checkpoint(partitioned_df.sortWithinPartitions("_place").drop("_place"))


def coalesce_for_light_passes(df: DataFrame, n_rows: int) -> DataFrame:
    """Reduce the partition count of :func:`checkpoint_deterministic` output, keeping determinism.

    Each pass launches one task per partition and merges the results. Task overhead would otherwise
    dominate for estimators that make hundreds of passes with little work per row.
    """
    n_partitions = _light_pass_partition_count(n_rows)
    if df.rdd.getNumPartitions() <= n_partitions:
        return df
    # Use repartition because coalesce groups partitions by locality, which is not deterministic.
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    return (
        indexed_df.repartition(n_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def fit_with_bounded_concurrency(
    df: DataFrame, *fit_fns: Callable[[], Transformer]
) -> list[Transformer]:
    """Run fits on data about the size of ``df``, with just enough concurrency to use all cores.

    Each MLlib estimator caches its own copy of the data and retains the shuffle files of every
    pass. Once one fit saturates the cores, another only increases memory and disk usage.
    """
    spark = df.sparkSession
    max_concurrency = math.ceil(
        spark.sparkContext.defaultParallelism / df.rdd.getNumPartitions()
    )
    models = []
    for batch in batched(fit_fns, max_concurrency):
        models += run_concurrently(spark, *batch)
        if max_concurrency < len(fit_fns):
            free_unused_shuffles(spark)
    return models


def score(
    df: DataFrame, preprocessor: Transformer, models: Mapping[str, Transformer]
) -> DataFrame:
    """Preprocess ``df`` once, then add a prediction column named after each model."""
    scored_df = preprocessor.transform(df)
    for name, model in models.items():
        scored_df = model.transform(scored_df).withColumnRenamed("prediction", name)
    return scored_df.select(*df.columns, *models)


def save_pipeline(
    spark: SparkSession, stages: Sequence[Transformer], path: str
) -> None:
    """Save the fitted stages as a pipeline, replacing the current model at ``path``."""
    with new_version(spark, path) as version_dir:
        PipelineModel(list(stages)).save(version_dir)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"No model has been saved at {path}")
    return PipelineModel.load(version_dir)


def _light_pass_partition_count(n_rows: int) -> int:
    return LIGHT_PASS_TASKS * math.ceil(
        n_rows / LIGHT_PASS_ROWS_PER_TASK / LIGHT_PASS_TASKS
    )
