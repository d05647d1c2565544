"""Clustering of monthly observations and districts by casualty type and severity."""

from pyspark.sql import DataFrame, SparkSession

from roadpanel.layout import PROFILE_COUNTS
from roadpanel.models.clustering import cluster_rows, describe_clusters, sweep_k
from roadpanel.models.features import fit_scaler
from roadpanel.operators.columns import drop_incomplete_rows
from roadpanel.operators.profile import typical_values
from roadpanel.plans.observations import read_raw_observations
from roadpanel.runtime import checkpoint

_ALL_ACCIDENTS = "t_tfc_acc"


def cluster_accident_profiles(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Cluster all complete rows by their unscaled counts. Cluster 0 has the fewest accidents."""
    observations = read_raw_observations(spark, data_dir)
    clustered_df = cluster_rows(observations, PROFILE_COUNTS, _ALL_ACCIDENTS, k)
    return clustered_df.select("row_id", "cluster", "distance")


def cluster_centres(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Return the size and centroid of each accident profile cluster, in the original units."""
    observations = read_raw_observations(spark, data_dir)
    return describe_clusters(observations, PROFILE_COUNTS, _ALL_ACCIDENTS, k)


def cluster_districts(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Cluster districts by their standardised mean counts. Cluster 0 has the fewest accidents."""
    complete_df = drop_incomplete_rows(
        read_raw_observations(spark, data_dir), PROFILE_COUNTS
    )
    district_means = checkpoint(
        typical_values(complete_df, ["district_id"], PROFILE_COUNTS)
    )
    scaled_df = fit_scaler(district_means, PROFILE_COUNTS).transform(district_means)
    clustered_df = cluster_rows(scaled_df, PROFILE_COUNTS, _ALL_ACCIDENTS, k)
    return clustered_df.select("district_id", "n_rows", "cluster", "distance")


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, *, max_k: int = 6
) -> DataFrame:
    """Report the unexplained variance for each cluster count, to help choose ``k``."""
    return sweep_k(read_raw_observations(spark, data_dir), PROFILE_COUNTS, max_k)
