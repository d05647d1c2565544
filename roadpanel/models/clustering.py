"""k-means clustering with stable cluster IDs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.names import quoted
from roadpanel.models.features import assemble_features
from roadpanel.models.training import checkpoint_deterministic
from roadpanel.operators.columns import drop_incomplete_rows
from roadpanel.runtime import checkpoint, run_concurrently, create_local_dataframe

MAX_ITERATIONS = 20

Centres = list[list[float]]


@dataclass(frozen=True)
class Points:
    """Deduplicated feature vectors, each with its row count as ``weight``.

    Count data has many duplicates, so each k-means iteration scans far less than the full table.
    """

    rows: DataFrame
    features: Sequence[str]
    n_distinct: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Points":
        """Aggregate rows into weighted points. Expects no missing values in ``features``."""
        distinct_df = checkpoint(
            df.groupBy(*features).agg(F.count("*").alias("weight"))
        )
        n_distinct = distinct_df.count()
        points_df = checkpoint_deterministic(
            distinct_df, features, distinct_df.columns, n_distinct
        )
        return cls(points_df, features, n_distinct)

    def centres(self, k: int, seed: int = 1) -> Centres:
        """Fit ``k`` cluster centres, or return all points if there are at most ``k``."""
        if self.n_distinct <= k:
            return [
                list(map(float, point))
                for point in self.rows.select(*self.features).take(k)
            ]
        if k == 1:
            weight = F.col("weight").cast("double")
            means = (
                F.sum(weight * F.col(name)) / F.sum(weight) for name in self.features
            )
            return [list(self.rows.agg(*means).first())]

        vectors_df = assemble_features(self.rows, self.features, on_invalid="error")
        kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, weightCol="weight")
        model = kmeans.fit(vectors_df)
        if 0 in model.summary.clusterSizes:
            # Random initialisation left a cluster empty. More init steps give better initial centres.
            model = kmeans.setInitSteps(4 * k).fit(vectors_df)
        return [centre.tolist() for centre in model.clusterCenters()]


def cluster_rows(
    df: DataFrame, features: Sequence[str], order_by: str, k: int = 3, seed: int = 1
) -> DataFrame:
    """Add each complete row's ``cluster`` and its Euclidean ``distance`` to the cluster centre.

    Cluster IDs start at 0 and are ordered by each centre's value for the ``order_by`` feature.
    """
    complete_df = drop_incomplete_rows(df, features)
    centres = _sort_centres(
        Points.of(complete_df, features).centres(k, seed), features.index(order_by)
    )
    return _assign_clusters(complete_df, features, centres)


def describe_clusters(
    df: DataFrame, features: Sequence[str], order_by: str, k: int = 3, seed: int = 1
) -> DataFrame:
    """Return ``n_rows`` and the centre of each ``cluster`` assigned by :func:`cluster_rows`."""
    points = Points.of(drop_incomplete_rows(df, features), features)
    centres = _sort_centres(points.centres(k, seed), features.index(order_by))
    sizes_df = (
        _assign_clusters(points.rows, features, centres)
        .groupBy("cluster")
        .agg(F.sum("weight"))
    )
    rows = [
        (cluster, n_rows, *centres[cluster])
        for cluster, n_rows in sorted(sizes_df.collect())
    ]
    feature_schema = ", ".join(f"{quoted(name)} double" for name in features)
    return create_local_dataframe(
        df.sparkSession, rows, f"cluster int, n_rows bigint, {feature_schema}"
    )


def sweep_k(
    df: DataFrame, features: Sequence[str], max_k: int = 6, seed: int = 1
) -> DataFrame:
    """Return the total and within-cluster sum of squared errors for each ``k`` up to ``max_k``."""
    spark = df.sparkSession
    points = Points.of(drop_incomplete_rows(df, features), features)
    k_values = range(1, max_k + 1)
    centres_per_k = run_concurrently(
        spark, *(partial(points.centres, k, seed) for k in k_values)
    )
    sse_exprs = (
        F.sum(F.col("weight") * F.array_min(_squared_distances(features, c)))
        for c in centres_per_k
    )
    n_rows, *within_sse = (
        total or 0 for total in points.rows.agg(F.sum("weight"), *sse_exprs).first()
    )
    rows = [
        (k, n_rows, within_sse[0], sse)
        for k, sse in zip(k_values, within_sse, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "k int, n_rows bigint, total_sse double, within_sse double"
    )


def _sort_centres(centres: Centres, feature_index: int) -> Centres:
    return sorted(centres, key=lambda centre: (centre[feature_index], centre))


def _assign_clusters(
    df: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    min_squared_distance = F.array_min("_distances")
    return df.withColumn("_distances", _squared_distances(features, centres)).select(
        *df.columns,
        (F.array_position("_distances", min_squared_distance) - 1)
        .cast("int")
        .alias("cluster"),
        F.sqrt(min_squared_distance).alias("distance"),
    )


def _squared_distances(features: Sequence[str], centres: Centres) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        deltas = (
            f"({quoted(name)} - {coord}D)"
            for name, coord in zip(features, centre, strict=True)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
        "array<double>"
    )
