import numpy as np
import pytest

from roadpanel.layout import PROFILE_COUNTS
from roadpanel.plans import clusters
from tests.compare import assert_same_rows, observed
from tests.tables import write_shuffled_copy, write_tables

COUNTS = list(PROFILE_COUNTS)


def squared_distances(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def assert_converged(points, labels, distances):
    """Assert that clusters are ordered by mean accident count and near a k-means fixed point."""
    centres = np.array([points[labels == cluster].mean(axis=0) for cluster in range(3)])
    centre_distances = np.sqrt(squared_distances(points, centres))
    assert (centre_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (np.diff(centres[:, COUNTS.index("t_tfc_acc")]) > 0).all()
    assert distances.sum() == pytest.approx(
        centre_distances.min(axis=1).sum(), rel=0.02
    )


def compute_best_kmeans_error(points, k, restarts=10):
    rng, errors = np.random.default_rng(0), []
    for _ in range(restarts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            min_sq_dist = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=min_sq_dist / min_sq_dist.sum())]
            )
        for _ in range(20):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        errors.append(squared_distances(points, centres).min(axis=1).sum())
    return min(errors)


def test_profiles_converge_to_three_ordered_clusters(spark, data_dir, tmp_path):
    rows = observed(data_dir, complete=COUNTS)
    clustered_df = clusters.cluster_accident_profiles(spark, data_dir)
    joined = rows.merge(clustered_df.toPandas(), on="row_id", validate="one_to_one")
    assert len(joined) == len(rows) == clustered_df.count()
    assert_converged(
        joined[COUNTS].to_numpy(float), joined.cluster.to_numpy(), joined.distance
    )
    shuffled_dir = write_shuffled_copy(data_dir, "observations", tmp_path)
    reclustered_df = clusters.cluster_accident_profiles(spark, shuffled_dir)
    assert_same_rows(reclustered_df, clustered_df)


def test_districts_are_clustered_on_standardised_means(spark, data_dir):
    districts = observed(data_dir, complete=COUNTS).groupby("district_id")[COUNTS]
    means = districts.mean()
    actual = clusters.cluster_districts(spark, data_dir).toPandas()
    actual = actual.set_index("district_id").sort_index()
    assert actual.n_rows.to_dict() == districts.size().to_dict()
    points = ((means - means.mean()) / means.std()).to_numpy()
    assert_converged(points, actual.cluster.to_numpy(), actual.distance)


@pytest.mark.parametrize("levels", [[5], [9, 5], [70, 5, 9]])
def test_up_to_k_distinct_points_form_separate_clusters(spark, tmp_path, levels):
    values = [levels[0]] * 500 + levels
    input_dir = write_tables(
        tmp_path, observations=[dict.fromkeys(COUNTS, value) for value in values]
    )
    expected = [
        (i, sorted(levels).index(value), 0.0) for i, value in enumerate(values, start=1)
    ]
    assert_same_rows(clusters.cluster_accident_profiles(spark, input_dir), expected)


def test_sweep_sse_is_within_tolerance_of_reference_kmeans(spark, data_dir):
    points = observed(data_dir, complete=COUNTS)[COUNTS].to_numpy(float)
    total_sse = ((points - points.mean(axis=0)) ** 2).sum()
    sweep = sorted(clusters.cluster_count_sweep(spark, data_dir).collect())
    assert [row.k for row in sweep] == [1, 2, 3, 4, 5, 6]
    assert all(
        (row.n_rows, row.total_sse) == (len(points), pytest.approx(total_sse))
        for row in sweep
    )
    assert sweep[0].within_sse == sweep[0].total_sse
    for row in sweep[1:]:
        assert row.within_sse < total_sse
        assert row.within_sse <= 2.5 * compute_best_kmeans_error(points, row.k)


def test_centres_are_consistent_with_cluster_assignments(spark, data_dir):
    centres = clusters.cluster_centres(spark, data_dir).toPandas().set_index("cluster")
    assignments = clusters.cluster_accident_profiles(spark, data_dir).toPandas()
    rows = observed(data_dir, complete=COUNTS).merge(assignments, on="row_id")
    assert centres.n_rows.to_dict() == rows.cluster.value_counts().to_dict()
    residuals = (
        rows[COUNTS].to_numpy(float) - centres.loc[rows.cluster, COUNTS].to_numpy()
    )
    assert np.allclose(np.linalg.norm(residuals, axis=1), rows.distance)


def test_recovers_three_known_centres(spark, tmp_path):
    copies_by_centre = {1_000: 2, 10: 5, 300: 3}
    points = [
        centre + offset
        for centre, n in copies_by_centre.items()
        for offset in (-2, 0, 2) * n
    ]
    input_dir = write_tables(
        tmp_path, observations=[{}, *(dict.fromkeys(COUNTS, p) for p in points)]
    )
    expected = [(0, 15, *[10.0] * 7), (1, 9, *[300.0] * 7), (2, 6, *[1_000.0] * 7)]
    assert_same_rows(clusters.cluster_centres(spark, input_dir), expected)
