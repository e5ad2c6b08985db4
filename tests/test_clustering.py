import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansSummary
from uncapped.models import clustering

POSITION_COLUMNS = ["latitude", "longitude"]
CENTER_COLUMNS = ["center_latitude", "center_longitude"]


def pairwise_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centers, axis=2)


def compute_reference_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten standard k-means++ runs."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            cost = pairwise_distances(points, centers).min(axis=1) ** 2
            centers = np.vstack([centers, rng.choice(points, p=cost / cost.sum())])
        previous_labels = None
        while not np.array_equal(
            labels := pairwise_distances(points, centers).argmin(axis=1),
            previous_labels,
        ):
            centers = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
            previous_labels = labels
        best_inertia = min(
            best_inertia, (pairwise_distances(points, centers).min(axis=1) ** 2).sum()
        )
    return best_inertia


def assert_good_clustering(clustered: pd.DataFrame) -> None:
    points = clustered[POSITION_COLUMNS].to_numpy()
    clusters = clustered.groupby("cluster_id")
    centers = clusters[CENTER_COLUMNS].first()
    assert list(centers.sort_values(CENTER_COLUMNS).index) == list(range(8))
    assert clustered["dist_to_nearest_center"].to_numpy() == pytest.approx(
        pairwise_distances(points, centers.to_numpy()).min(axis=1)
    )
    assert (
        clustered["cluster_density"] == clusters["cluster_id"].transform("size")
    ).all()
    centroid_shift = np.linalg.norm(
        clusters[POSITION_COLUMNS].mean().to_numpy() - centers.to_numpy(), axis=1
    )
    assert centroid_shift.max() <= 0.01 * np.sqrt(points.var(axis=0).sum())
    assert (
        clustered["dist_to_nearest_center"] ** 2
    ).sum() <= 1.1 * compute_reference_inertia(points, 8)


def test_clusters_large_input_with_outliers_and_duplicate_points(spark):
    rng = np.random.default_rng(4)
    blobs = (
        rng.random((12, 2))[rng.integers(0, 12, 9000)]
        + rng.normal(size=(9000, 2)) * 0.05
    )
    points = np.vstack([blobs, np.full((4500, 2), 0.5), [[90, 0], [-41, 22]]])
    outlets = pd.DataFrame(points, columns=POSITION_COLUMNS).assign(
        outlet_id=range(len(points))
    )
    assert_good_clustering(
        clustering.with_geo_clusters(spark.createDataFrame(outlets)).toPandas()
    )


def test_fewer_distinct_points_than_k_gives_fewer_clusters_and_zero_inertia(spark):
    outlets = spark.createDataFrame([(0.1, 0.7)] * 3 + [(-2.0, 0.3)], POSITION_COLUMNS)
    assert clustering.fit_kmeans(outlets, [8]) == {
        8: clustering.ClusteringResult([(-2.0, 0.3), (0.1, 0.7)], 0.0)
    }


def test_cluster_sizes_are_computed_only_for_best_initialization(spark, monkeypatch):
    calls = []
    original_sizes = KMeansSummary.clusterSizes
    monkeypatch.setattr(
        KMeansSummary,
        "clusterSizes",
        property(lambda self: calls.append(self.k) or original_sizes.fget(self)),
    )
    outlets = spark.createDataFrame(
        [(float(n), float(n % 7)) for n in range(40)], POSITION_COLUMNS
    )
    clustering.fit_kmeans(outlets, [3], clustering.KMeansSettings(starts=3))
    assert calls == [3]
