"""K-means clustering on latitude and longitude, selecting the best of several MLlib runs on the full dataset."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.geometry import Point, euclidean_distance, point
from uncapped.functions.records import make_struct
from uncapped.operators.joins import lookup_join
from uncapped.session import get_iteration_partitions, run_concurrently
from uncapped.sources.scratch import checkpoint, materialize, scratch_scope

GEO_CLUSTERS = 8
ELBOW_SIZES = range(5, 40)
CONCURRENT_STARTS = 10
# Each iteration is a Spark job, so scheduling overhead outweighs the extra parallelism below this task size.
MIN_POSITIONS_PER_TASK = 65_536

_POSITION_COLUMNS = ["latitude", "longitude"]
# Extreme outliers dominate the first initialization steps, so MLlib's default of two may yield fewer than k centers.
_SEEDING_STEPS = 5


@dataclass(frozen=True)
class KMeansSettings:
    """K-means training parameters.

    A run converges when no center moves more than ``tolerance`` times the square root of the total coordinate variance.
    """

    starts: int = 10
    seed: int = 42
    max_iterations: int = 300
    tolerance: float = 0.001


@dataclass(frozen=True)
class ClusteringResult:
    """Sorted (latitude, longitude) centers of the non-empty clusters and the within-cluster sum of squares."""

    centers: list[tuple[float, float]]
    inertia: float


def fit_kmeans(
    df: DataFrame, k_values: Sequence[int], settings: KMeansSettings = KMeansSettings()
) -> dict[int, ClusteringResult]:
    """Fit k-means on the coordinates and return the lowest-inertia result for each k in ``k_values``.

    Duplicate coordinates become one weighted point. With at most k distinct points, each is its own center.
    """
    spark = df.sparkSession
    with scratch_scope():
        weighted_df = materialize(
            df.groupBy(*_POSITION_COLUMNS).agg(F.count("*").alias("weight"))
        )
        n_positions, variance = weighted_df.agg(
            F.count("*"), sum(map(F.var_pop, _POSITION_COLUMNS))
        ).first()
        n_partitions = get_iteration_partitions(
            spark, n_positions, MIN_POSITIONS_PER_TASK
        )
        sorted_df = weighted_df.repartition(
            n_partitions, *_POSITION_COLUMNS
        ).sortWithinPartitions(*_POSITION_COLUMNS)
        features_df = checkpoint(
            VectorAssembler(
                inputCols=_POSITION_COLUMNS, outputCol="features"
            ).transform(sorted_df)
        )

        def fit_model(k: int, run_index: int) -> KMeansModel:
            estimator = KMeans(
                k=k,
                weightCol="weight",
                initSteps=_SEEDING_STEPS,
                seed=settings.seed + run_index,
            )
            estimator.setParams(
                maxIter=settings.max_iterations,
                tol=settings.tolerance * math.sqrt(variance),
            )
            return estimator.fit(features_df)

        def find_best_clustering(k: int) -> ClusteringResult:
            if k >= n_positions:
                return ClusteringResult(
                    sorted(map(tuple, weighted_df.select(*_POSITION_COLUMNS).take(k))),
                    0.0,
                )
            runs = [
                partial(fit_model, k, run_index)
                for run_index in reversed(range(settings.starts))
            ]
            model = min(
                run_concurrently(spark, runs, CONCURRENT_STARTS),
                key=lambda m: m.summary.trainingCost,
            )
            # Cluster sizes require another full scan, so compute them only for the best model.
            clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
            return ClusteringResult(
                sorted(tuple(center.tolist()) for center, size in clusters if size),
                model.summary.trainingCost,
            )

        return {k: find_best_clustering(k) for k in k_values}


def with_nearest_center(
    df: DataFrame, centers: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add the ``cluster_id``, coordinates and distance in degrees of each row's nearest center."""

    def build_candidate(cluster_id: int, center: tuple[float, float]) -> Column:
        latitude, longitude = map(F.lit, center)
        distance = euclidean_distance(
            point(*_POSITION_COLUMNS), Point(latitude, longitude)
        )
        return make_struct(
            dist_to_nearest_center=distance,
            cluster_id=cluster_id,
            center_latitude=latitude,
            center_longitude=longitude,
        )

    # Centers are empty only for empty input. Use a placeholder to preserve the output schema.
    candidates = [
        build_candidate(cluster_id, center)
        for cluster_id, center in enumerate(centers or [(0.0, 0.0)])
    ]
    nearest_df = df.withColumn("nearest", F.array_min(F.array(*candidates)))
    cluster_columns = (
        "cluster_id",
        "center_latitude",
        "center_longitude",
        "dist_to_nearest_center",
    )
    return nearest_df.select(
        *df.columns, *[f"nearest.{name}" for name in cluster_columns]
    )


def with_geo_clusters(
    outlets: DataFrame,
    k: int = GEO_CLUSTERS,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Add each outlet's cluster, distance to its center and ``cluster_density`` as proxies for urbanization."""
    clustered_df = with_nearest_center(
        outlets, fit_kmeans(outlets, [k], settings)[k].centers
    )
    density_df = clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_density")
    )
    joined_df = lookup_join(
        clustered_df, density_df, ["cluster_id"], spread_by=["outlet_id"]
    )
    return joined_df.select(*clustered_df.columns, "cluster_density")


def compute_elbow_curve(
    outlets: DataFrame,
    k_values: Sequence[int] = ELBOW_SIZES,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Compute the inertia for each k, along with the total inertia around the global mean."""
    results = fit_kmeans(outlets, k_values, settings)
    total_inertia = F.coalesce(
        F.count("*") * (F.var_pop("latitude") + F.var_pop("longitude")), F.lit(0.0)
    )
    totals_df = outlets.agg(
        F.count("*").alias("n_outlets"), total_inertia.alias("total_inertia")
    )
    curve = F.array(*[make_struct(k=k, inertia=results[k].inertia) for k in k_values])
    return totals_df.select("*", F.inline(curve)).select(
        "k", "n_outlets", "total_inertia", "inertia"
    )
