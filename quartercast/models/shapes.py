"""Clustering of series by their within-quarter shape, such as front-loaded or back-loaded."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.dates import calendar_day_of_quarter
from quartercast.operators.progress import summarise_quarters
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import SERIES_KEYS

SHAPE_DAYS = range(10, 90, 10)
CLUSTERS = 5

_FINE_CLUSTERS_PER_CLUSTER = 12
_MERGE_RESTARTS = 50
_MERGE_ITERATIONS = 20
_REFINEMENT_ITERATIONS = 2


def compute_series_shapes(feed_df: DataFrame) -> DataFrame:
    """Compute each series' median cumulative share at day 10, 20, ..., 80 of its complete, all-positive quarters."""
    day = calendar_day_of_quarter("periodend")
    cumulative_totals = F.array(
        *(F.sum(F.when(day <= cutoff_day, F.col("value"))) for cutoff_day in SHAPE_DAYS)
    )
    shares = (
        F.median(F.col("reached")[i] / F.col("feed_total"))
        for i in range(len(SHAPE_DAYS))
    )
    return (
        summarise_quarters(
            get_latest_days(feed_df),
            cumulative_totals.alias("reached"),
            F.min("value").alias("lowest"),
        )
        .filter(F.col("is_complete") & (F.col("lowest") > 0))
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("quarters"), F.array(*shares).alias("shape"))
    )


def assign_clusters(
    shapes_df: DataFrame, n_clusters: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` to ``shapes_df``, which should be materialized as it is scanned several times.

    One k-means run often ends in a poor local optimum, and restarts would multiply the passes over the data.
    Instead, Spark ML first fits many more clusters than requested; only their centroids are merged with restarts,
    and the result is refined on all shapes.
    """
    if shapes_df.isEmpty():
        return shapes_df.withColumn("cluster_id", F.lit(0))
    vectors_df = shapes_df.select(array_to_vector(F.col("shape")).alias("features"))
    fine_model = KMeans(
        k=n_clusters * _FINE_CLUSTERS_PER_CLUSTER, initSteps=3, maxIter=3, seed=seed
    ).fit(vectors_df)
    fine_centroids = np.array(fine_model.clusterCenters())
    sizes = np.array(fine_model.summary.clusterSizes[: len(fine_centroids)])
    centroids = _merge_centroids(
        fine_centroids[sizes > 0],
        sizes[sizes > 0],
        n_clusters,
        np.random.default_rng(seed),
    )
    for _ in range(_REFINEMENT_ITERATIONS):
        cluster_means = compute_cluster_means(
            _with_nearest_cluster(shapes_df, centroids)
        ).take(n_clusters)
        centroids = sorted(row.mean_shape for row in cluster_means)
    return _with_nearest_cluster(shapes_df, centroids)


def compute_cluster_means(clustered_df: DataFrame) -> DataFrame:
    """Compute the series count and mean shape of each cluster."""
    mean_shape = F.array(*(F.avg(F.col("shape")[i]) for i in range(len(SHAPE_DAYS))))
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("series_count"), mean_shape.alias("mean_shape")
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return each series' cluster and Euclidean distance to its centroid. ``centroids_df`` has one row per cluster."""
    distance = F.sqrt(_squared_distance(F.col("mean_shape")))
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        *SERIES_KEYS, "quarters", "cluster_id", distance.alias("distance")
    )


def _squared_distance(centroid: Column) -> Column:
    return F.aggregate(
        F.zip_with("shape", centroid, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _with_nearest_cluster(
    shapes_df: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    candidates = F.transform(
        F.lit(centroids),
        lambda centroid, index: F.struct(
            _squared_distance(centroid), index.alias("id")
        ),
    )
    return shapes_df.withColumn("cluster_id", F.array_min(candidates)["id"])


def _merge_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[list[float]]:
    """Merge the few dozen fine-grained centroids using the best of several weighted k-means++ runs."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[:0]
        sampling_weights = weights.astype(float)
        while len(centroids) < n_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MERGE_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    runs = (run_kmeans() for _ in range(_MERGE_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    ).tolist()
