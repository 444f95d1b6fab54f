"""Cluster grid cells into place types by their distribution of offense categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from blotter.functions.labels import CATEGORIES
from blotter.spatial.grid import CELL, FLAT_GRID
from blotter.storage.scratch import checkpoint

MIN_PROFILE_INCIDENTS = 10
NUM_PLACE_TYPES = 4

# k-means can produce an empty cluster. If it does, retry with a new seed, up to this many attempts in total.
MAX_STARTS = 10


def build_cell_profiles(
    facts: DataFrame, min_incidents: int = MIN_PROFILE_INCIDENTS
) -> DataFrame:
    """Return the category `shares`, in display order, for each cell with at least `min_incidents` incidents."""
    shares = (
        count_if(col("offense_category") == code) / count("*") for code in CATEGORIES
    )
    return (
        FLAT_GRID.with_cells(facts)
        .groupBy(*CELL)
        .agg(count("*").alias("incident_count"), array(*shares).alias("shares"))
        .filter(col("incident_count") >= min_incidents)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_PLACE_TYPES, seed: int = 0
) -> DataFrame:
    """Cluster profiles with k-means, adding `cluster_no` and the Euclidean `distance` to the cluster centroid.

    The number of clusters is reduced below `num_clusters` only if there are fewer distinct profiles.
    """
    profiles = checkpoint(profiles)
    num_clusters = len(profiles.select("shares").distinct().take(num_clusters))
    if num_clusters < 2:
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("shares"))
    clustered = _fit_kmeans(features, num_clusters, seed).transform(features)

    dimensions = range(len(CATEGORIES))
    shares, centroid = col("shares"), col("mean")
    centroids = clustered.groupBy("cluster_no").agg(
        array(*(avg(shares[i]) for i in dimensions)).alias("mean")
    )
    distance = sqrt(sum((shares[i] - centroid[i]) ** 2 for i in dimensions))
    return clustered.join(broadcast(centroids), "cluster_no").select(
        *profiles.columns, "cluster_no", distance.alias("distance")
    )


def _fit_kmeans(features: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster_no",
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
