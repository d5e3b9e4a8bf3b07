"""Cluster businesses by their normalized category embeddings."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    sqrt,
    transform,
    when,
    xxhash64,
)

from starcast.functions.ratings import SEED
from starcast.functions.vectors import elementwise_expr, distance, dot
from starcast.layout import EMBEDDING_SIZE
from starcast.runtime import repartition_deterministically, materialize, task_count

NUM_SEGMENTS = 20


def normalize_category_vectors(embeddings: DataFrame) -> DataFrame:
    """Replace `category_vector` with its unit vector, `direction`, or null for a zero vector."""
    norm = col("_length")
    unit_vector = when(norm > 0, transform("category_vector", lambda x: x / norm))
    return (
        embeddings.withColumn(
            "_length", sqrt(dot("category_vector", "category_vector"))
        )
        .withColumn("direction", unit_vector)
        .drop("_length", "category_vector")
    )


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector("direction"))


def _fit_kmeans(
    points: DataFrame, rows: int, kmeans: KMeans, tasks: int = 0
) -> KMeansModel:
    repartitioned = repartition_deterministically(
        points, tasks or task_count(rows), "business_id"
    )
    return kmeans.fit(_with_features(repartitioned).select("features"))


def fit_cell_centroids(points: DataFrame, count: int, seed: int = SEED) -> np.ndarray:
    """Fit up to `count` unit-length centroids that partition the points into search cells.

    Centroids are fitted on all points and returned in random order, so any prefix gives a
    coarser partitioning.
    """
    kmeans = KMeans(k=max(count, 2), initMode="random", maxIter=6, seed=seed)
    model = _fit_kmeans(points, points.count(), kmeans)
    centroids = np.array(model.clusterCenters())
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    unique_centroids = np.unique(centroids / np.where(norms > 0, norms, 1), axis=0)
    return np.random.default_rng(seed).permutation(unique_centroids)


def segment(
    embeddings: DataFrame,
    count: int = NUM_SEGMENTS,
    seed: int = SEED,
    size: int = EMBEDDING_SIZE,
    tasks: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Assign businesses to at most `count` clusters using k-means on normalized embeddings.

    Returns each business's `cluster` and `distance` from the centroid, both null when its
    `direction` is null, and each cluster's `centre` and `business_count`.
    """
    normalized = materialize(
        normalize_category_vectors(embeddings.select("business_id", "category_vector"))
    )
    points = normalized.filter("direction IS NOT NULL")
    # K-means fails unless at least two points differ by more than rounding error.
    rounded_hash = xxhash64(transform("direction", lambda x: floor(x * 1e6 + 0.5)))
    row_count, has_distinct_points = (
        points.select(rounded_hash.alias("h"))
        .selectExpr("count(*)", "min(h) < max(h)")
        .first()
    )
    if has_distinct_points and count > 1:
        kmeans = KMeans(
            k=count, maxIter=50, tol=1e-3, seed=seed, predictionCol="cluster"
        )
        assignments = _fit_kmeans(points, row_count, kmeans, tasks).transform(
            _with_features(points)
        )
    else:
        assignments = points.withColumn("cluster", lit(0))
    centroids = materialize(
        assignments.groupBy("cluster").agg(
            elementwise_expr("sum(direction[{i}]) / count(*)", size).alias("centre"),
            F.count("*").alias("business_count"),
        )
    )
    # Safe to broadcast: there are at most `count` centroids.
    assigned = assignments.join(broadcast(centroids), "cluster", "left").select(
        "business_id", "cluster", distance("direction", "centre").alias("distance")
    )
    unassigned = normalized.filter("direction IS NULL").select("business_id")
    return assigned.unionByName(unassigned, allowMissingColumns=True), centroids
