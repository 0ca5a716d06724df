"""Cluster products by nutrient profile, regardless of their assigned category."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.runtime import materialize

PROFILE_NUTRIENTS = (
    "fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
)


def cluster_points(
    df: DataFrame, key_col: str, point_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Fit up to `k` clusters and return each row's `cluster_id`, `cluster_size` and `squared_distance` to its centroid.

    Centroids are recomputed after the final assignment, because the k-means model's own lag one iteration behind.
    """
    points = materialize(df.select(key_col, point_col)).withColumn(
        "features", array_to_vector(point_col)
    )
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", F.lit(0))
    else:
        # The block solver fails when initialization finds fewer than k distinct points.
        kmeans = KMeans(
            k=k, seed=seed, maxIter=12, solver="row", predictionCol="cluster_id"
        )
        assignments = kmeans.fit(points).transform(points)
    cluster_stats = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    diffs = F.zip_with(point_col, "mean", lambda value, mean: value - mean)
    squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    broadcast_stats = F.broadcast(materialize(cluster_stats))  # At most k rows.
    return assignments.join(broadcast_stats, "cluster_id").select(
        key_col,
        "cluster_id",
        "cluster_size",
        squared_distance.alias("squared_distance"),
    )


def nutrient_clusters(products: DataFrame, k: int = 8) -> DataFrame:
    """Cluster the products whose fat, carbohydrates, sugar, protein and salt are all between 0 and 100 g."""
    valid_products = products.filter(
        reduce(and_, (F.col(name).between(0, 100) for name in PROFILE_NUTRIENTS))
    )
    return cluster_points(
        valid_products.withColumn("profile", F.array(*PROFILE_NUTRIENTS)),
        "product_code",
        "profile",
        k,
    )
