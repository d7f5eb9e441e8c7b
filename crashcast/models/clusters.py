"""K-means clustering of 2D points."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from crashcast.functions.sql import number
from crashcast.models.blocks import shuffle_deterministically
from crashcast.schema import SEED
from crashcast.workspace import materialize

Centroids = list[tuple[float, float]]

# The fit has converged when every centroid is within this distance of its cluster mean.
TOLERANCE = 1e-3
_MAX_PASSES = 100


def nearest_centroid(x_col: str, y_col: str, centroids: Centroids) -> Column:
    """Return the nearest centroid as a struct of ``squared_distance``, ``cluster``, ``x`` and ``y``."""

    def candidate_sql(cluster_id: int, centroid_x: str, centroid_y: str) -> str:
        squared_distance = f"({x_col} - {centroid_x}) * ({x_col} - {centroid_x}) + ({y_col} - {centroid_y}) * ({y_col} - {centroid_y})"
        return f"struct({squared_distance} AS squared_distance, {cluster_id} AS cluster, {centroid_x} AS x, {centroid_y} AS y)"

    candidates = (
        candidate_sql(i, *map(number, centroid))
        for i, centroid in enumerate(centroids or [(0.0, 0.0)])
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def fit_centroids(
    df: DataFrame, x_col: str, y_col: str, k: int, seed: int = SEED
) -> Centroids:
    """Return the sorted centroids of ``k`` non-empty clusters, or the distinct points if there are at most ``k``.

    Duplicate points are aggregated and weighted by their count. MLlib may return fewer than ``k`` centroids
    or leave a cluster empty; those centroids are reinitialized at the point farthest from its nearest centroid.
    """
    points_df = materialize(
        df.groupBy(col(x_col).alias("x"), col(y_col).alias("y")).count()
    )
    n_points = points_df.count()
    if n_points <= k:
        return sorted((point.x, point.y) for point in points_df.collect())

    train_df = shuffle_deterministically(
        points_df, ["x", "y"], n_points, seed
    ).withColumn("features", array_to_vector(array("x", "y")))
    model = KMeans(
        k=k,
        seed=seed,
        weightCol="count",
        initSteps=3,
        tol=TOLERANCE,
        maxIter=_MAX_PASSES,
    ).fit(train_df)
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    for _ in range(_MAX_PASSES):
        clusters = (
            points_df.withColumn("nearest", nearest_centroid("x", "y", centroids))
            .groupBy("nearest.cluster")
            .agg(
                expr(
                    "struct(sum(count * x) / sum(count), sum(count * y) / sum(count)) AS mean"
                ),
                expr("max(struct(nearest.squared_distance, x, y)) AS farthest"),
            )
            .collect()
        )
        if len(clusters) == k and all(
            math.dist(c.mean, centroids[c.cluster]) <= TOLERANCE for c in clusters
        ):
            return centroids
        reinitialized = (
            [max(tuple(c.farthest) for c in clusters)[1:]] if len(clusters) < k else []
        )
        centroids = sorted([tuple(c.mean) for c in clusters] + reinitialized)
    raise RuntimeError(f"The {k} centres have not settled after {_MAX_PASSES} passes")
