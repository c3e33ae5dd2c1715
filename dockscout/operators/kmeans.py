"""Weighted k-means with verified convergence.

Points have ``features`` (an array of doubles) and a ``weight``. MLlib fits the initial centers, possibly on a coarse
aggregate of the points. Exact Lloyd iterations over all points then run until each center is the mean of its cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.operators.frames import with_columns_evaluated_once
from dockscout.settings import compute_task_count
from dockscout.storage import materialize

Center = tuple[float, ...]
_SEED = 1


class Cluster(NamedTuple):
    """A cluster center with the total weight, weighted sum of squared distances and weighted mean of its points."""

    center: Center
    weight: int
    cost: float
    mean: Center


def fit_initial_centers(points: DataFrame, k: int, tolerance: float) -> list[Center]:
    """Fit up to ``k`` centers with MLlib. The points are sorted first so that the result is reproducible."""
    points = materialize(
        points.groupBy("features").agg(F.sum("weight").alias("weight"))
    )
    point_count = points.count()
    if point_count <= k:
        return [tuple(row.features) for row in points.collect()]
    sorted_df = points.repartition(
        compute_task_count(points.sparkSession, point_count), "features"
    ).sortWithinPartitions("features")
    vectors_df = sorted_df.withColumn("features", array_to_vector(F.col("features")))
    # MLlib fails if initialization picks fewer than k distinct points, which only random initialization rules out.
    model = KMeans(
        k=k,
        weightCol="weight",
        initMode="random",
        maxIter=100,
        tol=tolerance,
        seed=_SEED,
    ).fit(vectors_df)
    return [tuple(center.tolist()) for center in model.clusterCenters()]


def refine_centers(
    points: DataFrame, centers: Sequence[Center], k: int, tolerance: float
) -> list[Cluster]:
    """Run Lloyd's algorithm until there are ``k`` non-empty clusters, each centered within ``tolerance`` of its mean.

    With at most ``k`` distinct points, each becomes its own cluster. The cost never exceeds that of the initial
    ``centers``. Clusters are returned sorted by center.
    """
    while True:
        clusters = compute_cluster_stats(points, centers)
        if len(clusters) == k and all(
            math.dist(cluster.center, cluster.mean) <= tolerance for cluster in clusters
        ):
            return clusters
        centers = [cluster.mean for cluster in clusters]
        if len(centers) < k:
            distinct_df = points.select("features").distinct()
            first_points = [
                tuple(row.features)
                for row in distinct_df.orderBy("features").take(k + 1)
            ]
            if len(first_points) <= k:
                return compute_cluster_stats(points, first_points)
            centers = centers or first_points[:1]
            farthest_df = assign_clusters(distinct_df, centers).orderBy(
                F.desc("squared_distance"), "features"
            )
            centers += [
                tuple(row.features) for row in farthest_df.take(k - len(centers))
            ]


def compute_cluster_stats(
    points: DataFrame, centers: Sequence[Center]
) -> list[Cluster]:
    """Compute the weight, cost and mean of each cluster in one pass over the points. Empty clusters are omitted."""
    if not centers:
        return []
    centers = sorted(set(centers))
    means_sql = ", ".join(
        f"sum(weight * features[{axis}]) / sum(weight)"
        for axis in range(len(centers[0]))
    )
    by_cluster = assign_clusters(points, centers).groupBy("cluster")
    rows = by_cluster.agg(
        F.sum("weight"),
        F.expr("sum(weight * squared_distance)"),
        F.expr(f"array({means_sql})"),
    ).collect()
    return [
        Cluster(centers[index], weight, cost, tuple(mean))
        for index, weight, cost, mean in sorted(rows)
    ]


def assign_clusters(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add ``cluster``, the index of the nearest center (lowest index on ties), and the ``squared_distance`` to it."""
    axes = {
        f"_axis_{i}": F.expr(f"coalesce(features[{i}], 0)")
        for i in range(max(map(len, centers), default=1))
    }
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({coord!r}d), 2)" for axis, coord in zip(axes, center)
        )
        for center in centers
    )
    distances = F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")
    return with_columns_evaluated_once(
        with_columns_evaluated_once(points, **axes), _distances=distances
    ).selectExpr(
        *points.columns,
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
        "array_min(_distances) AS squared_distance",
    )
