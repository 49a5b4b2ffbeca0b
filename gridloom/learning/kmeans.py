"""K-means clustering of dense rows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count, lit, sqrt

from gridloom.functions.arrays import to_numpy
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize, materialize_measured

_INITIAL_STEPS = 16


class Clustering(NamedTuple):
    """Cluster assignments and centroids.

    ``members`` has columns ``(i, cluster_id, distance)``; ``means`` has ``(cluster_id, size, mean)``.
    """

    members: DataFrame
    means: DataFrame


def kmeans_rows(
    rows: DataFrame,
    n_features: int,
    k: int,
    seed: int,
    tolerance: float = 0.01,
    max_steps: int = 1000,
) -> Clustering:
    """Assign the rows ``(i, vals)`` to at most ``k`` clusters using Lloyd's algorithm.

    The iteration limit doubles until the fraction of rows closer to another centroid than to their
    own is at most ``tolerance``. Raises ``RuntimeError`` if ``max_steps`` iterations are not enough.
    """
    rows, metrics = materialize_measured(rows.select("i", "vals"), n_rows=count("*"))
    centroid = array(*(avg(col("vals")[c]) for c in range(n_features)))
    n_steps = min(_INITIAL_STEPS, max_steps)
    while True:
        assignments = _assign_clusters(
            rows, k if metrics["n_rows"] else 1, seed, n_steps
        )
        centroids_df = materialize(
            assignments.groupBy("cluster_id").agg(
                count("*").alias("size"), centroid.alias("mean")
            )
        )
        if (
            _count_misassigned(assignments, centroids_df)
            <= tolerance * metrics["n_rows"]
        ):
            break
        if n_steps == max_steps:
            raise RuntimeError(f"the clusters did not settle in {max_steps} steps")
        n_steps = min(2 * n_steps, max_steps)

    distance = sqrt(
        sum((col("vals")[c] - col("mean")[c]) ** 2 for c in range(n_features))
    )
    members = lookup_join(assignments, centroids_df, ["cluster_id"])
    return Clustering(
        members.select("i", "cluster_id", distance.alias("distance")), centroids_df
    )


def _assign_clusters(rows: DataFrame, k: int, seed: int, n_steps: int) -> DataFrame:
    if k == 1:
        return rows.withColumn("cluster_id", lit(0))
    features_df = rows.withColumn("features", array_to_vector("vals"))
    # The default block solver fails when there are fewer distinct rows than clusters.
    estimator = KMeans(
        k=k,
        seed=seed,
        maxIter=n_steps,
        tol=0.0,
        solver="row",
        predictionCol="cluster_id",
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def _count_misassigned(assignments: DataFrame, centroids_df: DataFrame) -> int:
    """Count the rows that are closer to another cluster's centroid than to their own."""
    centroids = {
        row.cluster_id: np.array(row["mean"]) for row in centroids_df.collect()
    }

    @arrow_udf("boolean")
    def is_misassigned(vals: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        points = to_numpy(vals)
        sq_distances = np.full((len(vals), max(centroids) + 1), np.inf)
        for cluster_id, centroid in centroids.items():
            sq_distances[:, cluster_id] = np.square(points - centroid).sum(axis=1)
        return pa.array(
            sq_distances.min(axis=1)
            < sq_distances[np.arange(len(vals)), cluster_ids.to_numpy()]
        )

    return assignments.filter(is_misassigned("vals", "cluster_id")).count()
