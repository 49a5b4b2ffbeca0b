"""A hierarchical inverted file (IVF) index whose lists stay short as the table grows.

Every vector is assigned to the *list* of its nearest centroid. The top-level centroids are fitted
on a bounded sample. Oversized lists are split recursively, each by centroids that an executor task
fits on a sample of that list. A vector is routed to its nearest lists by descending this tree.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, least, lit, size, xxhash64

from gridloom.functions.draws import random_bits, random_fraction
from gridloom.llm.buffers import Batches, to_padded_matrix
from gridloom.llm.tables import attach, repartition_if_small, store, store_with_count
from gridloom.llm.tiling import TileInput, compare_in_tiles
from gridloom.plans.ranking import top_per_group

# Number of point-to-centroid distances computed per batch.
_PAIRS_PER_BATCH = 2**21
_SAMPLES_PER_LIST = 16
_MAX_BRANCHES = 256
_ROUTED_PER_TILE = 2**16
_CALIBRATION_QUERIES = 512
# K-means has converged once an iteration reduces the error by less than this fraction.
_TOLERANCE = 1e-3
_PROBE_SCHEMA = "vec_id bigint, list bigint, gap double, place int"


@dataclass(frozen=True)
class Rotation:
    """Mean-centring and a random rotation, after padding or truncating to the most common width."""

    mean: np.ndarray
    matrix: np.ndarray

    def apply(self, vectors: pa.Array) -> np.ndarray:
        width = len(self.mean)
        return (
            to_padded_matrix(pc.list_slice(vectors, 0, width), width) - self.mean
        ) @ self.matrix


@dataclass(frozen=True)
class ListTree:
    """The rotated top-level ``centroids``, and one table in ``splits`` for each deeper level.

    Each split table has one row per child list: its parent ``list``, its own id as ``vec_id``,
    and its ``centroid``.
    """

    rotation: Rotation
    centroids: np.ndarray
    splits: tuple[DataFrame, ...] = ()

    def route(self, vectors: DataFrame, n_probes: int) -> DataFrame:
        """Return ``(vec_id, list, gap, place)`` for the ``n_probes`` nearest lists found per vector."""
        rotation = self.rotation
        centroids = self.centroids

        def route_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield _nearest_lists(
                    batch, rotation, centroids, np.arange(len(centroids)), n_probes
                )

        probes = store(
            repartition_if_small(vectors, "vec_id").mapInArrow(
                route_batches, _PROBE_SCHEMA
            )
        )
        for split in self.splits:
            probes = _refine_probes(probes, vectors, rotation, split, n_probes)
        return probes


def fit_tree(
    vectors: DataFrame, sample_values: int, recall: float, seed: int
) -> tuple[ListTree, int]:
    """Fit about ``sqrt(n)`` top-level lists, and the probe count to reach ``recall`` on a sample."""
    width_counts = vectors.groupBy(size("vector").alias("width")).count()
    width, n_vectors = width_counts.orderBy(desc("count"), "width").first() or (1, 0)
    eligible_ids = vectors.filter(size("vector") == width).select("vec_id")
    sampled_ids = eligible_ids.orderBy(random_bits(seed, "sample", "vec_id")).limit(
        sample_values // width or 1
    )
    sample = vectors.join(broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")
    sample = sample["vector"].combine_chunks()
    rng = np.random.default_rng(seed)
    matrix = np.linalg.qr(rng.normal(size=(width, width))).Q
    if len(sample) < 2 * _SAMPLES_PER_LIST:
        return ListTree(Rotation(np.zeros(width), matrix), np.zeros((1, width))), 1

    rotation = Rotation(to_padded_matrix(sample).mean(axis=0), matrix)
    points = rng.permutation(rotation.apply(sample))
    centroids = _kmeans(
        points, min(math.isqrt(n_vectors), len(points) // _SAMPLES_PER_LIST)
    )
    queries = points[-_CALIBRATION_QUERIES:]
    assignments = _k_nearest(points, centroids, 1)[0][:, 0]
    probe_ranks = _k_nearest(queries, centroids, len(centroids))[0].argsort(axis=1)
    required_ranks = np.take_along_axis(
        probe_ranks, assignments[_k_nearest(queries, points, 11)[0][:, 1:]], axis=1
    )
    return (
        ListTree(rotation, centroids),
        math.ceil(np.quantile(required_ranks, recall)) + 1,
    )


def grow_tree(
    tree: ListTree, vectors: DataFrame, max_list_rows: int, seed: int
) -> tuple[ListTree, DataFrame]:
    """Split lists until only duplicates exceed ``max_list_rows``; return the tree and assignments."""
    assignments, n_lists = tree.route(vectors, 1), 0
    while True:
        list_sizes = store_with_count(assignments.groupBy("list").count())
        oversized = store_with_count(
            list_sizes.rows.filter(col("count") > max_list_rows)
        )
        if oversized.n_rows == 0 or list_sizes.n_rows == n_lists:
            return tree, assignments.select("vec_id", "list")
        n_branches = least(ceil(2 * col("count") / max_list_rows), lit(_MAX_BRANCHES))
        sample_key = random_fraction(seed, f"split-{len(tree.splits)}", "vec_id") * col(
            "count"
        )
        members = attach(assignments, oversized, ["list"]).withColumn(
            "n_branches", n_branches
        )
        sample = members.withColumn("draw", sample_key).filter(
            f"draw < {_SAMPLES_PER_LIST} * n_branches"
        )
        split = _fit_branches(sample.join(vectors, "vec_id"), tree.rotation)
        assignments = _refine_probes(assignments, vectors, tree.rotation, split, 1)
        tree = replace(tree, splits=(*tree.splits, split))
        n_lists = list_sizes.n_rows


def _fit_branches(samples: DataFrame, rotation: Rotation) -> DataFrame:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = rotation.apply(sample.sort_by("draw")["vector"].combine_chunks())
        distinct_points = points[
            np.sort(np.unique(points, axis=0, return_index=True)[1])
        ]
        centroids = _kmeans(distinct_points, sample["n_branches"][0].as_py())
        columns = (
            sample["list"][: len(centroids)],
            np.arange(len(centroids)),
            list(centroids),
        )
        return pa.table(list(columns), ["list", "branch", "centroid"])

    schema = "list bigint, branch bigint, centroid array<double>"
    branches = samples.groupBy("list").applyInArrow(fit_centroids, schema)
    return store(
        branches.select("list", xxhash64("list", "branch").alias("vec_id"), "centroid")
    )


def _refine_probes(
    probes: DataFrame,
    vectors: DataFrame,
    rotation: Rotation,
    split: DataFrame,
    n_probes: int,
) -> DataFrame:
    """Replace each probed list that was split with its branches; keep the ``n_probes`` nearest."""

    def route_to_branches(branches: pa.RecordBatch, batches: Batches) -> Batches:
        centroids = to_padded_matrix(branches["centroid"])
        list_ids = branches["vec_id"].to_numpy()
        for batch in batches:
            yield _nearest_lists(batch, rotation, centroids, list_ids, n_probes)

    parents = store_with_count(split.select("list").distinct())
    vectors_to_route = attach(probes.select("vec_id", "list"), parents, ["list"]).join(
        vectors, "vec_id"
    )
    tile_inputs = TileInput(split, _MAX_BRANCHES), TileInput(
        vectors_to_route, _ROUTED_PER_TILE
    )
    branch_probes = compare_in_tiles(
        *tile_inputs, ["list"], route_to_branches, _PROBE_SCHEMA
    )
    all_probes = branch_probes.unionByName(
        attach(probes, parents, ["list"], "left_anti")
    )
    return store(
        top_per_group(all_probes, ["vec_id"], [col("gap"), col("list")], n_probes)
    )


def _nearest_lists(
    batch: pa.RecordBatch,
    rotation: Rotation,
    centroids: np.ndarray,
    list_ids: np.ndarray,
    n_probes: int,
) -> pa.RecordBatch:
    nearest, sq_distances = _k_nearest(
        rotation.apply(batch["vector"]), centroids, n_probes
    )
    ids = batch["vec_id"].to_numpy().repeat(nearest.shape[1])
    ranks = np.tile(np.arange(1, nearest.shape[1] + 1, dtype=np.int32), len(batch))
    columns = [ids, list_ids[nearest.ravel()], sq_distances.ravel(), ranks]
    return pa.record_batch(columns, ["vec_id", "list", "gap", "place"])


def _k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of the ``k`` nearest targets for each point."""
    target_sq_norms = np.square(targets).sum(axis=1)
    batch_size = max(1, _PAIRS_PER_BATCH // len(targets))
    shape = len(points), min(k, len(targets))
    nearest = np.empty(shape, np.int32)
    distances = np.empty(shape)
    for start in range(0, len(points), batch_size):
        batch_slice = slice(start, start + batch_size)
        relative_distances = target_sq_norms - 2 * points[batch_slice] @ targets.T
        ranked = (
            relative_distances.argmin(axis=1)[:, None]
            if k == 1
            else relative_distances.argsort(axis=1, stable=True)
        )
        nearest[batch_slice] = ranked[:, :k]
        distances[batch_slice] = np.take_along_axis(
            relative_distances, nearest[batch_slice], axis=1
        )
    return nearest, distances + np.square(points).sum(axis=1, keepdims=True)


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, initialized from the first ``k`` of the pre-shuffled points."""
    centroids, error = points[:k].copy(), math.inf
    while True:
        assignments = _k_nearest(points, centroids, 1)[0][:, 0]
        error, previous_error = np.square(points - centroids[assignments]).sum(), error
        if not error < previous_error * (1 - _TOLERANCE):
            return centroids
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
