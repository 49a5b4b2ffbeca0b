"""All-pairs algorithms applied to every graph in a collection.

``edges`` is ``(graph_id, i, j)`` and ``graphs`` is ``(graph_id, n_vertices)``. A graph within the
dense size limit is processed as a small NumPy array in a single task. Larger graphs are distributed
across the cluster and use sparse matrix products, which give the same results.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    min_by,
    when,
)

from gridloom import settings
from gridloom.functions.numeric import coalesce_zero
from gridloom.graph.edges import adjacency_shapes, drop_self_loops
from gridloom.operators.algebra import matmul, product_terms
from gridloom.operators.cells import transpose
from gridloom.plans.grids import cell_grid
from gridloom.plans.joins import lookup_join, choose_num_partitions
from gridloom.plans.workspace import materialize, materialize_measured, scratch

_GROUP_KEYS = ["graph_id"]


def transitive_closure(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return ``(graph_id, i, j, hops)`` for all ``i != j`` with a path from ``i`` to ``j``."""
    distances = _apply_per_graph(
        edges, graphs, _dense_distances, lambda df, _: _sparse_distances(df)
    )
    return distances.select("graph_id", "i", "j", col("v").cast("int").alias("hops"))


def graph_diameter(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return each graph's unreachable pair count, diameter and mean distance.

    The diameter is null if any pair is unreachable.
    """

    def dense_histogram(adjacent: np.ndarray) -> np.ndarray:
        hops = _dense_distances(adjacent).astype(np.int64)
        return np.bincount(hops[hops > 0])[None].astype(np.float64)

    def sparse_histogram(large_edges: DataFrame, _: DataFrame) -> DataFrame:
        counts = _sparse_distances(large_edges).groupBy("graph_id", "v").count()
        return counts.selectExpr(
            "graph_id", "0L AS i", "bigint(v) AS j", "double(count) AS v"
        )

    # Each graph's task emits only a histogram of its distances: v pairs are j hops apart.
    distance_stats = (
        _apply_per_graph(edges, graphs, dense_histogram, sparse_histogram)
        .groupBy("graph_id")
        .agg(
            F.sum(col("v").cast("bigint")).alias("n_pairs"),
            F.max("j").cast("int").alias("longest"),
            (F.sum(col("j") * col("v")) / F.sum("v")).alias("mean_hops"),
        )
    )
    n = greatest("n_vertices", lit(0))
    n_unreachable = n * (n - 1) - coalesce_zero("n_pairs")
    return graphs.join(distance_stats, "graph_id", "left").select(
        "graph_id",
        n_unreachable.alias("n_unreachable"),
        when(n_unreachable == 0, coalesce_zero("longest")).alias("diameter"),
        "mean_hops",
    )


def transition_matrix_power(
    edges: DataFrame, graphs: DataFrame, steps: int
) -> DataFrame:
    """Return the non-zero ``steps``-step transition probabilities as ``(graph_id, i, j, v)``.

    ``v`` is the probability that a random walk from ``i`` ends at ``j``. Each step follows an
    out-edge chosen uniformly at random; vertices without out-edges are absorbing.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")

    def dense_power(adjacent: np.ndarray) -> np.ndarray:
        transitions = adjacent | np.diag(~adjacent.any(axis=1))
        return np.linalg.matrix_power(
            transitions / transitions.sum(axis=1, keepdims=True), steps
        )

    def sparse_power(large_edges: DataFrame, large_graphs: DataFrame) -> DataFrame:
        power = transitions = materialize(_transition_matrix(large_edges, large_graphs))
        with scratch() as tables:
            for _ in range(steps - 1):
                power = materialize(matmul(power, transitions, _GROUP_KEYS))
                tables.keep_only(power)
        return power

    return _apply_per_graph(edges, graphs, dense_power, sparse_power)


def betweenness(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Compute betweenness centrality as ``(graph_id, vertex_id, betweenness)``.

    Each ordered pair of other vertices contributes the fraction of its unweighted shortest paths
    that pass through the vertex. Paths are counted by breadth-first search from all sources at
    once, then dependencies are accumulated backwards level by level (Brandes, 2001).
    """
    scores = _apply_per_graph(
        edges, graphs, _dense_betweenness, lambda df, _: _sparse_betweenness(df)
    )
    all_scores = (
        _all_vertices(graphs).withColumn("v", lit(0.0)).unionByName(scores.drop("j"))
    )
    totals = all_scores.groupBy(*_GROUP_KEYS, "i").agg(F.sum("v"))
    return totals.toDF(*_GROUP_KEYS, "vertex_id", "betweenness")


def _apply_per_graph(
    edges: DataFrame,
    graphs: DataFrame,
    dense_fn: Callable[[np.ndarray], np.ndarray],
    sparse_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``dense_fn`` to small graphs and ``sparse_fn`` to large ones; return non-zero cells."""
    max_dense_vertices = settings.DENSE_VERTICES.get(graphs.sparkSession)
    sizes = graphs.select("graph_id", "n_vertices")
    small_graphs = sizes.filter(col("n_vertices").between(1, max_dense_vertices))
    large_graphs = sizes.filter(col("n_vertices") > max_dense_vertices)
    cells = _apply_dense(edges, small_graphs, dense_fn)
    if large_graphs.isEmpty():
        return cells
    large_edges = materialize(
        lookup_join(
            edges.select(*_GROUP_KEYS, "i", "j"), large_graphs, _GROUP_KEYS, "left_semi"
        )
    )
    return cells.unionByName(sparse_fn(large_edges, large_graphs))


def _apply_dense(
    edges: DataFrame, sizes: DataFrame, dense_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for graph_id, n, positions in zip(*batch.to_pydict().values()):
                adjacent = np.zeros((n, n), dtype=bool)
                adjacent.flat[positions] = True
                result = dense_fn(adjacent)
                i, j = np.nonzero(result)
                graph_ids = np.full(len(i), graph_id, dtype=np.int64)
                yield pa.record_batch(
                    {"graph_id": graph_ids, "i": i, "j": j, "v": result[i, j]}
                )

    graph_rows = lookup_join(edges, sizes, _GROUP_KEYS).unionByName(
        sizes, allowMissingColumns=True
    )
    repartitioned = graph_rows.repartition(choose_num_partitions(edges), "graph_id")
    positions = collect_list(col("i") * col("n_vertices") + col("j"))
    grouped = repartitioned.groupBy("graph_id", "n_vertices").agg(
        positions.alias("positions")
    )
    return grouped.mapInArrow(
        process_batches, "graph_id bigint, i bigint, j bigint, v double"
    )


def _dense_distances(adjacent: np.ndarray) -> np.ndarray:
    """Compute Floyd-Warshall distances, with 0 on the diagonal and for unreachable pairs."""
    n = len(adjacent)
    hops = np.where(adjacent, 1, n).astype(np.int32)
    np.fill_diagonal(hops, 0)
    for k in range(n):
        np.minimum(hops, hops[:, k, None] + hops[k], out=hops)
    return np.where(hops < n, hops, 0.0)


def _sparse_distances(edges: DataFrame) -> DataFrame:
    """Compute all-pairs distances by breadth-first search from all vertices at once.

    Each iteration extends the frontier by known paths of up to ``stride`` hops. The stride doubles
    while the frontier is small, as on path and cycle graphs, and is one hop while it is large.
    """
    distances = drop_self_loops(edges).withColumn("v", lit(1.0))
    n_edges = frontier_size = distances.count()
    depth = stride = 1
    with scratch() as tables:
        while frontier_size:
            stride = min(2 * stride, depth) if frontier_size <= n_edges else 1
            frontier, extensions = distances.filter(
                col("v") == depth
            ), distances.filter(col("v") <= stride)
            candidates = product_terms(frontier, extensions, _GROUP_KEYS).withColumn(
                "v", col("a") + col("b")
            )
            merged = drop_self_loops(
                distances.union(candidates.select(distances.columns))
            )
            depth += stride
            distances, metrics = materialize_measured(
                merged.groupBy(*_GROUP_KEYS, "i", "j").agg(F.min("v").alias("v")),
                n_deepest=count_if(col("v") == depth),
            )
            frontier_size = metrics["n_deepest"]
            tables.keep_only(distances)
    return distances


def _dense_betweenness(adjacent: np.ndarray) -> np.ndarray:
    """Return a column vector of each vertex's dependency scores, summed over all sources."""
    hops = _dense_distances(adjacent)
    links = adjacent.astype(float)
    n_paths = links * (hops == 1)
    dependency = np.zeros_like(links)
    for depth in range(2, int(hops.max()) + 1):
        n_paths += (n_paths * (hops == depth - 1)) @ links * (hops == depth)
    for depth in range(int(hops.max()), 1, -1):
        per_path = (hops == depth) * (1 + dependency) / np.maximum(n_paths, 1)
        dependency += per_path @ links.T * n_paths * (hops == depth - 1)
    return dependency.sum(axis=0)[:, None]


def _sparse_betweenness(edges: DataFrame) -> DataFrame:
    """Compute betweenness as matrix cells, using two sparse products per BFS level."""
    pair_keys = [*_GROUP_KEYS, "i", "j"]
    links = drop_self_loops(edges).withColumn("v", lit(1.0))
    paths = links.withColumn("hops", lit(1))
    depth = 1
    with scratch() as tables:
        while True:
            candidates = drop_self_loops(
                matmul(paths.filter(col("hops") == depth), links, _GROUP_KEYS)
            )
            grouped = paths.unionByName(
                candidates.withColumn("hops", lit(depth + 1))
            ).groupBy(*pair_keys)
            paths, metrics = materialize_measured(
                grouped.agg(
                    min_by("v", "hops").alias("v"), F.min("hops").alias("hops")
                ),
                depth=coalesce_zero(F.max("hops")),
                most=coalesce_zero(F.max("v")),
            )
            tables.keep_only(paths)
            if math.isinf(metrics["most"]):
                raise OverflowError(
                    "two vertices have more shortest paths than a double can count"
                )
            if metrics["depth"] <= depth:
                break
            depth += 1

        totals = propagated = links.limit(0)
        for hops in range(depth, 0, -1):
            layer = paths.filter(col("hops") == hops).withColumnRenamed("v", "n_paths")
            layer = materialize(
                layer.join(propagated, pair_keys, "left").fillna(0.0, "v")
            )
            dependencies = layer.selectExpr(
                *_GROUP_KEYS, "j AS i", "0L AS j", "n_paths * v AS v"
            )
            totals = (
                totals.unionByName(dependencies)
                .groupBy(*pair_keys)
                .agg(F.sum("v").alias("v"))
            )
            totals = materialize(totals)
            tables.keep_only(paths, layer, totals)
            if hops > 1:
                per_path = layer.selectExpr(*pair_keys, "v + 1 / n_paths AS v")
                propagated = matmul(per_path, transpose(links), _GROUP_KEYS)
        tables.keep_only(totals)
    return totals


def _all_vertices(graphs: DataFrame) -> DataFrame:
    vector_shapes = adjacency_shapes(graphs).withColumn("n_cols", lit(1))
    return cell_grid(graphs.sparkSession, vector_shapes, _GROUP_KEYS).drop("j")


def _transition_matrix(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    keys = [*_GROUP_KEYS, "i"]
    degrees = edges.groupBy(*keys).count()
    transitions = lookup_join(edges, degrees, keys).select(
        *keys, "j", (1 / col("count")).alias("v")
    )
    sinks = _all_vertices(graphs).join(degrees, keys, "left_anti")
    return transitions.union(sinks.select(*keys, col("i").alias("j"), lit(1.0)))
