"""Modularity-based community detection, ignoring edge direction, as ``(vertex_id, cluster_id)``.

Each cluster's ID is its smallest vertex ID.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from gridloom import settings
from gridloom.functions.draws import random_bits, random_fraction
from gridloom.functions.numeric import coalesce_zero
from gridloom.graph.components import compose_labels, relabel_by_min_vertex
from gridloom.graph.edges import undirected_adjacency, drop_self_loops
from gridloom.graph.structure import join_endpoint_values
from gridloom.plans.iteration import pinned
from gridloom.plans.joins import KeySplit, lookup_join, split_skewed_keys
from gridloom.plans.workspace import (
    LoopCheckpoints,
    materialize,
    materialize_measured,
    scratch,
    tidy,
)

# A level has converged once an iteration moves at most this fraction of its vertices.
_CONVERGENCE_THRESHOLD = 0.05
_MOVE_FRACTION = 0.7
# Candidate scoring scales up to the default parallelism, but not below this many edges per task.
_MIN_EDGES_PER_TASK = 2**15
_CHOICE_SCHEMA = (
    "i bigint, degree bigint, label bigint, gain double, own bigint, tie bigint"
)


@tidy
def modularity_clusters(
    edges: DataFrame, seed: int, min_gain: float = 0.005
) -> DataFrame:
    """Cluster vertices with a parallel variant of the Louvain method (Blondel et al., 2008).

    Within a level, vertices move to the neighbouring cluster with the highest modularity gain,
    until few move or the number of moves stops decreasing. The clusters are then contracted into
    the vertices of the next level. Stops when a level improves modularity by less than ``min_gain``.
    """
    with scratch() as workspace:
        adjacency = materialize(undirected_adjacency(edges))
        labels = adjacency.select("i").distinct().withColumn("label", col("i"))
        total = adjacency.count()
        modularity, level = 0.0, 0
        while total:
            level_labels = _move_vertices(adjacency, total, seed + level)
            contracted = (
                join_endpoint_values(adjacency, level_labels)
                .groupBy("label_i", "label_j")
                .agg(F.sum("v"))
            )
            adjacency = materialize(contracted.toDF("i", "j", "v"))
            gain = _modularity(adjacency, total) - modularity
            if gain > 0 or level == 0:
                labels = (
                    materialize(compose_labels(labels, level_labels))
                    if level
                    else level_labels
                )
            workspace.keep_only(adjacency, labels)
            if gain < min_gain:
                break
            modularity, level = modularity + gain, level + 1
    return relabel_by_min_vertex(edges, labels).select(
        "vertex_id", col("component_id").alias("cluster_id")
    )


def _modularity(cluster_edges: DataFrame, total: int) -> float:
    """Compute the modularity of a contracted graph in which each vertex represents a cluster."""
    internal_weight = coalesce_zero(F.sum(when(col("i") == col("j"), col("v"))))
    terms = cluster_edges.groupBy("i").agg(
        (internal_weight / total - (F.sum("v") / total) ** 2).alias("share")
    )
    return terms.agg(F.sum("share")).first()[0]


def _move_vertices(adjacency: DataFrame, total: int, seed: int) -> DataFrame:
    """Run the local moving phase from singleton clusters to convergence and return ``(i, label)``."""
    degrees, graph_metrics = materialize_measured(
        adjacency.groupBy("i").agg(F.sum("v").alias("degree")), n_vertices=count("*")
    )
    assignments = degrees.withColumns({"label": col("i"), "volume": col("degree")})
    checkpoints = LoopCheckpoints()
    spark = adjacency.sparkSession
    n_edges = adjacency.count()
    skew_split = split_skewed_keys(adjacency, ["i"], n_edges)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_edges / _MIN_EDGES_PER_TASK)
    )
    n_partitions = parallelism * math.ceil(
        n_edges / parallelism / settings.GROUP_TASK_ROWS.get(spark)
    )
    with pinned(drop_self_loops(adjacency)) as matrix:
        min_moves = math.inf
        for step in itertools.count():
            if step:
                volumes = assignments.groupBy("label").agg(
                    F.sum("degree").alias("volume")
                )
                assignments = lookup_join(
                    assignments, volumes, ["label"], n_rows=graph_metrics["n_vertices"]
                )
            # Move only a random sample of the vertices, so that few simply swap clusters.
            may_move = random_fraction(seed, f"move-{step}", "i") < _MOVE_FRACTION
            candidates = matrix.attach(assignments.drop("degree")).where(may_move)
            assignments, move_metrics = checkpoints.save_measured(
                _best_clusters(
                    assignments, candidates, total, seed, skew_split, n_partitions
                ),
                n=count_if("has_moved"),
            )
            assignments = assignments.drop("has_moved")
            if (
                step
                and not _CONVERGENCE_THRESHOLD * graph_metrics["n_vertices"]
                < move_metrics["n"]
                < min_moves
            ):
                return materialize(assignments.select("i", "label"))
            min_moves = move_metrics["n"] if step else min_moves


def _best_clusters(
    assignments: DataFrame,
    candidates: DataFrame,
    total: int,
    seed: int,
    skew_split: KeySplit,
    n_partitions: int,
) -> DataFrame:
    """Select each vertex's current or candidate cluster with the highest modularity gain.

    Candidates are shuffled once, by vertex. Those of the skewed vertices in ``skew_split`` are
    salted by cluster across several partitions, whose best results are then merged.
    """
    candidate_rows = skew_split.deal(
        candidates.selectExpr("i", "label", "volume", "v", "0L AS own"), ["label"]
    )
    current_rows = skew_split.copy(
        assignments.selectExpr("i", "label", "volume", "0L AS v", "degree AS own")
    )
    choices = (
        candidate_rows.union(current_rows)
        .repartition(n_partitions, "i", *skew_split.columns)
        .drop(*skew_split.columns)
        .withColumn("tie", random_bits(seed, "tie", "label"))
        .mapInArrow(partial(_select_best_cluster_batches, total), _CHOICE_SCHEMA)
    )
    if skew_split.columns:
        sort_key = struct("gain", "own", "tie")
        best_aggs = (max_by(name, sort_key).alias(name) for name in ("label", "own"))
        choices = choices.groupBy("i", "degree").agg(*best_aggs)
    id_casts = {
        name: col(name).cast(assignments.schema["i"].dataType)
        for name in ("i", "label")
    }
    return choices.withColumns(id_casts).selectExpr(
        "i", "degree", "label", "own = 0 AS has_moved"
    )


def _select_best_cluster_batches(
    total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cluster with the highest ``(gain, own, tie)`` for each vertex in a partition."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    arrays = {name: np.asarray(table[name], np.int64) for name in table.column_names}
    (vertex_codes, vertex_ids), (label_codes, labels) = pd.factorize(
        arrays["i"]
    ), pd.factorize(arrays["label"])
    keys = vertex_codes * len(labels) + label_codes
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    weight = np.add.reduceat(arrays["v"][order], group_starts)
    own_degree = np.maximum.reduceat(arrays["own"][order], group_starts)

    candidate_idx = order[group_starts]
    vertex_codes = vertex_codes[candidate_idx]
    tiebreaker = arrays["tie"][candidate_idx]
    vertex_starts = np.flatnonzero(np.diff(vertex_codes, prepend=-1))
    degree = np.maximum.reduceat(own_degree, vertex_starts)
    gain = (
        weight / degree[vertex_codes]
        - (arrays["volume"][candidate_idx] - own_degree) / total
    )
    is_best = np.ones(len(candidate_idx), bool)
    for sort_key in (gain, own_degree, tiebreaker):
        vertex_max = np.maximum.reduceat(
            np.where(is_best, sort_key, sort_key.min()), vertex_starts
        )
        is_best &= sort_key == vertex_max[vertex_codes]
    best_idx = np.maximum.reduceat(
        np.arange(len(candidate_idx)) * is_best, vertex_starts
    )
    result = (
        vertex_ids,
        degree,
        arrays["label"][candidate_idx[best_idx]],
        gain[best_idx],
        own_degree[best_idx],
        tiebreaker[best_idx],
    )
    yield pa.record_batch(
        list(result), names=["i", "degree", "label", "gain", "own", "tie"]
    )
