"""Balanced graph partitioning with a small edge cut.

Vertices are sorted by community and divided into equal ranges, which splits fewer communities than
there are shards. Balanced label propagation then moves vertices to their neighbours' shards while
the cut keeps improving, subject to each shard's capacity (based on Ugander and Backstrom, 2013).
"""

import itertools
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, least, lit, when

from gridloom.functions.draws import random_integer
from gridloom.functions.numeric import coalesce_zero, integer_divide
from gridloom.graph.edges import undirected_adjacency
from gridloom.graph.modularity import modularity_clusters
from gridloom.plans.iteration import PinnedMatrix, pinned
from gridloom.plans.ranking import with_global_row_number
from gridloom.plans.workspace import LoopCheckpoints, materialize, tidy

# Moves are ranked by gain, capped at this value, then by a random tiebreaker with as many buckets.
_NUM_GAIN_BUCKETS = 32


@tidy
def partition_vertices(
    edges: DataFrame,
    shards: int,
    slack_percent: int = 10,
    seed: int = 0,
    min_gain: float = 0.01,
) -> DataFrame:
    """Assign vertices to balanced shards and return ``(vertex_id, shard, degree, n_cut)``.

    ``degree`` counts a vertex's neighbours and ``n_cut`` those in other shards. Edge direction,
    duplicate edges and self-loops are ignored. Shard capacity is the mean shard size plus
    ``slack_percent``, rounded up. Iteration stops once two steps, one in each direction, reduce the
    edge cut by less than the fraction ``min_gain``. The best assignment found is returned.
    """
    if shards < 1 or slack_percent < 0 or min_gain < 0:
        raise ValueError(
            "shards must be at least 1, and slack_percent and min_gain not negative"
        )
    communities = materialize(modularity_clusters(edges, seed)).toDF("i", "community")
    numbered, n_vertices = with_global_row_number(
        communities, ["community", "i"], "place"
    )
    capacity = -(-(100 + slack_percent) * n_vertices // (100 * shards))
    initial_shard = integer_divide(col("place") * shards, max(n_vertices, 1))
    assignments = numbered.select("i", initial_shard.cast("int").alias("shard"))

    cut_sizes: list[int] = []
    checkpoints = LoopCheckpoints()
    with pinned(materialize(undirected_adjacency(edges))) as matrix:
        for step in itertools.count():
            scored_moves, metrics = checkpoints.save_measured(
                _score_moves(matrix, assignments, shards, step, seed),
                n_cut=coalesce_zero(F.sum("n_cut")),
            )
            cut_sizes.append(metrics["n_cut"])
            if cut_sizes[-1] == min(cut_sizes):
                best_assignments = checkpoints.hold().selectExpr(
                    "i AS vertex_id", "shard", "degree", "n_cut"
                )
            if cut_sizes[-1] == 0 or (
                step >= 2 and min(cut_sizes) >= (1 - min_gain) * min(cut_sizes[:-2])
            ):
                return best_assignments
            new_shard = when(
                _fits_target_capacity(scored_moves, shards, capacity), col("target")
            )
            assignments = scored_moves.select(
                "i", new_shard.otherwise(col("shard")).alias("shard")
            )


def _score_moves(
    matrix: PinnedMatrix, assignments: DataFrame, shards: int, step: int, seed: int
) -> DataFrame:
    """Add ``degree`` and ``n_cut``, plus the ``target`` and priority (``merit``) of improving moves.

    Each step moves only to higher shards or only to lower ones, so neighbours never swap shards.
    """
    neighbour_shards = matrix.attach(assignments).selectExpr("i", "shard", "1L AS n")
    shard_counts = (
        neighbour_shards.unionByName(
            assignments.withColumn("own", col("shard")), allowMissingColumns=True
        )
        .groupBy("i", "shard")
        .agg(coalesce_zero(F.sum("n")).alias("n"), F.max("own").alias("own"))
    )
    n_internal = F.sum(when(isnotnull("own"), col("n")))
    # Pack count and shard into one number to allow hash aggregation. A struct would need two sorts.
    target = (F.max(col("n") * shards + col("shard")) % shards).cast("int")
    gain = F.max("n") - n_internal
    may_move = (gain > 0) & ((target > F.max("own")) == bool(step % 2))
    tiebreaker = random_integer(seed, f"lot-{step}", _NUM_GAIN_BUCKETS, "i")
    priority = least(gain, lit(_NUM_GAIN_BUCKETS)) * _NUM_GAIN_BUCKETS + tiebreaker
    return shard_counts.groupBy("i").agg(
        F.max("own").alias("shard"),
        F.sum("n").alias("degree"),
        (F.sum("n") - n_internal).alias("n_cut"),
        when(may_move, target).alias("target"),
        when(may_move, priority).alias("merit"),
    )


def _fits_target_capacity(
    scored_moves: DataFrame, shards: int, capacity: int
) -> Column:
    """Return a predicate for the top-priority moves that fit their target even if no vertex leaves it."""
    shard_demand = scored_moves.selectExpr(
        "stack(2, target, merit, shard, NULL) AS (shard, merit)"
    )
    counts = (
        shard_demand.dropna(subset="shard").groupBy("shard", "merit").count().collect()
    )
    load = Counter(
        {shard: count for shard, priority, count in counts if priority is None}
    )
    priority_cutoffs = [0] * shards
    for priority, shard, count in sorted(
        ((p, s, n) for s, p, n in counts if p), reverse=True
    ):
        load[shard] += count
        if load[shard] > capacity:
            priority_cutoffs[shard] = max(priority_cutoffs[shard], priority)
    return col("merit") > get(lit(priority_cutoffs), "target")
