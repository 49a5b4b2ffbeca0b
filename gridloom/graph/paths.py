"""Shortest paths from every vertex of a large graph to a target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from gridloom.graph.edges import distinct_vertices
from gridloom.graph.relaxation import relax
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize


def max_in_degree_vertex(edges: DataFrame) -> DataFrame:
    """Return the vertex ``i`` with the highest in-degree (smallest ID on ties); empty if no edges."""
    in_degrees = edges.groupBy(col("j").alias("i")).count()
    return materialize(in_degrees.orderBy(desc("count"), "i").limit(1).select("i"))


def shortest_path_costs(weighted_edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each vertex's minimum ``path_cost`` to any target, or null if none is reachable."""
    distances = relax(weighted_edges, targets.select("i", lit(0.0).alias("value")))
    return (
        distinct_vertices(weighted_edges)
        .join(distances, "i", "left")
        .toDF("vertex_id", "path_cost")
    )


def shortest_path_hops(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each vertex's ``hops`` to the nearest target and the ``next_vertex`` on that path.

    Ties go to the smallest next vertex. Both columns are null if no target is reachable, and
    ``next_vertex`` is null for the targets themselves.
    """
    distances = relax(edges, targets.select("i", lit(0).cast("bigint").alias("value")))
    successor_distances = lookup_join(
        edges, distances.withColumnRenamed("i", "j"), ["j"]
    )
    next_hops = successor_distances.groupBy("i").agg(
        F.min(struct("value", "j"))["j"].alias("j")
    )
    return (
        distinct_vertices(edges)
        .join(distances, "i", "left")
        .join(next_hops, "i", "left")
        .select(
            col("i").alias("vertex_id"),
            col("value").cast("int").alias("hops"),
            when(col("value") > 0, col("j")).alias("next_vertex"),
        )
    )
