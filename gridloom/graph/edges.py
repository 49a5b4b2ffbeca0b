"""Build adjacency matrices from edge lists and edge events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, stack, when

from gridloom.functions.numeric import is_finite
from gridloom.operators.algebra import require_shape
from gridloom.schemas import Keys


def edge_quarantine_reason() -> Column:
    """Return the quarantine reason for an event ``(src, dst)``; null if both endpoints are valid."""
    return when(_has_valid_endpoints(), None).otherwise("bad_vertex")


def select_valid_edges(edge_events: DataFrame) -> DataFrame:
    """Keep events with two valid endpoints, renaming ``src`` and ``dst`` to ``i`` and ``j``."""
    return edge_events.filter(_has_valid_endpoints()).withColumnsRenamed(
        {"src": "i", "dst": "j"}
    )


def adjacency(
    edge_list: DataFrame, n_vertices: int | None = None, by: Keys = ()
) -> DataFrame:
    """Build a binary adjacency matrix from an edge list ``(i, j)``, ignoring weights.

    Edges are deduplicated, self-loops are kept and no reverse edges are added. If ``n_vertices`` is
    given, an edge with an out-of-range endpoint fails the job.
    """
    if n_vertices is not None:
        edge_list = require_shape(edge_list, (n_vertices, n_vertices))
    return (
        edge_list.select(*by, "i", "j")
        .distinct()
        .withColumn("v", lit(1).cast("bigint"))
    )


def min_weight_edges(edge_list: DataFrame) -> DataFrame:
    """Build a weighted adjacency matrix from each edge's minimum finite, non-negative ``weight``."""
    valid_edges = edge_list.filter(is_finite("weight") & (col("weight") >= 0))
    return valid_edges.groupBy("i", "j").agg((F.min("weight") + 0.0).alias("v"))


def with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions as ``(i, j, is_forward)``."""
    directions = stack(lit(2), "i", "j", lit(True), "j", "i", lit(False))
    return edges.select(directions.alias("i", "j", "is_forward"))


def undirected_adjacency(edges: DataFrame) -> DataFrame:
    """Build a symmetric binary adjacency matrix, ignoring edge direction and self-loops."""
    return adjacency(with_reversed_edges(drop_self_loops(edges)))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges from a vertex to itself."""
    return edges.filter(col("i") != col("j"))


def distinct_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as column ``i``."""
    return edges.select(explode(array("i", "j")).alias("i")).distinct()


def adjacency_shapes(graphs: DataFrame) -> DataFrame:
    """Return the square shape ``(graph_id, n_rows, n_cols)`` of each ``(graph_id, n_vertices)``."""
    size = col("n_vertices")
    return graphs.select("graph_id", size.alias("n_rows"), size.alias("n_cols"))


def _has_valid_endpoints() -> Column:
    return (col("src") >= 0) & (col("dst") >= 0)
