"""Local graph structure: degrees, triangle counts, the Laplacian and graph contraction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
)

from gridloom.functions.numeric import coalesce_zero, safe_divide
from gridloom.graph.edges import (
    with_reversed_edges,
    undirected_adjacency,
    distinct_vertices,
)
from gridloom.plans.iteration import add_terms
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize


def join_endpoint_values(
    edges: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``values``, keyed by vertex ``i``, to both endpoints; ``x`` becomes ``x_i`` and ``x_j``."""
    value_columns = [name for name in values.columns if name != "i"]
    for endpoint in ("i", "j"):
        renamed = values.select("i", *value_columns).toDF(
            endpoint, *(f"{name}_{endpoint}" for name in value_columns)
        )
        edges = lookup_join(edges, renamed, [endpoint], how)
    return edges


def directed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(i, out_degree, in_degree)`` per vertex; a self-loop counts once in each."""
    return (
        with_reversed_edges(edges)
        .groupBy("i")
        .agg(
            count_if("is_forward").alias("out_degree"),
            count_if(~col("is_forward")).alias("in_degree"),
        )
    )


def row_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(i, degree)`` for the vertices that have an out-edge."""
    return edges.groupBy("i").agg(count("*").alias("degree"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's out-degree, in-degree and number of reciprocal neighbours."""
    has_out_edge = bool_or("is_forward")
    has_in_edge = bool_or(~col("is_forward"))
    by_pair = with_reversed_edges(edges).groupBy("i", "j")
    pair_directions = by_pair.agg(
        has_out_edge.alias("leaves"), has_in_edge.alias("enters")
    )
    is_mutual = col("leaves") & col("enters") & (col("i") != col("j"))
    return pair_directions.groupBy(col("i").alias("vertex_id")).agg(
        count_if("leaves").alias("out_degree"),
        count_if("enters").alias("in_degree"),
        count_if(is_mutual).alias("n_mutual"),
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return each vertex's degree, triangle count and clustering coefficient, ignoring direction.

    Each edge is oriented away from its lower-degree endpoint. This keeps the adjacency lists of hubs
    short and bounds every list by ``sqrt(2 * n_edges)``. Each triangle is then found exactly once,
    by intersecting the adjacency lists of an edge's endpoints.
    """
    adjacency = materialize(undirected_adjacency(edges))
    degrees = row_degrees(adjacency)

    def degree_sort_key(endpoint: str) -> Column:
        return struct(
            col(f"degree_{endpoint}").alias("degree"), col(endpoint).alias("id")
        )

    oriented_edges = join_endpoint_values(adjacency, degrees).filter(
        degree_sort_key("i") < degree_sort_key("j")
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("i").agg(collect_list("j").alias("above"))
    )
    endpoint_lists = lookup_join(
        adjacency_lists.withColumn("j", explode("above")),
        adjacency_lists.toDF("j", "above_j"),
        ["j"],
    )
    triangles = endpoint_lists.select(
        "i", "j", explode(array_intersect("above", "above_j")).alias("k")
    )
    triangle_vertices = triangles.select(
        explode(array("i", "j", "k")).alias("i"), lit(1).alias("n")
    )

    totals = add_terms(
        degrees.unionByName(distinct_vertices(edges), allowMissingColumns=True),
        triangle_vertices,
    )
    degree = col("degree")
    return totals.select(
        col("i").alias("vertex_id"),
        degree,
        col("n").alias("n_triangles"),
        coalesce_zero(safe_divide(2.0 * col("n"), degree * (degree - 1.0))).alias(
            "clustering"
        ),
    )


def normalized_adjacency(adjacency: DataFrame) -> DataFrame:
    """Divide each cell of a symmetric 0/1 adjacency matrix by ``sqrt(degree_i * degree_j)``."""
    weight = 1 / sqrt(col("degree_i").cast("double") * col("degree_j"))
    return join_endpoint_values(adjacency, row_degrees(adjacency)).select(
        "i", "j", weight.alias("v")
    )


def normalized_laplacian(edges: DataFrame) -> DataFrame:
    """Return the symmetric normalized Laplacian, excluding isolated vertices."""
    adjacency = materialize(undirected_adjacency(edges))
    diagonal = (
        adjacency.select("i").distinct().withColumns({"j": col("i"), "v": lit(1.0)})
    )
    return diagonal.union(normalized_adjacency(adjacency).withColumn("v", -col("v")))


def contract_by_category(
    edges: DataFrame, labels: DataFrame, default: str
) -> DataFrame:
    """Count the edges between categories, with each count's share of its source category's total.

    ``labels`` is ``(vertex_id, category)``; unlabelled vertices are assigned to ``default``.
    """
    labelled_edges = join_endpoint_values(
        edges, labels.select(col("vertex_id").alias("i"), "category"), "left"
    )
    edge_counts = labelled_edges.groupBy(
        coalesce("category_i", lit(default)).alias("src_category"),
        coalesce("category_j", lit(default)).alias("dst_category"),
    ).agg(count("*").alias("n_edges"))
    source_total = F.sum("n_edges").over(Window.partitionBy("src_category"))
    return edge_counts.withColumn("share", col("n_edges") / source_total)
