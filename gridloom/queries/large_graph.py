"""Queries on the large graph built from edge observations."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.graph import (
    components,
    cores,
    forest,
    paths,
    shallow,
    sketches,
    structure,
    walks,
)
from gridloom.graph.edges import adjacency as adjacency_of
from gridloom.graph.markov import markov_clusters
from gridloom.graph.modularity import modularity_clusters
from gridloom.graph.pagerank import pagerank as pagerank_of
from gridloom.jobs.graphs import build_adjacency, partition_graph
from gridloom.operators.profile import materialize_with_shape
from gridloom.queries import inputs

SUGGESTIONS_PER_VERTEX = 3
REACH_HOPS = 4
PLOT_HOPS = 8


def adjacency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sparse 0/1 adjacency table, quarantining observations with invalid endpoints."""
    output_path = inputs.output_folder(spark, output_dir)
    edges_path = inputs.table_path(data_dir, "graph_edges")
    return build_adjacency(
        spark, edges_path, f"{output_path}/adjacency", f"{output_path}/quarantine"
    )


ADJACENCY_SQL = f"WITH {inputs.EDGES_SQL} SELECT i, j, 1::BIGINT AS v FROM edges"


def two_hop_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the walks of length one or two between each pair of vertices."""
    return walks.two_hop_walks(inputs.read_edges(spark, data_dir))


TWO_HOP_WALKS_SQL = (
    f"WITH {inputs.EDGES_SQL} SELECT i, j, count(*) AS v FROM walks GROUP BY ALL"
)


def is_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the graph is shallow, with and without the antidiagonal exemption.

    Every ID from 0 to the maximum counts as a vertex.
    """
    edges, shape = materialize_with_shape(
        adjacency_of(inputs.read_edge_observations(spark, data_dir))
    )
    return shallow.is_shallow(edges, max(shape))


SHALLOW_VERDICT_SQL = f"""
WITH {inputs.EDGES_SQL},
rules AS (SELECT unnest([true, false]) AS exempt, coalesce(max(i) + 1, 0) AS n FROM vertices),
joined AS (
    SELECT DISTINCT exempt, i, j FROM walks JOIN rules ON NOT (exempt AND i + j = n - 1)
    WHERE i <> j
),
shortfalls AS (
    SELECT exempt, n, i, n - 1 - (exempt AND 2 * i <> n - 1)::INT - count(j) AS missed
    FROM (SELECT *, unnest(range(n)) AS i FROM rules) LEFT JOIN joined USING (exempt, i)
    GROUP BY exempt, n, i HAVING missed > 0
),
totals AS (SELECT exempt, n, sum(missed) AS missed, min(i) AS i FROM shortfalls GROUP BY ALL),
witnesses AS (
    SELECT exempt, missed, i, min(j) AS j
    FROM (SELECT *, unnest(range(n)) AS j FROM totals) ANTI JOIN joined USING (exempt, i, j)
    WHERE i <> j AND NOT (exempt AND i + j = n - 1) GROUP BY ALL
)
SELECT exempt AS exempt_antidiagonal, n, missed IS NULL AS shallow,
       coalesce(missed, 0)::DECIMAL(38, 0) AS n_violations, i AS witness_i, j AS witness_j
FROM rules LEFT JOIN witnesses USING (exempt)
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's out-degree, in-degree and number of reciprocal edges."""
    return structure.vertex_degrees(inputs.read_edge_observations(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
WITH {inputs.EDGES_SQL},
mutual AS (SELECT i, j FROM edges WHERE i <> j INTERSECT SELECT j, i FROM edges)
SELECT v.i AS vertex_id, (SELECT count(*) FROM edges e WHERE e.i = v.i) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.j = v.i) AS in_degree,
       (SELECT count(*) FROM mutual m WHERE m.i = v.i) AS n_mutual
FROM vertices v
"""


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other vertices within two outgoing and two incoming hops of each vertex."""
    return walks.two_hop_reach(inputs.read_edges(spark, data_dir))


TWO_HOP_REACH_SQL = f"""
WITH {inputs.EDGES_SQL},
pairs AS (SELECT DISTINCT i, j FROM walks WHERE i <> j)
SELECT v.i AS vertex_id, (SELECT count(*) FROM pairs p WHERE p.i = v.i) AS n_out,
       (SELECT count(*) FROM pairs p WHERE p.j = v.i) AS n_in
FROM vertices v
"""


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top three missing edges, ranked by two-hop walk count."""
    return walks.link_suggestions(
        inputs.read_edges(spark, data_dir), SUGGESTIONS_PER_VERTEX
    )


LINK_SUGGESTIONS_SQL = f"""
WITH {inputs.EDGES_SQL}
SELECT i, row_number() OVER (PARTITION BY i ORDER BY count(*) DESC, j)::INT AS place, j,
       count(*) AS n_walks
FROM walks ANTI JOIN edges USING (i, j) WHERE i <> j
GROUP BY i, j QUALIFY place <= {SUGGESTIONS_PER_VERTEX}
"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return structure.triangle_counts(inputs.read_edge_observations(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {inputs.EDGES_SQL},
down AS MATERIALIZED (SELECT * FROM links WHERE i > j),
wedges AS MATERIALIZED (SELECT p.i, p.j AS k, q.j FROM down p JOIN down q ON p.j = q.i),
corners AS (SELECT unnest([i, k, j]) AS corner FROM wedges JOIN down USING (i, j)),
counted AS (
    SELECT v.i AS vertex_id, (SELECT count(*) FROM links l WHERE l.i = v.i) AS degree,
           (SELECT count(*) FROM corners WHERE corner = v.i) AS n_triangles
    FROM vertices v
)
SELECT *, if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering FROM counted
"""


def cheapest_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost path of at most two edges between each pair of vertices."""
    return walks.min_cost_two_hop(inputs.read_edge_costs(spark, data_dir))


CHEAPEST_TWO_HOP_SQL = f"""
WITH {inputs.EDGE_COSTS_SQL},
routes AS (
    SELECT i, j, v AS path_cost, 1 AS hops FROM costs
    UNION ALL SELECT p.i, q.j, p.v + q.v, 2 FROM costs p JOIN costs q ON p.j = q.i
)
SELECT * FROM routes WHERE i <> j
QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY path_cost, hops) = 1
"""


def normalized_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's symmetric normalized Laplacian for use in spectral methods."""
    return structure.normalized_laplacian(
        inputs.read_edge_observations(spark, data_dir)
    )


NORMALIZED_LAPLACIAN_SQL = f"""
WITH {inputs.EDGES_SQL}
SELECT i, j, -1 / sqrt(count(*) OVER (PARTITION BY i) * count(*) OVER (PARTITION BY j)) AS v
FROM links
UNION ALL SELECT DISTINCT i, i, 1 FROM links
"""


def graph_contraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edge counts by source and destination vertex category."""
    labels = inputs.table(spark, data_dir, "vertex_labels")
    return structure.contract_by_category(
        inputs.read_edges(spark, data_dir), labels, "unknown"
    )


CATEGORY_FLOWS_SQL = f"""
WITH {inputs.EDGES_SQL},
flows AS (
    SELECT coalesce(s.category, 'unknown') AS src_category,
           coalesce(d.category, 'unknown') AS dst_category, count(*) AS n_edges
    FROM edges
    LEFT JOIN vertex_labels s ON s.vertex_id = i LEFT JOIN vertex_labels d ON d.vertex_id = j
    GROUP BY ALL
)
SELECT *, n_edges / sum(n_edges) OVER (PARTITION BY src_category) AS share FROM flows
"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank score after 20 iterations."""
    return pagerank_of(inputs.read_edges(spark, data_dir))


def hops_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's hop count and next hop to the vertex with the highest in-degree."""
    edges = inputs.read_edges(spark, data_dir)
    return paths.shortest_path_hops(edges, paths.max_in_degree_vertex(edges))


def cheapest_path_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's shortest-path cost to the vertex with the highest in-degree."""
    edge_costs = inputs.read_edge_costs(spark, data_dir)
    return paths.shortest_path_costs(edge_costs, paths.max_in_degree_vertex(edge_costs))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's weakly connected components."""
    return components.weak_components(inputs.read_edge_observations(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's strongly connected components."""
    return components.strong_components(inputs.read_edges(spark, data_dir))


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of a minimum spanning tree for each connected component."""
    return forest.minimum_spanning_forest(
        inputs.read_edge_observations(spark, data_dir)
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number, which separates the dense core from the periphery."""
    return cores.core_numbers(inputs.read_edge_observations(spark, data_dir))


def approx_vertex_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within four hops."""
    return sketches.approx_vertex_reach(inputs.read_edges(spark, data_dir), REACH_HOPS)


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reachable vertex pairs for each hop limit from one to eight."""
    return sketches.approx_hop_plot(inputs.read_edges(spark, data_dir), PLOT_HOPS)


def graph_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by unsupervised modularity optimization."""
    return modularity_clusters(
        inputs.read_edge_observations(spark, data_dir), inputs.SEED
    )


def markov_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small, dense clusters with Markov clustering (MCL)."""
    return markov_clusters(inputs.read_edge_observations(spark, data_dir))


def graph_partition_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the adjacency matrix in eight balanced shards; return each vertex's shard and cut."""
    output_path = inputs.output_folder(spark, output_dir)
    edges_path = inputs.table_path(data_dir, "graph_edges")
    return partition_graph(
        spark, edges_path, output_path, f"{output_path}/quarantine", seed=inputs.SEED
    )
