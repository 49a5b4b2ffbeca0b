"""Markov clustering (MCL; van Dongen, 2000), which finds groups that random walks tend to stay in.

Expansion (squaring the transition matrix) spreads the flow. Inflation (raising its cells to a
power) and pruning of weak flows concentrate it again, until every vertex sends its flow to one set
of attractors. Pruning depends only on flow values, never on vertex ids or cell counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from gridloom.graph.components import weak_components
from gridloom.graph.edges import undirected_adjacency
from gridloom.graph.flow_blocks import Sharpening
from gridloom.graph.flows import Flow, next_flow, random_walk
from gridloom.graph.structure import join_endpoint_values, row_degrees
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import computing_with, materialize, scratch, tidy

# A step's shuffle files are several times the size of the matrix, and unused once the step is saved.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@tidy
def markov_clusters(
    edges: DataFrame,
    rule: Sharpening = Sharpening(),
    tolerance: float = 0.02,
    max_steps: int = 200,
) -> DataFrame:
    """Return ``(vertex_id, cluster_id, cluster_size)``, using the smallest vertex as the cluster id.

    Edge direction is ignored. Higher inflation gives smaller clusters; the default suits sparse
    graphs, which the customary value of 2 splits into groups of three or four. Iteration stops when
    every row has converged to within ``tolerance``, and fails after ``max_steps``.

    Degree-1 vertices are excluded from the random walk and join their neighbour's cluster.
    Otherwise each leaf of a hub would inherit the hub's entire row.
    """
    with scratch() as tables:
        links = materialize(undirected_adjacency(edges))
        links = materialize(join_endpoint_values(links, row_degrees(links)))
        tables.keep_only(links)
        cells = _iterate_flow_to_convergence(
            _degree_normalized_weights(links), rule, tolerance, max_steps
        ).cells()
        max_flows = cells.groupBy("i").agg(F.max("v").alias("strongest"))
        # Rows with many cells converge while their flows are equal only within the tolerance.
        is_attractor = col("v") * (1 + tolerance) >= col("strongest")
        cluster_edges = materialize(
            lookup_join(cells, max_flows, ["i"])
            .filter(is_attractor)
            .select("i", "j")
            .union(links.filter("degree_i = 1").select("i", "j"))
            .union(edges.filter("i = j").select("i", "j"))
        )
        tables.keep_only(cluster_edges)
    return weak_components(cluster_edges).toDF(
        "vertex_id", "cluster_id", "cluster_size"
    )


def _degree_normalized_weights(links: DataFrame) -> DataFrame:
    """Normalize edge weights by degree so hubs do not absorb all neighbours, and add self-loops."""
    weight = 1 / sqrt(col("degree_i").cast("double") * col("degree_j"))
    out_edges = links.filter("degree_i > 1").withColumn("v", weight)
    self_loops = out_edges.groupBy("i", col("i").alias("j")).agg(F.max("v"))
    return out_edges.filter("degree_j > 1").select("i", "j", "v").union(self_loops)


def _iterate_flow_to_convergence(
    weights: DataFrame, rule: Sharpening, tolerance: float, max_steps: int
) -> Flow:
    with scratch() as tables, computing_with(
        weights.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        flow = random_walk(weights, rule)
        for _ in range(max_steps):
            tables.keep_only(flow.pieces)
            flow = next_flow(flow, rule)
            if flow.unrest < tolerance:
                return flow
    raise RuntimeError(f"the flow did not come to rest in {max_steps} steps")
