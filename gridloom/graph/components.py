"""Weakly and strongly connected components, as ``(vertex_id, component_id, component_size)``.

Both use minimum-label propagation. A vertex's initial label is the hash of its id, which orders the
vertices pseudo-randomly and cannot collide because the hash is one-to-one on 64-bit integers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from gridloom.graph.edges import (
    with_reversed_edges,
    undirected_adjacency,
    distinct_vertices,
    drop_self_loops,
)
from gridloom.graph.relaxation import relax, relax_steps
from gridloom.graph.structure import join_endpoint_values, directed_degrees
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import (
    materialize,
    materialize_measured,
    scratch,
    create_local_frame,
    tidy,
)

_STEPS_PER_CONTRACTION = 6
_MAX_ORDERS = 16


@tidy
def weak_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a graph, ignoring edge direction.

    After a few propagation steps, vertices that share a label are contracted into one vertex, and
    the much smaller graph is processed recursively. The number of steps is logarithmic in the
    graph's size, regardless of its diameter.
    """
    return relabel_by_min_vertex(
        edges, _connected_component_labels(materialize(undirected_adjacency(edges)))
    )


@tidy
def strong_components(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components (sets of mutually reachable vertices).

    Labels are propagated forwards and backwards at the same time. A vertex that receives the same
    label in both directions is in the same component as the label's source vertex. An edge whose
    endpoints differ in any label cannot be on a cycle and is dropped. This repeats on the
    remaining edges.

    The first iteration propagates only the label of the pivot vertex (largest in-degree times
    out-degree), which resolves the giant component of most graphs with one message per edge and
    direction. Later iterations label every vertex, and run as many random orderings at once as fit
    within the cost of the first iteration.
    """
    remaining = drop_self_loops(edges).select("i", "j")
    assignments = create_local_frame(
        edges.sparkSession, [], "i bigint, order int, label bigint"
    )
    seeds = _select_pivot_vertex(remaining)
    orders = range(1)
    edge_budget = remaining.count()
    with scratch() as tables:
        while True:
            labels = materialize(
                _propagate_labels_bidirectional(remaining, seeds, orders)
            )
            resolved = labels.filter(isnotnull("component")).select("i", "component.*")
            assignments = materialize(assignments.union(resolved))
            labelled_edges = join_endpoint_values(remaining, labels, "left")
            unresolved = labelled_edges.filter(
                equal_null("digest_i", "digest_j") & isnull("component_i")
            )
            remaining, n_edges = _trim_sources_and_sinks(unresolved.select("i", "j"))
            tables.keep_only(assignments, remaining)
            if n_edges == 0:
                return relabel_by_min_vertex(edges, assignments)
            seeds = distinct_vertices(remaining)
            orders = range(
                orders.stop, orders.stop + min(edge_budget // n_edges, _MAX_ORDERS)
            )


def relabel_by_min_vertex(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Use the smallest vertex ``i`` of each label as its component id.

    Unlabelled vertices become singleton components.
    """
    keys = labels.drop("i").columns
    groups = labels.groupBy(*keys).agg(
        F.min("i").alias("smallest"), count("*").alias("size")
    )
    return (
        distinct_vertices(edges)
        .join(lookup_join(labels, materialize(groups), keys), "i", "left")
        .select(
            col("i").alias("vertex_id"),
            coalesce("smallest", "i").alias("component_id"),
            coalesce("size", lit(1)).alias("component_size"),
        )
    )


def compose_labels(labels: DataFrame, contracted_labels: DataFrame) -> DataFrame:
    """Map each label, as a vertex of the contracted graph, to its label there if it has one."""
    label_mapping = contracted_labels.select("i", "label").toDF("label", "next")
    joined = lookup_join(labels, label_mapping, ["label"], "left")
    return joined.select("i", coalesce("next", "label").alias("label"))


@tidy
def _connected_component_labels(links: DataFrame, level: int = 0) -> DataFrame:
    seeds = (
        links.select("i")
        .distinct()
        .withColumns({"value": xxhash64(lit(level), "i"), "is_fresh": lit(True)})
    )
    zero_weight_links = links.withColumn("v", lit(0))
    state, n_updated = relax_steps(zero_weight_links, seeds, _STEPS_PER_CONTRACTION)
    # Replace each label with the smallest vertex that has it, so that all levels share one id space.
    representatives = state.groupBy("value").agg(F.min("i").alias("label"))
    labels = materialize(
        lookup_join(state, materialize(representatives), ["value"]).select("i", "label")
    )
    if n_updated == 0:
        return labels
    cross_links = drop_self_loops(
        join_endpoint_values(links, labels).select("label_i", "label_j").toDF("i", "j")
    )
    contracted, metrics = materialize_measured(
        cross_links.distinct(), n_links=count("*")
    )
    if metrics["n_links"] == 0:
        return labels
    return compose_labels(
        labels, materialize(_connected_component_labels(contracted, level + 1))
    )


def _select_pivot_vertex(edges: DataFrame) -> DataFrame:
    degree_product = col("out_degree").cast("double") * col("in_degree")
    return materialize(
        directed_degrees(edges).orderBy(degree_product.desc(), "i").limit(1)
    )


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop the edges of source and sink vertices, and return the remaining edges and their count."""
    edges = materialize(edges)
    internal_vertices = directed_degrees(edges).filter(
        least("out_degree", "in_degree") > 0
    )
    trimmed = join_endpoint_values(
        edges, internal_vertices.select("i"), "left_semi"
    ).select("i", "j")
    trimmed, metrics = materialize_measured(trimmed, n_edges=count("*"))
    return trimmed, metrics["n_edges"]


def _propagate_labels_bidirectional(
    edges: DataFrame, seeds: DataFrame, orders: range
) -> DataFrame:
    """Return a ``digest`` of each vertex's minimum labels, and its ``component`` if resolved.

    A digest collision is harmless: it only keeps an edge until the next iteration.
    """
    group_keys = ["order", "is_forward"]
    exploded_orders = explode(lit(list(orders)))
    initial_labels = (
        seeds.select("i", exploded_orders.alias("order"))
        .withColumn("is_forward", explode(lit([True, False])))
        .withColumn("value", xxhash64("order", "i"))
    )
    zero_weight_edges = with_reversed_edges(edges).select(
        "*", exploded_orders.alias("order"), lit(0).alias("v")
    )
    per_order = (
        relax(zero_weight_edges, initial_labels, group_keys)
        .groupBy("i", "order", col("value").alias("label"))
        .agg(
            count("*").alias("n_ways"),
            bit_xor(xxhash64(*group_keys, "value")).alias("digest"),
        )
    )
    component = F.min(when(col("n_ways") == 2, struct("order", "label")))
    return per_order.groupBy("i").agg(
        bit_xor("digest").alias("digest"), component.alias("component")
    )
