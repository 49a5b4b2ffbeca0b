"""K-core decomposition: the core number of each vertex in a graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from gridloom.graph.components import weak_components
from gridloom.graph.edges import undirected_adjacency, distinct_vertices
from gridloom.graph.structure import join_endpoint_values, row_degrees
from gridloom.plans.blocks import Arrays, Cells, blocked, lookup
from gridloom.plans.iteration import add_terms
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize, materialize_measured, tidy

# Steps to run before the first cascade check, by which point most vertices have converged.
_STEPS_BEFORE_CASCADE = 16


@tidy
def core_numbers(edges: DataFrame) -> DataFrame:
    """Return, per vertex, the largest ``k`` such that it is in a subgraph of minimum degree ``k``.

    Edge direction is ignored. Each estimate starts at the vertex's degree and is repeatedly set to
    the largest ``k`` such that ``k`` neighbours have an estimate of at least ``k``, until
    convergence (Montresor et al., 2013). A decrease propagates along a chain by only one hop per
    step, so a periodic cascade check decrements whole chains at once. The check runs more often
    while it makes more progress than the regular steps, and backs off exponentially otherwise.
    """
    links = materialize(undirected_adjacency(edges))
    state = row_degrees(links).toDF("i", "core_number")
    cascade_interval = _STEPS_BEFORE_CASCADE
    while True:
        state, update_counts = _lower(links, state, cascade_interval)
        if update_counts[-1] == 0:
            return add_terms(distinct_vertices(edges), state).toDF(
                "vertex_id", "core_number"
            )
        cascading, metrics = materialize_measured(
            _find_cascading_vertices(links, state), n=count("*")
        )
        state = add_terms(state, cascading.withColumn("core_number", lit(-1)))
        cascade_interval = (
            max(2, cascade_interval // 2)
            if metrics["n"] > sum(update_counts)
            else 2 * cascade_interval
        )


def _lower(
    links: DataFrame, state: DataFrame, steps: int
) -> tuple[DataFrame, list[int]]:
    """Run up to ``steps`` update steps; return the estimates and how many decreased in each step.

    Neighbours are pre-aggregated into counts per estimate, so even a high-degree vertex has only a
    short list to process.
    """
    update_counts = []
    with blocked(links.select("i", "j")) as blocks:
        estimates = blocks.state(state)
        while len(update_counts) < steps and 0 not in update_counts:
            votes = estimates.send(*blocks.matrices, _count_neighbour_values)
            update_counts.append(
                sum(
                    estimates.update(
                        _update_core_estimates,
                        votes,
                        lambda state: int(state["fell"].sum()),
                    )
                )
            )
        return estimates.table("i bigint, core_number bigint"), update_counts


def _count_neighbour_values(cells: Cells, state: Arrays) -> Arrays:
    """Return, per vertex and ``value``, the ``count`` of neighbours in a block with that estimate."""
    values = lookup(state, "core_number", cells.columns)
    radix = values.max(initial=0) + 1
    keys, counts = np.unique(
        cells.slots * radix + values[cells.places], return_counts=True
    )
    slots, values = np.divmod(keys, radix)
    return {"i": cells.rows[slots], "value": values, "count": counts.astype(np.int32)}


def _update_core_estimates(state: Arrays, votes: Arrays) -> Arrays:
    """Lower each estimate to the h-index of its votes: the largest ``k`` with ``k`` votes >= ``k``."""
    current = state["core_number"]
    vertex_idx = state["i"].searchsorted(votes["i"])
    values = np.minimum(votes["value"], current[vertex_idx])
    order = np.argsort(vertex_idx * (current.max(initial=0) + 1) - values)
    vertex_idx = vertex_idx[order]
    counts = votes["count"][order]
    n_votes = np.bincount(vertex_idx, counts, len(current)).astype(np.int64)
    cumulative_votes = (
        counts.cumsum(dtype=np.int64) - (n_votes.cumsum() - n_votes)[vertex_idx]
    )
    updated = np.zeros_like(current)
    np.maximum.at(updated, vertex_idx, np.minimum(values[order], cumulative_votes))
    return {"i": state["i"], "core_number": updated, "fell": updated < current}


@tidy
def _find_cascading_vertices(links: DataFrame, state: DataFrame) -> DataFrame:
    """Return vertices ``i`` whose core estimate is guaranteed to decrease.

    A vertex with estimate ``k`` is *tight* if at most ``k`` neighbours have an estimate of at least
    ``k``. Its estimate decreases if there are fewer than ``k``, or as soon as one of them drops
    below ``k``. Connected tight vertices with the same estimate therefore decrease together.
    """
    supporting_links = materialize(
        join_endpoint_values(links, materialize(state.toDF("i", "k"))).filter(
            "k_j >= k_i"
        )
    )
    slack = (count("*") - col("k_i")).alias("spare")
    tight = materialize(
        supporting_links.groupBy("i", "k_i").agg(slack).filter("spare <= 0").drop("k_i")
    )
    tight_links = join_endpoint_values(
        supporting_links.filter("k_i = k_j"), tight.select("i"), "left_semi"
    )
    tight_links = tight_links.select("i", "j").union(tight.select("i", "i"))
    members = materialize(
        weak_components(materialize(tight_links)).withColumnRenamed("vertex_id", "i")
    )
    unstable_components = (
        members.join(tight.filter("spare < 0"), "i").select("component_id").distinct()
    )
    return lookup_join(
        members, unstable_components, ["component_id"], "left_semi"
    ).select("i")
