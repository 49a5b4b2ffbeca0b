"""Bellman-Ford-style edge relaxation, used for shortest paths and connected components.

The state is ``(*by, i, value, is_fresh)``. In each step, vertex ``i`` takes ``v + value`` from any
edge ``(i, j, v)`` if that is lower than its own value. Only the frontier sends messages: the
vertices whose value decreased in the previous step, flagged by ``is_fresh``.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from gridloom import settings
from gridloom.graph.edges import drop_self_loops
from gridloom.plans.iteration import pinned
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import (
    LoopCheckpoints,
    materialize,
    materialize_measured,
    tidy,
)
from gridloom.schemas import Keys

# Most graphs converge within this many steps. Shortcut edges only pay off for those that do not.
_STEPS_BEFORE_SHORTCUTS = 24
# Once the frontier is at most this fraction of a large state, a full graph scan is not worthwhile.
_SMALL_FRONTIER_FRACTION = 1 / 64


@tidy
def relax(edges: DataFrame, seeds: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the converged ``(*by, i, value)`` of every vertex with a path to one of the ``seeds``.

    There is no depth limit. Costs must be non-negative, which guarantees that no message is below
    the minimum frontier value, so any vertex at or below it is final. Such vertices and their edges
    are pruned before the long tail of steps along chains.
    """
    initial_state = seeds.withColumn("is_fresh", lit(True))
    state, n_fresh = relax_steps(
        edges, initial_state, _STEPS_BEFORE_SHORTCUTS, by, until_trickle=True
    )
    if n_fresh == 0:
        return state.drop("is_fresh")
    keys = [*by, "i"]
    state, metrics = materialize_measured(
        state, lowest=F.min(when(col("is_fresh"), col("value"))), n=count("*")
    )
    is_final = col("value") <= metrics["lowest"]
    active_edges = materialize(
        lookup_join(edges, state.filter(is_final).select(*keys), keys, "left_anti")
    )
    is_inactive = is_final & ~col("is_fresh")
    active_state = state.filter(~is_inactive)
    if _is_small_frontier(state, n_fresh, metrics["n"]):
        active_state, n_fresh = relax_steps(
            active_edges, active_state, _STEPS_BEFORE_SHORTCUTS, by
        )
    if n_fresh:
        active_state, _ = relax_steps(
            _with_shortcut_edges(active_edges, by), active_state, None, by
        )
    return state.filter(is_inactive).unionByName(active_state).drop("is_fresh")


def relax_steps(
    edges: DataFrame,
    state: DataFrame,
    steps: int | None,
    by: Keys = (),
    until_trickle: bool = False,
) -> tuple[DataFrame, int]:
    """Run up to ``steps`` relaxation steps and return the state and the frontier size.

    With ``until_trickle``, stop early once the frontier is a small fraction of a large state.
    """
    min_message = F.min(col("v") + col("value")).alias("offer")
    new_value = least(F.min("value"), F.min("offer"))
    state_aggs = new_value.alias("value"), (
        ~new_value.eqNullSafe(F.min("value"))
    ).alias("is_fresh")
    checkpoints = LoopCheckpoints()
    with pinned(edges, by) as matrix:
        for step in itertools.count(1):
            messages = (
                matrix.attach(state.filter("is_fresh"))
                .groupBy(*by, "i")
                .agg(min_message)
            )
            combined = state.unionByName(messages, allowMissingColumns=True)
            state, metrics = checkpoints.save_measured(
                combined.groupBy(*by, "i").agg(*state_aggs),
                n_fresh=count_if("is_fresh"),
                n=count("*"),
            )
            should_stop_early = until_trickle and _is_small_frontier(state, **metrics)
            if metrics["n_fresh"] == 0 or step == steps or should_stop_early:
                return state, metrics["n_fresh"]


def _is_small_frontier(state: DataFrame, n_fresh: int, n: int) -> bool:
    return (
        n > settings.LOOKUP_CHUNK_ROWS.get(state.sparkSession)
        and n_fresh <= _SMALL_FRONTIER_FRACTION * n
    )


@tidy
def _with_shortcut_edges(edges: DataFrame, by: Keys) -> DataFrame:
    """Add edges spanning 2, 4, 8... hops along chains (path doubling) to speed up convergence.

    Only vertices with in-degree and out-degree of at most two are skipped, so no level has more than
    four edges per vertex. Each shortcut has the cost of a real path, so results are unchanged.
    """
    keys = [*by, "k"]
    edges = level_edges = edges.select(*by, "i", "j", "v")
    for _ in range(edges.count().bit_length()):
        in_edges = level_edges.toDF(*by, "i", "k", "a")
        out_edges = level_edges.toDF(*by, "k", "j", "b")
        by_vertex = in_edges.unionByName(out_edges, allowMissingColumns=True).groupBy(
            *keys
        )
        max_degrees = by_vertex.agg(greatest(count("a"), count("b")).alias("width"))
        chain_vertices = max_degrees.filter(col("width") <= 2).select(*keys)
        paths = lookup_join(
            in_edges, lookup_join(out_edges, chain_vertices, keys, "left_semi"), keys
        )
        min_cost = F.min(col("a") + col("b")).alias("v")
        level_edges, metrics = materialize_measured(
            drop_self_loops(paths).groupBy(*by, "i", "j").agg(min_cost),
            n_edges=count("*"),
        )
        if metrics["n_edges"] == 0:
            break
        edges = edges.union(level_edges)
    return materialize(edges)
