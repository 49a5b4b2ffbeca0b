"""Vertex classification and embedding by propagation over graph edges.

``adjacency`` is a symmetric 0/1 matrix, and ``vertices`` lists the vertices ``i`` to return. Edge
weights are normalized by their endpoint degrees so that hubs do not oversmooth their neighbours.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, min_by, struct

from gridloom.functions.draws import random_array
from gridloom.graph.structure import normalized_adjacency
from gridloom.plans.blocks import (
    Arrays,
    Cells,
    blocked,
    concatenate,
    lookup,
    product,
    summed,
    take,
)
from gridloom.plans.joins import lookup_join
from gridloom.plans.ranking import with_global_row_number
from gridloom.plans.workspace import materialize

# Weight of a vertex's own vector in each iteration. Prevents oscillation on bipartite graphs.
_SELF_WEIGHT = 0.25
# Block sizing assumes that every category reaches every vertex, up to this many categories.
_EXPECTED_CATEGORIES = 256


def classify_vertices(
    vertices: DataFrame,
    adjacency: DataFrame,
    labels: DataFrame,
    spread: float = 0.8,
    tolerance: float = 0.05,
    max_steps: int = 10_000,
) -> DataFrame:
    """Return ``(vertex_id, is_training, category)`` using label spreading (Zhou et al., 2004).

    ``labels`` is ``(vertex_id, category)``. Labelled vertices keep their category. Other vertices
    get the highest-scoring category, or the most common one if no label reaches them. Iteration
    stops once a step reaches no new vertex and the relative increase in the total score is at most
    ``tolerance``. Raises ``RuntimeError`` if this does not happen within ``max_steps``.
    """
    labelled = labels.filter(isnotnull("category")).select(
        col("vertex_id").alias("i"), "category"
    )
    labelled = materialize(labelled.join(vertices, "i", "left_semi"))
    category_counts = materialize(labelled.groupBy("category").count())
    category_codes, n_categories = with_global_row_number(
        category_counts.select("category"), ["category"], "code"
    )
    seeds = lookup_join(labelled, category_codes, ["category"]).selectExpr(
        "i", "code", "1d AS seed"
    )
    weights = materialize(normalized_adjacency(adjacency))
    message_bytes = 32 * (1 + min(n_categories, _EXPECTED_CATEGORIES))
    with blocked(weights, message_bytes=message_bytes) as blocks:
        scores = blocks.state(seeds.withColumn("score", col("seed")))
        total = n_reached = 0
        for _ in range(max_steps):
            messages = scores.send(
                *blocks.matrices, partial(_propagate_scores, spread, n_categories)
            )
            block_stats = scores.update(
                partial(_aggregate_scores, n_categories), messages, _convergence_stats
            )
            prev_total, prev_n_reached = total, n_reached
            total, n_reached = map(sum, zip(*block_stats))
            if n_reached == prev_n_reached and total <= prev_total * (1 + tolerance):
                break
        else:
            raise RuntimeError(
                f"the labels were still spreading after {max_steps} steps"
            )
        top_codes = scores.table("i bigint, code bigint", _select_top_category)

    inferred = lookup_join(top_codes, category_codes, ["code"]).selectExpr(
        "i", "category AS inferred"
    )
    most_common = category_counts.agg(
        min_by("category", struct(-col("count"), "category"))
    )
    return (
        vertices.join(labelled, "i", "left")
        .join(inferred, "i", "left")
        .select(
            col("i").alias("vertex_id"),
            isnotnull("category").alias("is_training"),
            coalesce("category", "inferred", most_common.scalar()).alias("category"),
        )
    )


def embed_vertices(
    vertices: DataFrame, adjacency: DataFrame, width: int, seed: int, steps: int = 6
) -> DataFrame:
    """Return unit-length embeddings ``(vertex_id, vals)``, similar for well-connected vertices.

    Each vertex starts with a random vector, which is repeatedly replaced by the normalized weighted
    sum of its own and its neighbours' vectors. This approximates a random projection of the
    transition probabilities of short random walks (Chen et al., 2019).

    The sender and receiver each apply their own degree normalization factor, so edges need no
    stored weights. A vertex's own contribution is added locally rather than sent as a message.
    """
    initial_vectors = vertices.select(
        "i", random_array(seed, width, "i", -1.0, 1.0).alias("vals")
    )
    with blocked(adjacency.select("i", "j"), message_bytes=8 * max(width, 8)) as blocks:
        state = blocks.state(initial_vectors, vals=width)
        state.update(_with_weights, state.send(*blocks.matrices, _degrees))
        for _ in range(max(steps, 1)):
            state.update(
                _update_embeddings, state.send(*blocks.matrices, _weighted_vectors)
            )
        return state.table("i bigint, vals array<double>").withColumnRenamed(
            "i", "vertex_id"
        )


def _propagate_scores(
    spread: float, n_categories: int, cells: Cells, state: Arrays
) -> Arrays:
    """Sum the ``score`` sent from a block's vertices by target vertex and category ``code``."""
    starts = state["i"].searchsorted(cells.columns)
    counts = (state["i"].searchsorted(cells.columns, "right") - starts)[cells.places]
    positions = (starts[cells.places] - counts.cumsum() + counts).repeat(
        counts
    ) + np.arange(counts.sum())
    keys = (cells.slots.astype(np.int64) * n_categories).repeat(counts) + state["code"][
        positions
    ]
    keys, scores = _sum_by_key(
        keys, (spread * cells.values).repeat(counts) * state["score"][positions]
    )
    slots, codes = np.divmod(keys, n_categories)
    code_dtype = np.min_scalar_type(-1 - n_categories)
    return {"i": cells.rows[slots], "code": codes.astype(code_dtype), "score": scores}


def _aggregate_scores(n_categories: int, state: Arrays, sent: Arrays) -> Arrays:
    """Compute the next scores by summing incoming messages and each labelled vertex's ``seed``."""
    seeds = take(state, state["seed"] > 0)
    combined = concatenate([sent, seeds | {"score": seeds["seed"]}])
    run_starts = _run_starts(combined["i"])
    indices, positions = np.unique(combined["i"][run_starts], return_inverse=True)
    positions = positions.repeat(np.diff(run_starts, append=len(combined["i"])))
    row_keys = positions * n_categories + combined["code"]
    keys, scores = _sum_by_key(row_keys, combined["score"])
    seed_scores = np.bincount(
        keys.searchsorted(row_keys[len(sent["i"]) :]), seeds["seed"], len(keys)
    )
    positions, codes = np.divmod(keys, n_categories)
    return {
        "i": indices[positions],
        "code": codes,
        "score": scores,
        "seed": seed_scores.astype(float),
    }


def _convergence_stats(state: Arrays) -> tuple[float, int]:
    return float(state["score"].sum()), len(_run_starts(state["i"]))


def _select_top_category(state: Arrays) -> Arrays:
    # Compare scores in single precision so that summation order does not affect tie-breaking.
    order = np.lexsort((state["code"], -state["score"].astype(np.float32), state["i"]))
    return take(state, order[_run_starts(state["i"])])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = _run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _degrees(cells: Cells, _: Arrays) -> Arrays:
    return {"i": cells.rows, "degree": np.bincount(cells.slots)}


def _with_weights(state: Arrays, counts: Arrays) -> Arrays:
    """Add each vertex's degree normalization factor (``share``) and self-weight (``own``)."""
    degrees = summed(counts)
    indices = np.union1d(state["i"], degrees["i"])
    return {
        "i": indices,
        "vals": lookup(state, "vals", indices),
        "share": 1 / np.sqrt(lookup(degrees, "degree", indices).clip(1))[:, None],
        "own": _SELF_WEIGHT * np.isin(indices, state["i"])[:, None],
    }


def _weighted_vectors(cells: Cells, state: Arrays) -> Arrays:
    return product(cells, {"i": state["i"], "vals": state["share"] * state["vals"]})


def _update_embeddings(state: Arrays, terms: Arrays) -> Arrays:
    vals = state["own"] * state["vals"] + state["share"] * lookup(
        summed(terms), "vals", state["i"]
    )
    norms = np.linalg.norm(vals, axis=1, keepdims=True)
    fallback = np.full(vals.shape, vals.shape[1] ** -0.5)
    return state | {"vals": np.divide(vals, norms, out=fallback, where=norms > 0)}
