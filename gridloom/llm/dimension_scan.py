"""Nearest-neighbour search with adaptive dimension sampling (ADSampling: Gao and Long, 2023).

After a random rotation, any ``d`` of ``n`` coordinates carry about ``d / n`` of a squared distance.
Coordinates are read in column blocks. After each block, a candidate is pruned if its partial
distance rejects the hypothesis that it is within the query's distance bound.
"""

from typing import NamedTuple

import numpy as np

from gridloom.llm.buffers import ranges, run_offsets

BLOCK_COLUMNS = 16

# Distance bounds are tightened after each batch of candidates.
_CANDIDATE_BATCH_SIZE = 256
# Upper bound on the rounding error of a partial distance, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


class Vectors(NamedTuple):
    """A batch of vectors with their ids, in both original and rotated coordinates."""

    ids: np.ndarray
    original: np.ndarray
    rotated: np.ndarray


class Neighbours(NamedTuple):
    """Pairs of query row index and neighbour id, sorted by distance within each query."""

    queries: np.ndarray
    ids: np.ndarray
    distances: np.ndarray


def scan_nearest(
    queries: Vectors, candidates: Vectors, bounds: np.ndarray, k: int, caution: float
) -> tuple[Neighbours, int]:
    """Find each query's ``k`` nearest candidates within its bound, and count the coordinates read.

    Self-matches are excluded, and ties go to the smaller id. The probability of pruning a true
    neighbour falls exponentially with the square of ``caution``; at infinity none are lost.
    """
    neighbours = Neighbours(*np.empty((2, 0), np.int64), np.empty(0))
    n_read = 0
    bounds = bounds.copy()
    query_blocks = _column_blocks(queries.rotated)
    for start in range(0, len(candidates.ids), _CANDIDATE_BATCH_SIZE):
        batch = Vectors(
            *(column[start : start + _CANDIDATE_BATCH_SIZE] for column in candidates)
        )
        rows, columns, batch_reads = _prune_candidates(
            query_blocks, batch.rotated, bounds**2, caution
        )
        n_read += batch_reads
        distances = np.linalg.norm(
            queries.original[rows] - batch.original[columns], axis=1
        )
        is_match = (distances <= bounds[rows]) & (
            queries.ids[rows] != batch.ids[columns]
        )
        matches = rows[is_match], batch.ids[columns[is_match]], distances[is_match]
        neighbours, ranks = _top_k_per_query(
            Neighbours(*map(np.append, neighbours, matches)), k
        )
        bounds[neighbours.queries[ranks == k - 1]] = neighbours.distances[
            ranks == k - 1
        ]
    return neighbours, n_read


def _column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    starts = range(0, vectors.shape[1], BLOCK_COLUMNS)
    return [
        np.ascontiguousarray(vectors[:, start : start + BLOCK_COLUMNS])
        for start in starts
    ]


def _prune_candidates(
    query_blocks: list[np.ndarray],
    vectors: np.ndarray,
    sq_bounds: np.ndarray,
    caution: float,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the pairs that pass the test after every block, and the number of coordinates read."""
    width, (first_block, *other_blocks) = vectors.shape[1], _column_blocks(vectors)
    query_sq_norms = sum(np.square(block).sum(axis=1) for block in query_blocks)
    sq_bounds = (
        sq_bounds * (1 + _ROUNDING_TOLERANCE)
        + _ROUNDING_TOLERANCE * query_sq_norms
        + np.finfo(float).tiny
    )

    def threshold_ratio(n_dims: int) -> float:
        return min(1.0, n_dims / width * (1 + caution / n_dims**0.5) ** 2)

    n_dims = first_block.shape[1]
    sq_norm_sums = np.square(query_blocks[0]).sum(axis=1)[:, None] + np.square(
        first_block
    ).sum(axis=1)
    partial_distances = sq_norm_sums - 2 * query_blocks[0] @ first_block.T
    n_read = partial_distances.size * n_dims
    rows, columns = np.nonzero(
        partial_distances <= threshold_ratio(n_dims) * sq_bounds[:, None]
    )
    partial_distances = partial_distances[rows, columns]
    for query_block, candidate_block in zip(query_blocks[1:], other_blocks):
        diffs = query_block.take(rows, axis=0) - candidate_block.take(columns, axis=0)
        partial_distances += np.einsum("ij,ij->i", diffs, diffs)
        n_dims, n_read = n_dims + query_block.shape[1], n_read + diffs.size
        passed = partial_distances <= threshold_ratio(n_dims) * sq_bounds[rows]
        rows = rows[passed]
        columns = columns[passed]
        partial_distances = partial_distances[passed]
    return rows, columns, n_read


def _top_k_per_query(neighbours: Neighbours, k: int) -> tuple[Neighbours, np.ndarray]:
    order = np.lexsort((neighbours.ids, neighbours.distances, neighbours.queries))
    counts = np.diff(run_offsets(neighbours.queries[order]))
    ranks = ranges(np.zeros_like(counts), counts)
    return (
        Neighbours(*(column[order[ranks < k]] for column in neighbours)),
        ranks[ranks < k],
    )
