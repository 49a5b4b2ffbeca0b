"""Brute-force reference implementations for data that fits in memory."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

from gridloom.queries import inputs
from tests.comparison import run_sql

Edge = tuple[int, int]


def select(data_dir: str, ctes: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the given input CTEs and return its rows."""
    result = run_sql(data_dir, f"WITH {ctes} {statement}")
    return list(zip(*(column.to_pylist() for column in result.columns)))


def matrix_cells(data_dir: str, name: str) -> dict[Edge, float]:
    statement = f"SELECT i, j, v FROM cells WHERE matrix = '{name}'"
    return {(i, j): v for i, j, v in select(data_dir, inputs.MATRICES_SQL, statement)}


def as_array(
    cells: Mapping[Edge, float], shape: tuple[int, int] | None = None
) -> np.ndarray:
    """Convert cells to a dense array, which is square unless ``shape`` is given."""
    size = max((max(index) + 1 for index in cells), default=0)
    array = np.zeros(shape or (size, size))
    for index, value in cells.items():
        array[index] = value
    return array


def long_vector(data_dir: str, length: int) -> np.ndarray:
    entries = dict(select(data_dir, inputs.VECTOR_SQL, "SELECT i, v FROM x"))
    return np.array([entries.get(i, 0.0) for i in range(length)])


def tall_matrix(data_dir: str) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, values, responses and outcomes, with NaN for missing labels."""
    rows = select(data_dir, inputs.TALL_MATRIX_SQL, "SELECT * FROM tall ORDER BY i")
    ids, vals, responses, outcomes = zip(*rows) if rows else ([], [], [], [])
    values = np.reshape(vals, (-1, inputs.ROW_WIDTH))
    return list(ids), values, np.array(responses, float), np.array(outcomes, float)


def graph_edges(data_dir: str) -> set[Edge]:
    return set(select(data_dir, inputs.EDGES_SQL, "SELECT i, j FROM edges"))


def vertices_of(edges: Iterable[Edge]) -> set[int]:
    return {vertex for edge in edges for vertex in edge}


def reverse_edges(edges: Iterable[Edge]) -> set[Edge]:
    return {(j, i) for i, j in edges}


def successors(edges: Iterable[Edge]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for i, j in edges:
        adjacency[i].add(j)
    return adjacency


def bfs_distances(source: int, adjacency: Mapping[int, set[int]]) -> dict[int, int]:
    """Return the hop count from ``source`` to each reachable vertex, using breadth-first search."""
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier = (
            set().union(*(adjacency[vertex] for vertex in frontier)) - distances.keys()
        )
        depth += 1
    return distances


def shortest_path_costs_to(
    target: int, costs: Mapping[Edge, float]
) -> dict[int, float]:
    """Run Dijkstra's algorithm from ``target`` on the reversed graph."""
    predecessors = successors(reverse_edges(costs))
    settled = {}
    queue = [(0.0, target)]
    while queue:
        cost, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = cost
            for source in predecessors[vertex]:
                heapq.heappush(queue, (cost + costs[source, vertex], source))
    return settled


def strong_components(edges: set[Edge]) -> set[tuple[int, int, int]]:
    """Return ``(vertex, smallest member, size)`` for each vertex's strongly connected component.

    Pass symmetric edges to get the weakly connected components.
    """
    forward = successors(edges)
    backward = successors(reverse_edges(edges))
    components = {}
    for vertex in sorted(vertices_of(edges)):
        if vertex not in components:
            members = (
                bfs_distances(vertex, forward).keys()
                & bfs_distances(vertex, backward).keys()
            )
            components.update(dict.fromkeys(members, (vertex, len(members))))
    return {(vertex, *component) for vertex, component in components.items()}


def two_hop_violations(
    edges: Iterable[Edge], n: int, exempt_antidiagonal: bool
) -> list[Edge]:
    """Return the vertex pairs that are more than two hops apart, in sorted order."""
    adjacency, violations = successors(edges), []
    for i in range(n):
        distances = bfs_distances(i, adjacency)
        exempt_vertex = n - 1 - i if exempt_antidiagonal else None
        violations += [
            (i, j) for j in range(n) if distances.get(j, 3) > 2 and j != exempt_vertex
        ]
    return violations


def modularity(edges: Iterable[Edge], cluster_of: Mapping[int, int]) -> float:
    undirected_edges = {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}
    volumes = defaultdict(int)
    for undirected_edge in undirected_edges:
        for vertex in undirected_edge:
            volumes[cluster_of[vertex]] += 1
    n_intra_cluster = sum(cluster_of[i] == cluster_of[j] for i, j in undirected_edges)
    return n_intra_cluster / len(undirected_edges) - sum(
        (d / (2 * len(undirected_edges))) ** 2 for d in volumes.values()
    )


def pairwise_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the fraction of pairs where the positive score is higher, counting ties as half."""
    positives = np.array(list(positives))
    negatives = np.sort(list(negatives))
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))
