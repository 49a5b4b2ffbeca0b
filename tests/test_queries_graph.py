"""Check the large-graph queries that have no SQL equivalent against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from gridloom.queries import inputs, large_graph
from tests import brute_force


def max_in_degree_vertex(edges) -> int:
    in_degrees = Counter(j for _, j in edges)
    return min(in_degrees, key=lambda vertex: (-in_degrees[vertex], vertex), default=0)


def reachability_by_hops(edges, max_hops: int) -> dict[int, np.ndarray]:
    successors = brute_force.successors(edges)
    reach = {}
    for vertex in brute_force.vertices_of(edges):
        hops = list(brute_force.bfs_distances(vertex, successors).values())
        reach[vertex] = np.bincount(hops, minlength=max_hops + 1).cumsum()[
            : max_hops + 1
        ]
    return reach


def assert_labelled_by_min_vertex(labels: dict[int, int], edges) -> None:
    assert labels.keys() == brute_force.vertices_of(edges)
    assert all(
        label <= vertex and labels[label] == label for vertex, label in labels.items()
    )


@pytest.mark.result(of=large_graph.pagerank)
def test_pagerank(run):
    edges = brute_force.graph_edges(run.data_dir)
    vertices = brute_force.vertices_of(edges)
    successors = brute_force.successors(edges)
    scores = {vertex: 1 / len(vertices) for vertex in vertices}
    for _ in range(20):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not successors[vertex]
        )
        updated = {
            vertex: (0.15 + 0.85 * dangling_mass) / len(vertices) for vertex in vertices
        }
        for i, j in edges:
            updated[j] += 0.85 * scores[i] / len(successors[i])
        scores = updated
    assert dict(run.rows) == pytest.approx(scores, rel=1e-10)


@pytest.mark.result(of=large_graph.hops_to_hub)
def test_hops_to_hub(run):
    edges = brute_force.graph_edges(run.data_dir)
    successors = brute_force.successors(edges)
    predecessors = brute_force.successors(brute_force.reverse_edges(edges))
    hops = brute_force.bfs_distances(max_in_degree_vertex(edges), predecessors)

    def next_hop(vertex):
        candidates = (
            j for j in successors[vertex] if hops.get(j) == hops.get(vertex, 0) - 1
        )
        return min(candidates, default=None)

    expected = [
        (v, hops.get(v), next_hop(v)) for v in sorted(brute_force.vertices_of(edges))
    ]
    assert run.rows == expected


@pytest.mark.result(of=large_graph.cheapest_path_to_hub)
def test_cheapest_path_to_hub(run):
    rows = brute_force.select(
        run.data_dir, inputs.EDGE_COSTS_SQL, "SELECT i, j, v FROM costs"
    )
    costs = {(i, j): v for i, j, v in rows}
    path_costs = brute_force.shortest_path_costs_to(max_in_degree_vertex(costs), costs)
    expected = [
        (vertex, path_costs.get(vertex))
        for vertex in sorted(brute_force.vertices_of(costs))
    ]
    assert run.rows == expected


@pytest.mark.result(of=large_graph.weak_components)
def test_weak_components(run):
    edges = brute_force.graph_edges(run.data_dir)
    expected = brute_force.strong_components(edges | brute_force.reverse_edges(edges))
    assert run.rows == sorted(expected)


@pytest.mark.result(of=large_graph.strong_components)
def test_strong_components(run):
    expected = brute_force.strong_components(brute_force.graph_edges(run.data_dir))
    assert run.rows == sorted(expected)


@pytest.mark.result(of=large_graph.minimum_spanning_forest)
def test_minimum_spanning_forest(run):
    statement = """
        SELECT least(src, dst) AS i, greatest(src, dst) AS j, min(weight) AS w FROM graph_edges
        WHERE src >= 0 AND dst >= 0 AND isfinite(weight) GROUP BY ALL ORDER BY w, i, j"""
    trees, expected = {}, []
    for i, j, weight in brute_force.select(run.data_dir, inputs.EDGES_SQL, statement):
        smaller, larger = sorted(
            (trees.setdefault(vertex, {vertex}) for vertex in (i, j)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            trees.update(dict.fromkeys(smaller, larger))
            expected.append((i, j, weight))
    assert run.rows == sorted(expected)


@pytest.mark.result(of=large_graph.core_numbers)
def test_core_numbers(run):
    edges = brute_force.graph_edges(run.data_dir)
    neighbours = brute_force.successors(
        (i, j) for i, j in edges | brute_force.reverse_edges(edges) if i != j
    )
    remaining, expected, k = brute_force.vertices_of(edges), {}, 0
    while remaining:
        peeled = {
            vertex for vertex in remaining if len(neighbours[vertex] & remaining) <= k
        }
        expected |= dict.fromkeys(peeled, k)
        remaining, k = remaining - peeled, k + (not peeled)
    assert dict(run.rows) == expected


@pytest.mark.result(of=large_graph.approx_vertex_reach)
def test_approx_vertex_reach(run):
    reach = reachability_by_hops(brute_force.graph_edges(run.data_dir), 4)
    estimates = run.rows
    assert [vertex for vertex, _ in estimates] == sorted(reach)
    within_tolerance = [
        abs(n - reach[v][4]) <= max(1, 0.1 * reach[v][4]) for v, n in estimates
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    assert all(n >= 1 for _, n in estimates)


@pytest.mark.result(of=large_graph.approx_hop_plot)
def test_approx_hop_plot(run):
    reach = reachability_by_hops(brute_force.graph_edges(run.data_dir), 8)
    hops, n_vertices, n_pairs = zip(*run.rows)
    assert hops == tuple(range(1, 9))
    assert set(n_vertices) == {len(reach)}
    assert n_pairs == pytest.approx(sum(reach.values(), np.zeros(9))[1:], rel=0.1)
    assert list(n_pairs) == sorted(n_pairs)
    assert n_pairs[-1] <= len(reach) ** 2


@pytest.mark.result(of=large_graph.graph_clustering)
def test_graph_clustering(run):
    edges = brute_force.graph_edges(run.data_dir)
    labels = dict(run.rows)
    assert_labelled_by_min_vertex(labels, edges)
    if run.is_sample:
        assert brute_force.modularity(edges, labels) >= 0.55


@pytest.mark.result(of=large_graph.markov_clustering)
def test_markov_clustering(run):
    edges = brute_force.graph_edges(run.data_dir)
    rows = run.rows
    labels = {vertex: cluster for vertex, cluster, _ in rows}
    assert_labelled_by_min_vertex(labels, edges)
    sizes = Counter(labels.values())
    assert all(size == sizes[cluster] for _, cluster, size in rows)
    if run.is_sample:
        assert brute_force.modularity(edges, labels) >= 0.4
        assert max(sizes.values()) < 0.1 * len(rows)
