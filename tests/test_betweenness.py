"""Tests for betweenness centrality, against brute-force all-pairs shortest path counts."""

from collections import Counter
from itertools import permutations

import pytest

from gridloom.graph.collection import betweenness
from gridloom.plans.workspace import create_local_frame
from gridloom.queries import inputs, listed_graphs
from tests import brute_force
from tests.frames import collect_rows


def brute_force_betweenness(edges: list[tuple[int, int]], n: int) -> list[float]:
    successors = brute_force.successors(edges)
    distances = [brute_force.bfs_distances(source, successors) for source in range(n)]
    n_paths = [Counter([source]) for source in range(n)]
    for dist, counts in zip(distances, n_paths):
        for i in sorted(dist, key=dist.get):
            counts.update(
                {j: counts[i] for j in successors[i] if dist[j] == dist[i] + 1}
            )
    scores = [0.0] * n
    for s in range(n):
        for v, t in permutations(distances[s].keys() - {s}, 2):
            if distances[v].get(t) == distances[s][t] - distances[s][v]:
                scores[v] += n_paths[s][v] * n_paths[v][t] / n_paths[s][t]
    return scores


@pytest.mark.result(of=listed_graphs.vertex_betweenness)
def test_betweenness_matches_brute_force_for_every_listed_graph(run):
    def run_query(sql: str) -> list[tuple]:
        return brute_force.select(run.data_dir, inputs.LISTED_GRAPHS_SQL, sql)

    edges = run_query("SELECT graph_id, i, j FROM listed")
    expected = {}
    for graph_id, n in run_query("SELECT graph_id, n_vertices FROM graph_files"):
        scores = brute_force_betweenness(
            [edge[1:] for edge in edges if edge[0] == graph_id], n
        )
        expected |= {(graph_id, vertex): score for vertex, score in enumerate(scores)}
    assert len(run.rows) == len(expected)
    assert {row[:2]: row[2] for row in run.rows} == pytest.approx(expected, rel=1e-10)


def test_betweenness_is_split_across_tied_shortest_paths(spark, either_plan):
    diamond = [(0, 1), (0, 2), (1, 3), (2, 3), (3, 4), (3, 3)]
    edges = create_local_frame(
        spark, [(7, *edge) for edge in diamond], "graph_id long, i long, j long"
    )
    graphs = create_local_frame(spark, [(7, 6)], "graph_id long, n_vertices long")
    assert [row[2] for row in collect_rows(betweenness(edges, graphs))] == [
        0,
        1,
        1,
        3,
        0,
        0,
    ]
