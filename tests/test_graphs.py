"""Tests for graph operators on worst-case inputs: stars, chains, rings and very large vertex IDs."""

import random
import threading

import pytest
from pyspark.errors import PySparkException

from gridloom.graph import (
    components,
    cores,
    forest,
    markov,
    modularity,
    paths,
    shallow,
    walks,
)
from gridloom.graph.edges import adjacency
from gridloom.graph.structure import triangle_counts
from gridloom.operators.cells import transpose
from gridloom.plans.workspace import materialize, create_local_frame
from tests import brute_force
from tests.frames import make_graph, collect_rows, written_tables


def ring(n: int, start: int = 0) -> set:
    return {(start + i, start + (i + 1) % n) for i in range(n)}


def symmetrize_edges(edges) -> set:
    return set(edges) | brute_force.reverse_edges(edges)


def random_edges(n: int, count: int, seed: int) -> set:
    rng = random.Random(seed)
    return {(rng.randrange(n), rng.randrange(n)) for _ in range(count)}


def large_star(spark, n: int):
    spokes = spark.range(1, n).selectExpr("id AS i", "0L AS j", "1L AS v")
    return materialize(spokes.unionByName(transpose(spokes)))


SHALLOW_CASES = {
    "triangle": (3, ring(3)),
    "square": (4, ring(4)),
    "only-the-antidiagonal-missing": (4, symmetrize_edges([(0, 1), (1, 2), (2, 3)])),
    "no-edges": (3, set()),
    "two-vertices": (2, {(0, 1)}),
    "late-witness": (130, symmetrize_edges([(0, i) for i in range(130)]) - {(127, 0)}),
    "several-segments": (127, random_edges(127, 3000, 1)),
}


@pytest.mark.parametrize("case", SHALLOW_CASES)
def test_is_shallow_matches_brute_force(spark, case):
    n, edges = SHALLOW_CASES[case]
    expected = []
    for exempt_antidiagonal in (False, True):
        violations = brute_force.two_hop_violations(edges, n, exempt_antidiagonal)
        expected.append(
            (
                exempt_antidiagonal,
                n,
                not violations,
                len(violations),
                *min(violations, default=(None, None)),
            )
        )
    assert collect_rows(shallow.is_shallow(make_graph(spark, edges), n)) == expected


@pytest.mark.parametrize("exempt_antidiagonal", [True, False])
def test_shallow_verdicts_match_brute_force(spark, either_plan, exempt_antidiagonal):
    cases = list(enumerate(SHALLOW_CASES.values()))
    sizes = [(g, n) for g, (n, _) in cases]
    graphs = create_local_frame(spark, sizes, "graph_id bigint, n_vertices bigint")
    edge_rows = [(g, *edge) for g, (_, edges) in cases for edge in edges]
    edges = create_local_frame(spark, edge_rows, "graph_id bigint, i bigint, j bigint")
    verdicts = collect_rows(
        shallow.shallow_verdicts(edges, graphs, exempt_antidiagonal)
    )
    for verdict, (n, pairs) in zip(verdicts, SHALLOW_CASES.values(), strict=True):
        violations = brute_force.two_hop_violations(pairs, n, exempt_antidiagonal)
        assert verdict[3:] == (
            len(violations),
            not violations,
            *min(violations, default=(None, None)),
        )


def test_is_shallow_does_not_enumerate_vertices(spark):
    n = 10**17
    verdicts = collect_rows(
        shallow.is_shallow(make_graph(spark, [(0, 1), (1, n - 1)]), n)
    )
    assert verdicts == [
        (False, n, False, n * (n - 1) - 3, 0, 2),
        (True, n, False, n * (n - 2) - 2, 0, 2),
    ]


def test_is_shallow_does_not_enumerate_walks_through_hub(spark):
    n = 200_000
    verdicts = collect_rows(shallow.is_shallow(large_star(spark, n), n))
    assert verdicts == [
        (exempt_antidiagonal, n, True, 0, None, None)
        for exempt_antidiagonal in (False, True)
    ]


def test_two_hop_reach_does_not_materialize_walks_through_many_hubs(spark):
    n_stars, size = 200, 501
    spokes = spark.range(n_stars * size).selectExpr(
        "id AS i", f"id - id % {size} AS j", "1L AS v"
    )
    edges = materialize(spokes.unionByName(transpose(spokes)).filter("i <> j"))
    with written_tables() as tables:
        reach = walks.two_hop_reach(edges)
    assert max(table.n_rows for table in tables) <= edges.count()
    assert collect_rows(reach.groupBy("n_out", "n_in").count()) == [
        (size - 1, size - 1, n_stars * size)
    ]


def test_link_suggestions_do_not_enumerate_walks_through_hub(spark):
    suggestions = walks.link_suggestions(large_star(spark, 100_000), k=2)
    counts = suggestions.groupBy("place", "j", "n_walks").count()
    assert collect_rows(counts) == [
        (1, 1, 1, 99_998),
        (1, 2, 1, 1),
        (2, 2, 1, 99_997),
        (2, 3, 1, 2),
    ]


def test_two_hop_reach_when_most_vertices_are_hubs(spark, large_data_plans):
    edges = random_edges(120, 800, 2)
    reachable_pairs = {(i, j) for i in range(120) for j in range(120) if i != j}
    reachable_pairs -= set(brute_force.two_hop_violations(edges, 120, False))
    successors = brute_force.successors(reachable_pairs)
    predecessors = brute_force.successors(brute_force.reverse_edges(reachable_pairs))
    expected = [
        (v, len(successors[v]), len(predecessors[v]))
        for v in sorted(brute_force.vertices_of(edges))
    ]
    assert collect_rows(walks.two_hop_reach(make_graph(spark, edges))) == expected


def test_triangle_counts_do_not_enumerate_hub_neighbour_pairs(spark):
    edges = large_star(spark, 200_000).union(make_graph(spark, [(1, 2), (3, 2)]))
    counts = (
        triangle_counts(edges)
        .filter("n_triangles > 0")
        .select("vertex_id", "n_triangles")
    )
    assert collect_rows(counts) == [(0, 2), (1, 1), (2, 2), (3, 1)]


def test_adjacency_raises_on_out_of_range_vertex(spark):
    with pytest.raises(PySparkException, match="outside the shape 3x3"):
        adjacency(make_graph(spark, [(0, 3)]), n_vertices=3).collect()


def test_shortest_paths_on_long_chain(spark):
    n = 1500
    chain = make_graph(spark, symmetrize_edges([(i, i + 1) for i in range(n - 1)]))
    actual = collect_rows(paths.shortest_path_hops(chain, spark.range(1).toDF("i")))
    assert actual == [(i, i, i - 1 if i else None) for i in range(n)]


def test_weak_components_of_long_path_and_grid(spark):
    path_vertices = random.Random(3).sample(range(2000), 2000)
    grid = {(5000 + v, 5000 + v + step) for v in range(900) for step in (1, 30)}
    edges = set(zip(path_vertices, path_vertices[1:])) | grid | {(2**62, 2**62 + 1)}
    expected = brute_force.strong_components(symmetrize_edges(edges))
    assert collect_rows(components.weak_components(make_graph(spark, edges))) == sorted(
        expected
    )


def test_strong_components_of_chained_rings(spark):
    edges = ring(200, 1000) | random_edges(60, 80, 4) | {(1000, 100)}
    for start in range(100, 130, 3):
        edges |= ring(3, start) | {(start, start + 3)}
    expected = brute_force.strong_components(edges)
    assert collect_rows(
        components.strong_components(make_graph(spark, edges))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "cluster",
    [
        lambda edges: modularity.modularity_clusters(edges, seed=1),
        markov.markov_clusters,
    ],
    ids=["modularity", "markov"],
)
def test_clustering_separates_loosely_connected_cliques(spark, cluster):
    cliques = {(i, j) for i in range(32) for j in range(i) if i // 8 == j // 8}
    clusters = cluster(
        make_graph(spark, cliques | {(7, 8), (15, 16), (23, 24), (99, 99)})
    )
    expected = [(vertex, vertex - vertex % 8) for vertex in range(32)] + [(99, 99)]
    assert collect_rows(clusters.select("vertex_id", "cluster_id")) == expected


def test_markov_clustering_treats_tied_flows_equally_and_limits_live_tables(spark):
    bipartite = {(i, j) for i in range(40) for j in range(40, 80)}
    star = {(100, leaf) for leaf in range(101, 2100)}
    with written_tables() as tables:
        ring_with_chord = ring(30, 5000) | {(5000, 5009)}
        clusters = markov.markov_clusters(
            make_graph(spark, bipartite | star | ring_with_chord)
        )
    sizes = collect_rows(
        clusters.filter("vertex_id < 5000")
        .select("cluster_id", "cluster_size")
        .distinct()
    )
    assert sizes == [(0, 40), (40, 40), (100, 2000)]
    assert len(tables) > 15 and max(table.n_alive for table in tables) <= 4


@pytest.mark.parametrize(("size", "density"), [(100, 0.3), (200, 0.1), (400, 0.05)])
def test_markov_clustering_does_not_split_large_sparse_communities(
    spark, size, density
):
    rng = random.Random(size)
    pairs = ((i, j) for i in range(4 * size) for j in range(i - i % size, i))
    edges = {pair for pair in pairs if rng.random() < density} | random_edges(
        4 * size, size, 6
    )
    clusters = markov.markov_clusters(make_graph(spark, edges))
    assert clusters.select("cluster_id").distinct().count() == 4
    assert collect_rows(clusters) == [
        (vertex, vertex - vertex % size, size) for vertex in range(4 * size)
    ]


def test_markov_clustering_keeps_edges_of_high_degree_vertices(spark):
    clique = spark.range(1002).toDF("i").crossJoin(spark.range(1002).toDF("j"))
    clusters = markov.markov_clusters(clique)
    assert clusters.select("cluster_id").distinct().count() == 1
    assert collect_rows(clusters) == [(vertex, 0, 1002) for vertex in range(1002)]


def test_markov_clustering_merges_flows_that_converge_to_near_ties(spark):
    near_clique = {(i, j) for i in range(200) for j in range(i) if i // 2 != j // 2}
    clusters = markov.markov_clusters(make_graph(spark, near_clique))
    assert clusters.select("cluster_id").distinct().count() == 1


def test_markov_clustering_does_not_replicate_hub_row_to_leaves(spark):
    clusters = markov.markov_clusters(large_star(spark, 50_000))
    assert collect_rows(clusters.select("cluster_id", "cluster_size").distinct()) == [
        (0, 50_000)
    ]


def test_markov_clustering_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not come to rest"):
        markov.markov_clusters(make_graph(spark, random_edges(30, 60, 5)), max_steps=1)


def test_spanning_forest_with_long_chain_of_minimum_weight_edges(spark):
    edge_rows = [(n + 1, n, float(n)) for n in range(300)] + [(0, 300, 299.0)]
    edges = create_local_frame(spark, edge_rows, "i bigint, j bigint, weight double")
    expected = sorted([(0, 300, 299.0), *((n, n + 1, n) for n in range(299))])
    assert collect_rows(forest.minimum_spanning_forest(edges)) == expected


def test_core_numbers_of_clique_attached_to_large_star(spark):
    clique = make_graph(
        spark, [(i, j) for i in range(6) for j in range(i)] + [(-1, -1)]
    )
    result = cores.core_numbers(large_star(spark, 100_000).union(clique))
    assert collect_rows(result.groupBy("core_number").count()) == [
        (0, 1),
        (1, 99_994),
        (5, 6),
    ]


def test_core_numbers_converge_in_few_steps_on_long_chains(spark, monkeypatch):
    step_threads, original_lower = [], cores._lower

    def record_steps(*args):
        state, decreases = original_lower(*args)
        step_threads.extend([threading.current_thread()] * len(decreases))
        return state, decreases

    monkeypatch.setattr(cores, "_lower", record_steps)
    path_vertices = random.Random(0).sample(range(10_000), 10_000)
    path = set(zip(path_vertices, path_vertices[1:]))
    ladder = {
        (v, w) for v in range(10_000, 11_000) for w in (v ^ 1, v + 2) if w < 11_000
    }
    dumbbell = {(v, v + 1) for v in range(11_000, 11_999)} | {
        (11_000, 11_002),
        (11_999, 11_997),
    }
    actual = collect_rows(
        cores.core_numbers(make_graph(spark, path | ladder | dumbbell))
    )
    assert actual == [(vertex, 1 + (vertex >= 10_000)) for vertex in range(12_000)]
    assert step_threads.count(threading.current_thread()) < 30
