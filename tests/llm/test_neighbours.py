"""Test approximate nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from gridloom.llm import queries
from gridloom.llm.dimension_scan import Vectors, scan_nearest
from gridloom.llm.neighbours import build_index, measure_recall, search
from gridloom.plans.workspace import create_local_frame
from tests.frames import collect_rows
from tests.llm import corpora


def make_embeddings(spark, rows):
    return create_local_frame(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = [
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        neighbours += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(distances)[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 3 * rng.normal(size=(30, dim))
    return centres[rng.integers(30, size=count)] + rng.normal(size=(count, dim))


def test_recall_and_distances_on_sample_embeddings(spark, sample_dir):
    vectors = {
        r["vec_id"]: r["embedding"]
        for r in corpora.read_table_rows(sample_dir, "embeddings")
    }
    expected = brute_force_knn(vectors, sorted(n for n in vectors if n % 100 == 0))
    actual = collect_rows(queries.nearest_embeddings(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


def test_clustered_vectors_need_few_probes(spark, nothing_is_small):
    vectors = dict(enumerate(make_clustered_vectors(2000, 40).tolist()))
    embeddings = make_embeddings(spark, vectors.items())
    index = build_index(embeddings, sample_values=40_000)
    query_df = embeddings.filter("vec_id % 20 = 0")
    assert index.entries.count() == 2000
    assert index.n_probes < len(index.tree.centroids) / 4
    expected = brute_force_knn(vectors, list(range(0, 2000, 20)))
    assert recall(collect_rows(search(index, query_df, tile_rows=4)), expected) >= 0.9
    assert measure_recall(index, query_df) == recall(
        collect_rows(search(index, query_df)), expected
    )


def test_scan_prunes_most_dimensions():
    points = make_clustered_vectors(4000, 128)
    candidates = Vectors(np.arange(4000), points, points)
    query_vectors = Vectors(*(column[:20] for column in candidates))
    inf_bounds = np.full(20, math.inf)
    neighbours, n_read = scan_nearest(
        query_vectors, candidates, inf_bounds, 10, caution=2.1
    )
    expected = [
        row[2]
        for row in brute_force_knn(dict(enumerate(points.tolist())), list(range(20)))
    ]
    assert np.mean(neighbours.ids == expected) > 0.95
    assert n_read < 0.35 * 20 * points.size
    assert (
        scan_nearest(query_vectors, candidates, inf_bounds, 10, caution=math.inf)[
            0
        ].ids.tolist()
        == expected
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [1.0, 0.0],
        -4: [1e30, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [0.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = corpora.with_clashing_columns(make_embeddings(spark, rows))
    actual = collect_rows(search(build_index(embeddings), embeddings))
    assert actual == brute_force_knn(valid_vectors, sorted(valid_vectors))


def test_vectors_of_different_lengths_are_treated_as_zero_padded(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [3.0, 4.0],
        3: [1.0],
        4: [1.0, 0.0, 0.0, 2.0],
    }
    embeddings = make_embeddings(spark, vectors.items())
    padded = {n: vector + [0.0] * (4 - len(vector)) for n, vector in vectors.items()}
    assert collect_rows(search(build_index(embeddings), embeddings)) == brute_force_knn(
        padded, list(padded)
    )


def test_inverted_lists_stay_bounded_when_table_exceeds_sample_size(spark):
    points = make_clustered_vectors(10_000, 16)
    points[:500] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_embeddings(spark, vectors.items())
    index = build_index(embeddings, sample_values=16 * 64, list_rows=150)
    *other_sizes, largest_size = sorted(
        size for _, size in index.entries.groupBy("list").count().collect()
    )
    assert len(index.tree.centroids) == 4 and index.n_probes < len(other_sizes) / 4
    assert (
        max(*other_sizes, largest_size - 500) <= 150
        and sum(other_sizes) + largest_size == 10_000
    )
    expected = brute_force_knn(vectors, list(range(0, 10_000, 100)))
    assert (
        recall(
            collect_rows(search(index, embeddings.filter("vec_id % 100 = 0"))), expected
        )
        >= 0.9
    )


def test_handles_ties_among_duplicates_and_lists_shorter_than_k(spark):
    vectors = {n: [1.0, 2.0] if n < 300 else [50.0, n] for n in range(304)}
    embeddings = make_embeddings(spark, vectors.items())
    query_df = embeddings.filter("vec_id IN (0, 299, 303)")
    neighbours_df = search(build_index(embeddings), query_df, n_probes=1, tile_rows=32)
    assert collect_rows(neighbours_df) == brute_force_knn(vectors, [0, 299, 303])


def test_handles_empty_and_single_row_tables(spark):
    empty_df = make_embeddings(spark, [])
    one_row_df = make_embeddings(spark, [(0, [1.0])])
    for indexed_df, query_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert search(build_index(indexed_df), query_df).isEmpty()
