"""Check queries on a tiny synthetic dataset against results computed by hand or with NumPy."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from gridloom.queries import (
    cells,
    dense,
    large_graph,
    listed_graphs,
    products,
    profiles,
    streams,
)
from tests import odd_tables
from tests.frames import sorted_rows


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def nonzero_cells(array: np.ndarray, *key) -> list[tuple]:
    return [(*key, i, j, v) for (i, j), v in np.ndenumerate(array) if v != 0]


A = np.array([[3, -4], [0, 2.5]])
X = np.array([1.0, 2.0])
# large_graph input: the triangle 0 -> 1 -> 2 <- 0, plus 2 -> 3. listed_graphs input: a 3-cycle.
EDGES = np.array([[0, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 0, 0]])
DEGREES = np.array([2, 2, 3, 1])
RING = np.roll(np.eye(3), 1, axis=1)

TABLES = {
    "matrix_cells": [
        (1, "a", 0, 0, 12.0, timestamp_at(0)),
        (2, "a", 0, 0, 3.0, timestamp_at(0.1)),
        (3, "a", 0, 1, -4.0, timestamp_at(0.9)),
        (4, "a", 1, 1, 2.5, timestamp_at(1)),
        (5, "a", -1, 1, 1.0, timestamp_at(1)),
        (6, "b", 0, 1, 1.0, None),
        (7, "b", 1, 0, 1.0, None),
        (8, "b", 1, 50, 0.0, None),
        (2, "a", 0, 0, 3.0, timestamp_at(0.1)),
    ],
    "vector_entries": list(enumerate(X)),
    "dense_lines": list(enumerate(["0 0 1", "0 1 0", "1 1 2", "0 0 0", "0 60 1"])),
    "operand_lines": [("x", 0, "[ 1]"), ("x", 1, "[ 2]")],
    "graph_edges": [
        (1, 0, 1, 1.0, timestamp_at(0)),
        (2, 1, 2, 2.0, timestamp_at(24)),
        (3, 0, 2, 5.0, timestamp_at(1)),
        (4, 2, 3, 1.0, timestamp_at(26)),
        (5, 0, 1, 7.0, timestamp_at(24)),
        (1, 0, 1, 1.0, timestamp_at(0)),
    ],
    "vertex_labels": [(0, "p"), (1, "p"), (2, "q")],
    "graph_files": [(1, "ring", 3), (2, "edge", 3)],
    "graph_lines": [
        *((1, 5, "0 1 1"), (1, 9, "1 2 1"), (2, 0, "0 1 1")),
        *((1, 7, "2 0 1"), (1, 6, "1 2 1")),
    ],
    "lineitem": [
        (1, 10, 100, 2.0, "A"),
        (2, 10, 200, 3.0, "R"),
        (2, 11, 100, 4.0, "A"),
    ],
}

EXPECTED = {
    profiles.structure_check: [("a", 5.5, 1, 1, 1), ("b", 0, 1, 0, 2)],
    profiles.axis_profile: [
        ("a", "row", 0, 2, 2, -1, 7, 5),
        ("a", "row", 1, 1, 1, 2.5, 2.5, 2.5),
        ("a", "col", 0, 1, 1, 3, 3, 3),
        ("a", "col", 1, 2, 2, -1.5, 6.5, 22.25**0.5),
        ("b", "row", 0, 1, 1, 1, 1, 1),
        ("b", "row", 1, 2, 1, 1, 1, 1),
        ("b", "col", 0, 1, 1, 1, 1, 1),
        ("b", "col", 1, 1, 1, 1, 1, 1),
        ("b", "col", 50, 1, 0, 0, 0, 0),
    ],
    profiles.block_stats: [("a", 1, 3.0, 3), ("b", 2, 1.5, 2)],
    profiles.operand_dimension_check: [
        ("a", "long", 2, 0, False, 3, 2),
        ("a", "x", 2, 2, True, 0, 0),
        ("b", "long", 51, 0, False, 2, 2),
        ("b", "x", 51, 2, False, 0, 0),
    ],
    cells.truncate_values: [
        *nonzero_cells(np.trunc(A), "a"),
        *(("b", 0, 1, 1), ("b", 1, 0, 1), ("b", 1, 50, 0)),
    ],
    dense.infer_dense_shape: [(2, 2, 3, 1, 1)],
    products.chain_matvec: list(enumerate(A @ A.T @ X[::-1])),
    products.order_supplier_product: [
        (1, 100, 2),
        (1, 200, -2),
        (2, 100, 7),
        (2, 200, -3),
    ],
    large_graph.two_hop_walks: nonzero_cells(EDGES + EDGES @ EDGES),
    large_graph.cheapest_two_hop: [
        *((0, 1, 1, 1), (0, 2, 3, 2), (0, 3, 6, 2)),
        *((1, 2, 2, 1), (1, 3, 3, 2), (2, 3, 1, 1)),
    ],
    large_graph.vertex_degrees: [
        (0, 2, 0, 0),
        (1, 1, 1, 0),
        (2, 1, 2, 0),
        (3, 0, 1, 0),
    ],
    large_graph.normalized_laplacian: nonzero_cells(
        np.eye(4) - (EDGES + EDGES.T) / np.sqrt(np.outer(DEGREES, DEGREES))
    ),
    large_graph.graph_contraction: [
        ("p", "p", 1, 1 / 3),
        ("p", "q", 2, 2 / 3),
        ("q", "unknown", 1, 1),
    ],
    listed_graphs.shallow_violations: [
        (2, i, j, i + j == 2) for i, j in ((0, 2), (1, 0), (1, 2), (2, 0), (2, 1))
    ],
    listed_graphs.transitive_closure: [
        *nonzero_cells(RING + 2 * RING @ RING, 1),
        (2, 0, 1, 1),
    ],
    listed_graphs.graph_diameter: [(1, 0, 2, 1.5), (2, 5, None, 1.0)],
    listed_graphs.transition_matrix_power: [
        *nonzero_cells(np.linalg.matrix_power(RING, 8), 1),
        *((2, 0, 1, 1), (2, 1, 1, 1), (2, 2, 2, 1)),
    ],
    streams.stream_cell_upsert: [
        *(("a", 0, 0, 3, 2), ("a", 0, 1, -4, 3), ("a", 1, 1, 2.5, 4)),
        *(("b", 0, 1, 1, 6), ("b", 1, 0, 1, 7), ("b", 1, 50, 0, 8)),
    ],
    streams.stream_matvec: list(zip(range(2), A @ X, (2, 1))),
    streams.stream_write_stats: [
        ("a", timestamp_at(0), 3, 0, 3, 13),
        ("a", timestamp_at(1), 2, 1, 1, 2.5),
    ],
    streams.stream_tile_fullness: [(0, 0, 3, 1, False), (0, 1, 1, 1, False)],
    streams.stream_shallow_verdicts: [(1, 3, True, 7), (2, 1, False, None)],
    streams.stream_adjacency: [
        *(
            (0, 1, 2, timestamp_at(0), timestamp_at(24)),
            (0, 2, 1, timestamp_at(1), timestamp_at(1)),
        ),
        *(
            (1, 2, 1, timestamp_at(24), timestamp_at(24)),
            (2, 3, 1, timestamp_at(26), timestamp_at(26)),
        ),
    ],
    streams.stream_two_hop_walks: [(1, 2, 0, 1, 2), (2, 4, 1, 2, 3)],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_expected_result(spark, tiny_dir, query):
    actual = sorted_rows(zip(*query(spark, tiny_dir).toArrow().to_pydict().values()))
    for row, expected in zip(actual, sorted_rows(EXPECTED[query]), strict=True):
        assert [pytest.approx(v) if isinstance(v, float) else v for v in row] == list(
            expected
        )
