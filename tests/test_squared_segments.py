"""Tests for squaring the adjacency matrices of multiple graphs into row segments."""

from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from gridloom.graph import shallow
from gridloom.operators.cells import segment_value
from gridloom.plans.grids import segment_columns
from gridloom.plans.workspace import create_local_frame
from tests.frames import collect_rows

GRAPHS_SCHEMA = "graph_id bigint, n_vertices bigint"


def make_edges_df(spark, adjacency: np.ndarray):
    edges = [(1, int(i), int(j), 1) for i, j in np.argwhere(adjacency)]
    return create_local_frame(
        spark, edges, "graph_id bigint, i bigint, j bigint, v bigint"
    )


def collect_segment_cells(segments):
    j = col("j")
    cells = segments.withColumn("j", explode(segment_columns()))
    return collect_rows(
        cells.select("graph_id", "i", "j", shallow.edge_value(j), segment_value(j))
    )


def test_squares_multi_segment_graph_with_hub(spark, either_plan):
    a = (np.random.default_rng(0).random((130, 130)) < 0.03).astype(int)
    a[62, :] = a[:, 62] = 1
    a[5, :] = 0
    square = a @ a
    segments = shallow.squared_segments(
        make_edges_df(spark, a), create_local_frame(spark, [(1, 130)], GRAPHS_SCHEMA)
    )
    assert collect_segment_cells(segments) == [
        (1, i, j, a[i, j], square[i, j]) for i, j in np.ndindex(a.shape)
    ]
    totals = segments.agg(F.sum("n_edges"), F.sum("n_walks")).first()
    assert totals == (a.sum(), a.sum() + square.sum())


def test_handles_duplicate_empty_and_null_size_graphs(spark):
    graph_rows = [(1, 2), (1, 2), (2, 1), (3, 0), (4, None), (None, 1)]
    graphs = create_local_frame(spark, graph_rows, GRAPHS_SCHEMA)
    segments = shallow.squared_segments(
        make_edges_df(spark, np.array([[1, 1], [0, 0]])), graphs
    )
    assert collect_segment_cells(segments) == [
        (None, 0, 0, 0, 0),
        (1, 0, 0, 1, 1),
        (1, 0, 1, 1, 1),
        (1, 1, 0, 0, 0),
        (1, 1, 1, 0, 0),
        (2, 0, 0, 0, 0),
    ]
    assert collect_rows(shallow.verdicts_from_segments(segments, graphs, False)) == [
        (None, 0, 0, 0, True, None, None),
        (1, 2, 4, 1, False, 1, 0),
        *((graph_id, 0, 0, 0, True, None, None) for graph_id in (2, 3, 4)),
    ]


def test_join_emits_one_row_per_edge_and_segment_not_per_walk(spark, monkeypatch):
    product_terms_spy = Mock(wraps=shallow.product_terms)
    edges = make_edges_df(spark, np.ones((40, 40)))
    graphs = create_local_frame(spark, [(1, 40)], GRAPHS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(shallow, "product_terms", product_terms_spy)
        segments = shallow.squared_segments(edges, graphs)
    assert shallow.product_terms(*product_terms_spy.call_args.args).count() == 40 * 40
    assert {row[-1] for row in collect_segment_cells(segments)} == {40}
