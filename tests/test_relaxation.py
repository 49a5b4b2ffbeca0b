"""Tests for edge relaxation along a chain attached to a large graph."""

import threading

from gridloom.graph import relaxation
from gridloom.plans.workspace import create_local_frame
from tests.frames import make_graph, collect_rows


def test_chain_iterations_skip_converged_subgraph(spark, large_data_plans, monkeypatch):
    edge_counts = []
    relax_steps = relaxation.relax_steps
    test_thread = threading.current_thread()

    def relax_steps_spy(edges, *args, **kwargs):
        if threading.current_thread() is test_thread:
            edge_counts.append(edges.count())
        return relax_steps(edges, *args, **kwargs)

    monkeypatch.setattr(relaxation, "relax_steps", relax_steps_spy)
    edges = {(leaf, 0) for leaf in range(1, 1000)} | {
        (v + 1, v) for v in range(999, 1005)
    }
    seeds = create_local_frame(spark, [(0, 0)], "i bigint, value bigint")
    result = relaxation.relax(make_graph(spark, edges), seeds)
    assert collect_rows(result) == [(v, max(min(v, 1), v - 998)) for v in range(1006)]
    assert edge_counts == [1005, 5]
