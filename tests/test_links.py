"""Tests for the link prediction features of two-hop candidate pairs."""

import numpy as np
from numpy.testing import assert_allclose

from gridloom.learning import links
from tests.frames import make_graph, physical_plan, collect_rows


def test_candidate_pairs_get_features_and_labels_without_extra_joins(spark):
    edges = make_graph(spark, [(0, 1), (1, 2), (0, 3), (3, 2), (2, 0)])
    pairs = links._build_candidate_pairs(
        edges, later=make_graph(spark, [(0, 2), (1, 3)])
    )
    assert physical_plan(pairs).count("Join ") == 1
    actual = {
        (i, j): (features, is_linked)
        for i, j, features, is_linked in collect_rows(pairs)
    }
    assert list(actual) == [(0, 2), (1, 0), (2, 1), (2, 3), (3, 0)]
    assert [is_linked for _, is_linked in actual.values()] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert_allclose(
        actual[0, 2][0], [np.log(2 / np.log(3)), 1, *np.log1p([2, 2, 1, 1, 2])]
    )
