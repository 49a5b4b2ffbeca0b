"""Tests for cluster assignment in a single modularity optimization step."""

from gridloom.graph import modularity
from gridloom.plans.joins import KeySplit, split_skewed_keys
from gridloom.plans.workspace import create_local_frame
from tests.frames import physical_plan, collect_rows


def test_best_clusters_shuffles_once_and_is_unchanged_by_salting(
    spark, large_data_plans
):
    labels = {leaf: min(leaf, 8) for leaf in range(1, 13)}
    volumes = {leaf: 5 if label == 8 else 1 for leaf, label in labels.items()}
    assignment_rows = [
        (0, 12, 0, 12),
        *((leaf, 1, labels[leaf], volumes[leaf]) for leaf in labels),
    ]
    candidate_rows = [(0, labels[leaf], volumes[leaf], 1) for leaf in labels]
    candidate_rows += [(leaf, 0, 12, 1) for leaf in range(1, 5)]
    assignments = create_local_frame(
        spark, assignment_rows, "i bigint, degree bigint, label bigint, volume bigint"
    )
    candidates = create_local_frame(
        spark, candidate_rows, "i bigint, label bigint, volume bigint, v bigint"
    )
    expected = [
        (0, 12, 8, True),
        *((v, 1, 0 if v < 5 else labels[v], v < 5) for v in labels),
    ]

    unsalted = modularity._best_clusters(
        assignments, candidates, 24, 0, KeySplit(["i"], {}), 4
    )
    assert physical_plan(unsalted).count("Exchange") == 1
    assert collect_rows(unsalted) == expected
    key_split = split_skewed_keys(candidates, ["i"])
    assert key_split.columns
    assert (
        collect_rows(
            modularity._best_clusters(assignments, candidates, 24, 0, key_split, 4)
        )
        == expected
    )
