"""Tests for cell operators and matrix profiles, against hand-computed results."""

import math

import numpy as np
import pytest

from gridloom import schemas
from gridloom.operators import cells, documents, profile, randomized
from gridloom.operators.algebra import normalize_columns
from gridloom.plans.workspace import create_local_frame
from tests.frames import physical_plan, collect_rows, make_sparse_matrix

A = [[1, 2, 0], [0, -1, 3]]
B = [[2, 1], [-1, 0], [0, 4]]


def test_deduplicates_coordinates_by_sum_last_or_distinct(spark):
    rows = [(0, 0, 2.0, 1), (0, 0, 5.0, 3), (0, 0, 2.0, 2)]
    duplicates_df = create_local_frame(spark, rows, f"{schemas.MATRIX}, n int")
    assert collect_rows(cells.merge_duplicates(duplicates_df, "sum")) == [(0, 0, 9.0)]
    assert collect_rows(cells.merge_duplicates(duplicates_df, "last", "n")) == [
        (0, 0, 5.0)
    ]
    assert collect_rows(cells.distinct_cells(duplicates_df)) == [
        (0, 0, 2.0),
        (0, 0, 5.0),
    ]
    with pytest.raises(ValueError, match="order_by"):
        cells.merge_duplicates(duplicates_df, "last")


def test_cells_sort_numerically_not_lexicographically(spark):
    rows = [(10, 0, 1.0), (9, 10, 1.0), (9, 2, 5.0), (9, 2, -5.0)]
    assert cells.sort_cells(
        create_local_frame(spark, rows, schemas.MATRIX)
    ).collect() == sorted(rows)


def test_matrix_row_includes_zeros(spark):
    assert collect_rows(cells.matrix_row(make_sparse_matrix(spark, A), 1, (2, 3))) == [
        (0, 0),
        (1, -1),
        (2, 3),
    ]
    assert collect_rows(cells.matrix_row(make_sparse_matrix(spark, A), 2, (2, 3))) == []


def test_densify_across_row_segments(spark):
    array = np.zeros((3, 127))
    array[1, [0, 62, 63, 126]] = [1, 2, 3, 4]
    dense = cells.densify(make_sparse_matrix(spark, array), array.shape)
    assert "Python" not in physical_plan(dense) and "NestedLoop" not in physical_plan(
        dense
    )
    assert collect_rows(dense) == [
        (*coords, value) for coords, value in np.ndenumerate(array)
    ]


def test_dense_rows_include_empty_rows(spark):
    rows = cells.to_dense_rows(make_sparse_matrix(spark, A), (3, 4))
    assert collect_rows(rows) == [
        (0, [1, 2, 0, 0]),
        (1, [0, -1, 3, 0]),
        (2, [0, 0, 0, 0]),
    ]


@pytest.mark.parametrize(("base", "id_"), [(1, "1-2"), (0, "0-1")])
def test_cell_documents_round_trip(spark, base, id_):
    cell = make_sparse_matrix(spark, [[0, 2]])
    document = documents.to_cell_documents(cell, base)
    assert collect_rows(document) == [(id_, (base, base + 1, 2.0))]
    assert collect_rows(documents.from_cell_documents(document, base)) == collect_rows(
        cell
    )


def test_product_report_and_pair_density(spark):
    operands = (
        make_sparse_matrix(spark, A),
        make_sparse_matrix(spark, B),
        (2, 3),
        (3, 2),
    )
    assert collect_rows(profile.product_report(*operands)) == [
        ("A", 4, 4, 2, 2 / 3, math.sqrt(15)),
        ("B", 4, 4, 2, 2 / 3, math.sqrt(22)),
        ("C", 3, 3, 1, 3 / 4, math.sqrt(146)),
    ]
    assert collect_rows(profile.pair_density(*operands)) == [(2 / 3, 4.0)]


def test_matrix_stats_counts_explicit_zero_as_stored(spark):
    with_zero = make_sparse_matrix(spark, A).union(
        create_local_frame(spark, [(0, 2, 0.0)], schemas.MATRIX)
    )
    assert collect_rows(profile.matrix_stats(with_zero, (2, 3))) == [(5, 4, 1, 5 / 6)]


def test_profiles_handle_empty_matrix(spark):
    empty = make_sparse_matrix(spark, [[0]])
    assert collect_rows(profile.frobenius_norm(empty)) == [(0.0,)]
    assert collect_rows(profile.infer_shape(empty)) == [(None, None, 0, 0, True)]


def test_profiles_handle_cell_count_beyond_int64(spark):
    size = 10**18
    corner_cell = create_local_frame(spark, [(size - 1, size - 1, 1.0)], schemas.MATRIX)
    assert profile.matrix_profile(corner_cell).first().zero_count == size**2 - 1
    assert collect_rows(profile.is_full(corner_cell, (size, size))) == [(False, False)]


@pytest.mark.parametrize("scale", [1e-200, 1.0, 1e200])
def test_norms_do_not_overflow_or_underflow(spark, scale):
    column = make_sparse_matrix(spark, [[3 * scale], [-4 * scale]])
    assert profile.frobenius_norm(column).first().norm / scale == pytest.approx(5)
    assert [v for _, _, v in collect_rows(normalize_columns(column))] == pytest.approx(
        [0.6, -0.8]
    )


@pytest.mark.parametrize(
    ("size", "hole", "expected"),
    [
        (2, np.s_[:0], (4, True, True)),
        (3, np.s_[:0], (4, True, True)),
        (2, np.s_[3, 3], (4, False, False)),
        (2, np.s_[2:, 2:], (3, True, False)),
    ],
    ids=["full", "clipped", "missing-cell", "missing-tile"],
)
def test_tile_fullness(spark, size, hole, expected):
    array = np.ones((4, 4))
    array[hole] = 0
    report = profile.tile_fullness(make_sparse_matrix(spark, array), (4, 4), size)
    assert collect_rows(report.select("n_blocks", "stored_blocks_full", "is_full")) == [
        expected
    ]


def test_random_sparse_matrix_keeps_last_nonzero_draw_per_cell(spark):
    kwargs = {"size": 3, "density": 20.0, "value_range": 2, "seed": 5}
    draws = collect_rows(randomized.random_draws(spark, **kwargs))
    assert {v for *_, v in draws} == {-2, -1, 1}
    expected = {(i, j): v for _, i, j, v in draws}
    matrix = collect_rows(randomized.random_sparse_matrix(spark, **kwargs))
    assert {(i, j): v for i, j, v in matrix} == expected
    assert (
        collect_rows(randomized.random_draws(spark, **{**kwargs, "seed": 6})) != draws
    )


def test_random_projection_applies_same_linear_map_to_all_rows(spark):
    array = [[1, 2, 0], [0, 1, 4], [1, 3, 4]]
    rows = collect_rows(
        randomized.random_projection(make_sparse_matrix(spark, array), width=70, seed=1)
    )
    first, second, total = (np.array(vals) for _, vals in rows)
    assert len(total) == 70 and first + second == pytest.approx(total)
