"""Tests for sparse and tiled matrix products, against hand-computed results and NumPy."""

from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gridloom import schemas
from gridloom.operators import algebra, similarity, tiles
from gridloom.operators.cells import densify, transpose
from gridloom.operators.refresh import History, product_changes
from gridloom.operators.top_cells import product_top_k
from gridloom.plans.workspace import materialize, create_local_frame
from gridloom.settings import PAIR_CHUNK_ROWS, overriding
from tests.frames import (
    collect_array,
    physical_plan,
    collect_rows,
    make_sparse_matrix,
    make_vector,
)

A = [[1, 2, 0], [0, -1, 3]]
B = [[2, 1], [-1, 0], [0, 4]]


@st.composite
def operands(draw):
    n, k, m = (draw(st.integers(0, 7)) for _ in range(3))
    values = st.sampled_from([0.0, 0.0, 1.0, -1.0, 0.25, -3.0])
    return [draw(arrays(float, shape, elements=values)) for shape in ((n, k), (k, m))]


def test_matmul_drops_cells_that_sum_to_zero(spark, either_plan):
    product = algebra.matmul(make_sparse_matrix(spark, A), make_sparse_matrix(spark, B))
    assert collect_rows(product) == [(0, 1, 1.0), (1, 0, 1.0), (1, 1, 12.0)]


def test_matmul_keeps_tiny_values(spark):
    assert collect_rows(
        algebra.matrix_square(make_sparse_matrix(spark, [[2.0**-500]]))
    ) == [(0, 0, 2.0**-1000)]


def test_matmul_row_filter_is_pushed_down_to_scan(spark):
    a = materialize(make_sparse_matrix(spark, A))
    b = materialize(make_sparse_matrix(spark, B))
    plan = physical_plan(algebra.matmul(a, b).filter(col("i") == 1))
    assert "EqualTo(i,1)" in plan
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


@settings(max_examples=12, deadline=None, derandomize=True)
@given(pair=operands(), size=st.integers(1, 4))
def test_sparse_and_tiled_products_match_numpy(spark, pair, size):
    a, b = pair
    expected = [(*coords, value) for coords, value in np.ndenumerate(a @ b)]
    left = make_sparse_matrix(spark, a)
    right = make_sparse_matrix(spark, b)
    assert collect_rows(densify(algebra.matmul(left, right), (a @ b).shape)) == expected
    assert (
        collect_rows(tiles.block_matmul(left, right, a.shape, b.shape, size))
        == expected
    )


def test_gram_matrix_handles_real_values_and_missing_tiles(spark, either_plan):
    a = np.random.default_rng(1).normal(size=(23, 11))
    a[4:16], a[:, 4:8] = 0, 0
    gram = tiles.gram_matrix(make_sparse_matrix(spark, a), a.shape, size=4)
    assert gram.count() == 121
    assert_allclose(collect_array(gram, (11, 11)), a.T @ a, atol=1e-12)


def test_block_matmul_handles_product_larger_than_task_buffer(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BUFFER_VALUES", 10)
    a = np.arange(81.0).reshape(9, 9)
    product = tiles.block_matmul(
        make_sparse_matrix(spark, a), make_sparse_matrix(spark, a), a.shape, a.shape, 2
    )
    assert_array_equal(collect_array(product, a.shape), a @ a)


def test_block_matmul_rejects_incompatible_shapes(spark):
    with pytest.raises(ValueError, match="cannot multiply"):
        tiles.block_matmul(
            make_sparse_matrix(spark, A), make_sparse_matrix(spark, A), (2, 3), (2, 3)
        )


def test_tiles_are_clipped_to_shape_and_round_trip(spark):
    cells = make_sparse_matrix(spark, np.arange(1, 17).reshape(4, 4))
    tiles_df = tiles.to_blocks(cells, (4, 4), 3)
    assert collect_rows(tiles_df)[1:] == [
        (0, 1, 3, 1, [4, 8, 12]),
        (1, 0, 1, 3, [13, 14, 15]),
        (1, 1, 1, 1, [16]),
    ]
    assert collect_rows(tiles.from_blocks(tiles_df, 3)) == collect_rows(cells)


def test_matvec_returns_entry_for_every_row(spark, either_plan):
    product = algebra.matvec(
        make_sparse_matrix(spark, A), make_vector(spark, [1, 2, 3]), (3, 3)
    )
    assert collect_rows(product) == [(0, 5.0), (1, 7.0), (2, 0.0)]


def test_matvec_raises_on_out_of_bounds_cell(spark):
    with pytest.raises(
        PySparkException, match=r"cell \(1, 2\) lies outside the shape 2x2"
    ):
        algebra.matvec(
            make_sparse_matrix(spark, A), make_vector(spark, [1, 2]), (2, 2)
        ).collect()


def test_matrix_add_keeps_cells_that_sum_to_zero(spark):
    total = algebra.matrix_add(
        make_sparse_matrix(spark, [[1, 0, 2]]), make_sparse_matrix(spark, [[-1, 0, 0]])
    )
    assert collect_rows(total) == [(0, 0, 0.0), (0, 2, 2.0)]


def test_masked_product_of_rectangular_operands(spark, either_plan):
    mask = create_local_frame(
        spark, [(0, 0), (1, 1), (5, 0), (0, 5)], "i bigint, j bigint"
    )
    result = algebra.masked_product(
        make_sparse_matrix(spark, A), make_sparse_matrix(spark, B), mask
    )
    assert collect_rows(result) == [
        (0, 0, 0.0, 2),
        (0, 5, 0.0, 0),
        (1, 1, 12.0, 1),
        (5, 0, 0.0, 0),
    ]


def test_masked_product_does_not_scan_dense_row_per_cell(spark):
    n = 200_000
    spokes = spark.range(1, n).selectExpr("id AS i", "0L AS j", "1D AS v")
    star = materialize(spokes.unionByName(transpose(spokes)))
    result = algebra.masked_product(
        star, star, star.union(make_sparse_matrix(spark, [[1]]))
    )
    assert collect_rows(result.filter("n_terms > 0")) == [(0, 0, n - 1.0, n - 1)]


@pytest.mark.parametrize("seed", range(2))
def test_product_top_k_is_exact_with_long_rows(spark, seed):
    rng = np.random.default_rng(seed)
    density = np.array([0.95, 0.5] + [0.06] * 10)
    a = rng.integers(-2, 3, (80, 12)) * (rng.random((80, 12)) < density + 0.1)
    b = rng.integers(-3, 4, (12, 60)) * (rng.random((12, 60)) < density[:, None])
    excluded = rng.random((80, 60)) < 0.05
    expected = []
    for i, row in enumerate(a @ b * ~excluded):
        ranked = sorted(np.flatnonzero(row), key=(-row).__getitem__)
        expected += [(i, rank, j, row[j]) for rank, j in enumerate(ranked[:3], start=1)]
    with overriding(spark, {PAIR_CHUNK_ROWS.key: 16}):
        result = product_top_k(
            make_sparse_matrix(spark, a),
            make_sparse_matrix(spark, b),
            3,
            make_sparse_matrix(spark, excluded),
        )
        assert collect_rows(result) == expected


def test_product_top_k_avoids_full_product_with_two_long_rows_and_many_other_terms(
    spark,
):
    n = 100_000
    a = spark.range(2 * n).selectExpr(
        "id div 2 AS i", "id % 2 AS j", "1D + id % 2 AS v"
    )
    b = spark.range(2 * n).selectExpr(
        "id % 2 AS i", "id div 2 AS j", "1D + id div 2 % 50 AS v"
    )
    extra_ids = spark.range(2, 3002)
    a = a.union(extra_ids.selectExpr("0L", "id", "1D"))
    b = b.union(extra_ids.selectExpr("id", "id", "id / 1024"))
    result = product_top_k(materialize(a), materialize(b), 2)
    assert collect_rows(result.groupBy("place", "j", "v").count()) == [
        (1, 49, 150.0, n - 1),
        (1, 2999, 150 + 2999 / 1024, 1),
        (2, 99, 150.0, n - 1),
        (2, 2949, 150 + 2949 / 1024, 1),
    ]


def test_refresh_deletes_cell_with_no_remaining_terms(spark):
    old_ts = datetime(2020, 1, 1, tzinfo=UTC)
    new_ts = datetime(2021, 1, 1, tzinfo=UTC)
    a = [(k, "a", 0, k, 0.1 + k / 10, old_ts) for k in range(3)]
    a += [(9 + k, "a", 0, k, 0.0, new_ts) for k in range(3)]
    b = [(k, "b", k, 0, 1.0, old_ts) for k in range(3)]
    histories = (
        History(create_local_frame(spark, rows, schemas.WRITE_LOG), new_ts)
        for rows in (a, b)
    )
    changes = product_changes(
        *histories, lambda coords: make_sparse_matrix(spark, [[0.6]])
    )
    assert collect_rows(changes) == [(0, 0, 0.6, 0.0, "delete")]


def test_large_refresh_scans_write_log_at_most_twice(spark, large_data_plans):
    old_ts = datetime(2020, 1, 1, tzinfo=UTC)
    new_ts = datetime(2021, 1, 1, tzinfo=UTC)
    rows = [
        (k, "a", k % 4, k % 4, 1.0 + k // 4, new_ts if k // 4 else old_ts)
        for k in range(8)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    writes = create_local_frame(spark, rows, schemas.WRITE_LOG).mapInArrow(
        count_rows, schemas.WRITE_LOG
    )
    history = History(writes, new_ts)
    changes = product_changes(
        history, history, lambda coords: make_sparse_matrix(spark, np.eye(4))
    )
    assert collect_rows(changes) == [(k, k, 1.0, 4.0, "update") for k in range(4)]
    assert rows_read.value <= 2 * 2 * len(rows)


def test_refresh_handles_duplicate_writes_and_null_timestamps_and_ids(
    spark, either_plan
):
    old_ts = datetime(2020, 1, 1, tzinfo=UTC)
    new_ts = datetime(2021, 1, 1, tzinfo=UTC)
    a = [
        (1, "a", 0, 0, 2.0, old_ts),
        (2, "a", 0, 0, 3.0, None),
        (2, "a", 0, 0, 3.0, None),
    ]
    a += [
        (4, "a", 1, 0, 5.0, old_ts),
        (3, "a", 1, 0, 7.0, new_ts),
        (None, "a", 2, 0, 9.0, new_ts),
    ]
    b = [
        (5, "b", 0, 0, 1.0, old_ts),
        (5, "b", 0, 0, 1.0, old_ts),
        (6, "b", 0, 1, 2.0, new_ts),
    ]
    left, right, empty = (
        History(create_local_frame(spark, rows, schemas.WRITE_LOG), new_ts)
        for rows in (a, b, [])
    )
    assert collect_rows(
        product_changes(
            left, right, lambda coords: make_sparse_matrix(spark, [[2], [5]])
        )
    ) == [
        (0, 0, 2.0, 3.0, "update"),
        (0, 1, 0.0, 6.0, "insert"),
        (1, 1, 0.0, 10.0, "insert"),
    ]
    assert product_changes(
        left, empty, lambda coords: make_sparse_matrix(spark, [[0]])
    ).isEmpty()


def test_matvec_validates_vector_length_when_requested(spark):
    assert (
        algebra.matvec(
            make_sparse_matrix(spark, A), make_vector(spark, [1, 2, 3]), (2, 3), True
        ).count()
        == 2
    )
    for length in (0, 2, 4):
        with pytest.raises(
            ValueError, match=f"3 columns, but the vector {length} entries"
        ):
            algebra.matvec(
                make_sparse_matrix(spark, A),
                make_vector(spark, [1] * length),
                (2, 3),
                check_length=True,
            )


def test_large_compressible_tile_table_is_not_broadcast(spark):
    tile_exprs = (
        "id AS bi",
        "id AS bj",
        "20 AS n_rows",
        "20 AS n_cols",
        "array_repeat(1D, 400) AS vals",
    )
    for n_tiles, is_broadcast in ((100, True), (10_000, False)):
        tiles_df = materialize(spark.range(n_tiles).selectExpr(*tile_exprs))
        assert (
            "Broadcast" in physical_plan(tiles.multiply_tiles(tiles_df, tiles_df))
        ) == is_broadcast


def expected_cosines(array: np.ndarray, threshold: float) -> dict:
    normalized = array / np.linalg.norm(array, axis=0)
    return {
        pair: c
        for pair, c in np.ndenumerate(np.triu(normalized.T @ normalized, 1))
        if c >= threshold
    }


def test_similar_columns_is_exact_when_long_rows_are_deferred(spark, either_plan):
    rng = np.random.default_rng(2)
    density = np.array([1.0, 0.9, 0.4, 0.3] + [0.08] * 20)[:, None]
    array = rng.normal(0.5, 1, (24, 60)) * (rng.random((24, 60)) < density)
    actual = collect_rows(
        similarity.similar_columns(make_sparse_matrix(spark, array), 0.6, long_row=8)
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected_cosines(array, 0.6)
    )


def test_similar_columns_does_not_self_join_low_weight_dense_row(spark):
    columns = spark.range(200_000)
    dense_row = columns.selectExpr("0L AS i", "id AS j", "0.25D AS v")
    duplicate_columns = columns.selectExpr("1 + id div 2 AS i", "id AS j", "1D AS v")
    assert (
        similarity.similar_columns(dense_row.union(duplicate_columns), 0.5).count()
        == 100_000
    )


@pytest.mark.parametrize("n_pairs", [60, 200], ids=["short-rows", "long-rows"])
def test_approx_similar_columns_precision_and_recall_on_dense_matrix(spark, n_pairs):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(150, n_pairs))
    array = np.hstack([originals, originals + 0.8 * rng.normal(size=originals.shape)])
    pairs = similarity.approx_similar_columns(
        make_sparse_matrix(spark, array), 0.5, seed=1
    )
    actual = {row[:2] for row in collect_rows(pairs)}
    high_similarity = expected_cosines(array, 0.7)
    assert actual <= expected_cosines(array, 0.5).keys()
    assert len(actual & high_similarity.keys()) >= 0.9 * len(high_similarity) > 40
