"""Tests for solvers, decompositions and models on degenerate input."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from gridloom import schemas
from gridloom.graph.edges import distinct_vertices
from gridloom.learning.factorization import factorize
from gridloom.learning.kmeans import kmeans_rows
from gridloom.learning.regression import logistic_regression, ridge_regression
from gridloom.learning.vertices import classify_vertices
from gridloom.linalg import solvers, tall
from gridloom.linalg.inverse import approximate_inverse
from gridloom.linalg.svd import truncated_svd
from gridloom.plans.workspace import create_local_frame
from tests.frames import (
    collect_array,
    dense_rows,
    make_graph,
    collect_rows,
    make_sparse_matrix,
    stack_rows,
    make_vector,
)

NOISE = np.random.default_rng(0).normal(size=(40, 4))


def test_power_iteration_returns_zero_for_nilpotent_matrix(spark):
    actual = solvers.power_iteration(
        make_sparse_matrix(spark, [[0, 1], [0, 0]]), steps=4
    )
    assert collect_rows(actual) == [(0, 0.0, 0.0), (1, 0.0, 0.0)]


def test_solve_reports_non_convergence_for_inconsistent_system(spark):
    rows = collect_rows(
        solvers.solve(
            make_sparse_matrix(spark, [[1, 3], [1, 3]]), make_vector(spark, [1, -1])
        )
    )
    assert all(np.isfinite(v) and not converged for _, v, converged in rows)


def test_solve_handles_badly_scaled_rows(spark):
    matrix = np.array([[2e-3, 1e-3, 0], [-1e3, 4e3, 1e3], [0, 1, -2]])
    rows = collect_rows(
        solvers.solve(make_sparse_matrix(spark, matrix), make_vector(spark, [1, 0, 1]))
    )
    assert all(converged for *_, converged in rows)
    assert_allclose(matrix @ [v for _, v, _ in rows], [1, 0, 1], atol=2e-6)


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([3.0] * 4 + [2.0] * 20),
        np.outer(np.arange(1.0, 13), np.ones(15)),
        np.array([[0.0, 5.0]]),
        np.diag([1.05] + [1.0] * 400),
        np.diag(np.append([1e4, 2.0, 1.8], np.linspace(1.0, 0.1, 30))),
        np.diag([1e7, 4, 3, 2, 1]),
        np.linalg.qr(NOISE).Q * [1e10, 1e5, 2, 1] @ np.linalg.qr(NOISE[:9]).Q.T,
    ],
    ids=["repeated", "rank-one", "one-cell", "barely-above", "wide", "wider", "widest"],
)
def test_truncated_svd(spark, matrix):
    expected = np.linalg.svd(matrix, compute_uv=False)[
        : min(5, np.linalg.matrix_rank(matrix))
    ]
    actual = collect_rows(truncated_svd(make_sparse_matrix(spark, matrix), k=5).values)
    assert_allclose([sigma for _, sigma in actual], expected, rtol=1e-3)


@pytest.mark.parametrize(
    "x",
    [NOISE[:, [0, 1, 0, 2]], np.zeros((9, 4)), NOISE[:, :1] + 1e-9 * NOISE],
    ids=["dependent", "zero", "ill-conditioned"],
)
def test_tall_qr_returns_orthonormal_columns(spark, x):
    factors = tall.tall_qr(dense_rows(spark, x), 4)
    q = stack_rows(factors.q.collect())
    r = collect_array(factors.r, (4, 4))
    assert (r.diagonal() >= 0).all()
    assert_allclose(q.T @ q, np.eye(4), atol=1e-6)
    assert_allclose(q @ r, x, atol=1e-6)


def test_decompositions_are_empty_with_too_few_rows(spark):
    assert tall.tall_qr(dense_rows(spark, NOISE[:3]), 4).r.isEmpty()
    assert tall.principal_components(
        dense_rows(spark, NOISE[:1]), 4, 3
    ).loadings.isEmpty()


@pytest.mark.parametrize(
    "x", [NOISE[:2], NOISE + 1e8], ids=["two-rows", "far-from-the-origin"]
)
def test_principal_components_variances(spark, x):
    loadings = tall.principal_components(dense_rows(spark, x), 4, 3).loadings
    expected = np.linalg.eigvalsh(np.cov(x.T))[::-1][:3]
    assert_allclose(
        [row[3] for row in collect_rows(loadings)[::4]], expected, atol=1e-6
    )


def test_ridge_regression_on_single_row_fits_only_intercept(spark):
    df = dense_rows(spark, NOISE[:1]).withColumn("y", lit(7.0))
    _, coefficients = zip(*collect_rows(ridge_regression(df, 4, "y", 1.0)))
    assert_allclose(coefficients, [7, 0, 0, 0, 0], atol=1e-12)


def test_logistic_regression_returns_empty_for_single_class(spark):
    df = dense_rows(spark, NOISE).withColumn("y", lit(1))
    assert logistic_regression(df, 4, "y", 0.005).isEmpty()


def test_kmeans_with_fewer_distinct_rows_than_clusters(spark):
    assignments = collect_rows(
        kmeans_rows(dense_rows(spark, NOISE[[0, 0, 1]]), 4, k=8, seed=1).members
    )
    assert [distance for *_, distance in assignments] == [0, 0, 0]


def test_factorization_handles_large_signed_values(spark):
    matrix = 1000 * NOISE[:, :2] @ NOISE[:30, 2:].T
    cells = make_sparse_matrix(spark, matrix)
    is_holdout = (col("i") + 2 * col("j")) % 7 == 0
    model = factorize(cells.filter(~is_holdout), rank=2, seed=1)
    _, _, actual, predicted = np.array(
        collect_rows(model.predict(cells.filter(is_holdout)))
    ).T
    assert np.std(actual - predicted) < 0.05 * np.std(actual)


def test_classify_vertices_returns_null_categories_without_labels(spark):
    edges = make_graph(spark, [(1, 2), (2, 1)])
    labels = create_local_frame(spark, [(1, None), (9, "red")], schemas.VERTEX_LABELS)
    actual = classify_vertices(distinct_vertices(edges), edges, labels)
    assert collect_rows(actual) == [(1, False, None), (2, False, None)]


def test_label_propagates_along_entire_path(spark):
    edges = make_graph(
        spark, [edge for i in (*range(19), 30) for edge in ((i, i + 1), (i + 1, i))]
    )
    labels = create_local_frame(
        spark, [(0, "rare"), (30, "usual"), (31, "usual")], schemas.VERTEX_LABELS
    )
    actual = collect_rows(classify_vertices(distinct_vertices(edges), edges, labels))
    assert [category for *_, category in actual] == ["rare"] * 20 + ["usual"] * 2
    with pytest.raises(RuntimeError, match="still spreading"):
        classify_vertices(distinct_vertices(edges), edges, labels, max_steps=2)


def test_models_raise_on_non_convergence(spark):
    points = dense_rows(spark, np.random.default_rng(1).random((2000, 2)))
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans_rows(points, 2, k=8, seed=1, tolerance=0.0, max_steps=1)
    with pytest.raises(RuntimeError, match="did not settle"):
        factorize(make_sparse_matrix(spark, NOISE), rank=2, seed=1, max_sweeps=1)


def test_approximate_inverse_reports_non_convergence_when_series_diverges(spark):
    rows = collect_rows(
        approximate_inverse(make_sparse_matrix(spark, [[1, 3], [3, 2]]))
    )
    assert {i for i, *_ in rows} == {0, 1}
    assert all(np.isfinite(v) and not converged for _, _, v, converged in rows)
