"""Check the solver and decomposition queries against NumPy on the full dense matrix."""

import numpy as np
import pytest
from numpy.linalg import norm
from numpy.testing import assert_allclose

from gridloom.queries import solvers
from gridloom.queries.inputs import ROW_WIDTH
from tests import brute_force
from tests.frames import stack_rows


def to_dense_vector(entries, length: int) -> np.ndarray:
    values = np.zeros(length)
    for index, value, *_ in entries:
        values[index] = value
    return values


@pytest.mark.result(of=solvers.power_iteration)
def test_power_iteration(run):
    cells = brute_force.matrix_cells(run.data_dir, "s")
    matrix = brute_force.as_array(cells)
    z = np.ones(len(matrix))
    for _ in range(20):
        eigenvalue = norm(matrix @ z)
        z = matrix @ z / (eigenvalue or 1)
    expected = [(i, z[i], eigenvalue) for i in sorted(brute_force.vertices_of(cells))]
    assert_allclose(run.rows, expected, 1e-9, 1e-15)


@pytest.mark.result(of=solvers.linear_solve)
def test_linear_solve(run):
    matrix = brute_force.as_array(brute_force.matrix_cells(run.data_dir, "s"))
    nonzero_diag = np.flatnonzero(matrix.diagonal())
    rhs = brute_force.long_vector(run.data_dir, len(matrix))[nonzero_diag]
    rows = run.rows
    assert [i for i, _, _ in rows] == nonzero_diag.tolist()
    assert all(converged for _, _, converged in rows)
    assert norm(
        matrix[np.ix_(nonzero_diag, nonzero_diag)] @ [v for _, v, _ in rows] - rhs
    ) <= 1e-6 * norm(rhs)


@pytest.mark.result(of=solvers.approx_inverse)
def test_approx_inverse(run):
    matrix = brute_force.as_array(brute_force.matrix_cells(run.data_dir, "s"))
    nonzero_diag = np.flatnonzero(matrix.diagonal())
    rows = run.rows
    assert (
        {i for i, *_ in rows}
        == brute_force.vertices_of(row[:2] for row in rows)
        == set(nonzero_diag)
    )
    assert all(converged for *_, converged in rows)
    inverse = brute_force.as_array({(i, j): v for i, j, v, _ in rows}, matrix.shape)
    error = (inverse @ matrix)[np.ix_(nonzero_diag, nonzero_diag)] - np.eye(
        len(nonzero_diag)
    )
    assert np.abs(error).sum(axis=1).max(initial=0) <= 0.01


@pytest.mark.result(of=solvers.sparse_least_squares)
def test_sparse_least_squares(run):
    cells = brute_force.matrix_cells(run.data_dir, "a")
    a = brute_force.as_array(cells)
    x = brute_force.long_vector(run.data_dir, len(a))
    rows = run.rows
    assert [j for j, _ in rows] == sorted({j for _, j in cells})
    z = to_dense_vector(rows, len(a))
    assert norm(a.T @ (a @ z - x) + 10 * z) <= 1e-3 * norm(a.T @ x)


@pytest.mark.result(of=solvers.truncated_svd)
def test_truncated_svd(run):
    a = brute_force.as_array(brute_force.matrix_cells(run.data_dir, "a"))
    expected = np.sqrt(np.linalg.eigvalsh(a.T @ a)[::-1][:5])
    actual = run.rows
    assert_allclose(actual, list(enumerate(expected, start=1)), rtol=1e-3)

    left, right = (run.written(side) for side in ("left", "right"))
    for component, sigma in actual:
        u, v = (
            to_dense_vector((r[1:] for r in s if r[0] == component), len(a))
            for s in (left, right)
        )
        assert (norm(u), norm(v)) == pytest.approx((1, 1))
        assert norm(a @ v - sigma * u) <= 1e-9 * sigma
        assert norm(a.T @ u - sigma * v) <= 1e-3 * sigma


@pytest.mark.result(of=solvers.tall_qr)
def test_tall_qr(run):
    ids, x, _, _ = brute_force.tall_matrix(run.data_dir)
    cells = {(i, j): v for i, j, v in run.rows}
    assert len(run.rows) == len(cells) == (300 if ids else 0)
    if ids:
        r = brute_force.as_array(cells)
        q = stack_rows(run.written("q"))
        assert_allclose(r, np.linalg.cholesky(x.T @ x).T, atol=1e-8)
        assert_allclose(q @ r, x, atol=1e-9)
        assert_allclose(q.T @ q, np.eye(ROW_WIDTH), atol=1e-9)


@pytest.mark.result(of=solvers.principal_components)
def test_principal_components(run):
    ids, x, _, _ = brute_force.tall_matrix(run.data_dir)
    rows = run.rows
    assert len(rows) == (3 * ROW_WIDTH if ids else 0)
    if ids:
        variances, vectors = np.linalg.eigh(np.cov(x.T))
        components = np.array(
            [v * np.sign(v[np.abs(v).argmax()]) for v in vectors.T[::-1][:3]]
        )
        expected = [
            (c + 1, j, v, variances[-1 - c]) for (c, j), v in np.ndenumerate(components)
        ]
        assert_allclose(rows, expected, atol=1e-9)
        projections = stack_rows(run.written("projections"))
        assert_allclose(projections, (x - x.mean(axis=0)) @ components.T, atol=1e-9)
