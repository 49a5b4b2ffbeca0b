"""Tests for the accuracy and intermediate write volume of a banded matrix's approximate inverse."""

import numpy as np
from numpy.testing import assert_allclose

from gridloom import settings
from gridloom.linalg.inverse import approximate_inverse
from tests.frames import collect_array, make_sparse_matrix, written_tables

BANDED_MATRIX = 8 * np.eye(300) - sum(np.eye(300, k=k) for k in (-7, -1, 1, 7))


def test_series_and_residual_are_not_rewritten_every_iteration(spark):
    with written_tables() as tables:
        actual = collect_array(
            approximate_inverse(make_sparse_matrix(spark, BANDED_MATRIX)),
            BANDED_MATRIX.shape,
        )
    assert np.abs(actual @ BANDED_MATRIX - np.eye(300)).sum(axis=1).max() <= 0.01
    assert sum(table.n_rows for table in tables) < 2.5 * np.count_nonzero(actual)


def test_inverse_is_unchanged_when_rows_exceed_chunk_size(spark):
    expected = collect_array(
        approximate_inverse(make_sparse_matrix(spark, BANDED_MATRIX), 0.1),
        BANDED_MATRIX.shape,
    )
    with settings.overriding(spark, {settings.LOOKUP_CHUNK_ROWS.key: 30}):
        actual = collect_array(
            approximate_inverse(make_sparse_matrix(spark, BANDED_MATRIX), 0.1),
            BANDED_MATRIX.shape,
        )
    assert_allclose(actual, expected, rtol=1e-12)
