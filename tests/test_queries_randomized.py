"""Check that hash- and sketch-based queries stay within their statistical bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridloom import settings
from gridloom.queries import cells, documents, inputs, products, profiles
from tests import brute_force
from tests.comparison import run_sql
from tests.frames import collect_rows


def all_cells(data_dir: str) -> dict[tuple, float]:
    rows = brute_force.select(
        data_dir, inputs.MATRICES_SQL, "SELECT * FROM cells WHERE v <> 0"
    )
    return {(matrix, i, j): v for matrix, i, j, v in rows}


def magnitudes_by_matrix(data_dir: str) -> dict[str, np.ndarray]:
    groups = defaultdict(list)
    for (matrix, _, _), v in all_cells(data_dir).items():
        groups[matrix].append(abs(v))
    return {matrix: np.array(values) for matrix, values in groups.items()}


@pytest.mark.result(of=documents.random_matrix_job)
def test_random_matrix_job(spark, run):
    size = max(100, inputs.table(spark, run.data_dir, "vector_entries").count())
    rows = run.rows
    ids, doc_rows, doc_cols, values = zip(*rows)
    n = len(rows)
    assert len(set(ids)) == n and all(
        id_ == f"{row}-{col}" for id_, row, col, _ in rows
    )
    assert abs(n - size**2 * -math.expm1(-9.5 / size)) <= 2 * math.sqrt(10 * size)
    counts = Counter(values)
    assert counts.keys() == set(range(-10, 10)) - {0}
    assert all(
        abs(count - n / 19) <= 5 * math.sqrt(n / 19) for count in counts.values()
    )
    for indices in (doc_rows, doc_cols):
        assert 1 <= min(indices) and max(indices) <= size
        assert abs(np.mean(indices) - (size + 1) / 2) <= 2 * size / math.sqrt(n)
    generated_cells = collect_rows(documents.random_sparse_matrix(spark, run.data_dir))
    assert generated_cells == sorted(
        (row - 1, col - 1, value) for _, row, col, value in rows
    )


@pytest.mark.result(of=cells.write_matrix_table)
def test_write_matrix_table(run):
    rows = run.rows
    assert [(row[:3], row[3]) for row in rows] == sorted(
        all_cells(run.data_dir).items()
    )
    sizes = Counter(row[0] for row in rows)
    for (matrix, shard), count in Counter((row[0], row[4]) for row in rows).items():
        assert 0 <= shard < 8
        assert sizes[matrix] < 400 or count <= sizes[matrix] / 4


@pytest.mark.result(of=cells.matrix_sparsify)
def test_matrix_sparsify(run):
    original = all_cells(run.data_dir)
    sampled = {row[:3]: row[3] for row in run.rows}
    assert sampled == pytest.approx(
        {key: original[key] / min(1, abs(original[key]) / 4) for key in sampled}
    )
    assert sampled.keys() >= {key for key, v in original.items() if abs(v) >= 4}
    counts = Counter(matrix for matrix, _, _ in sampled)
    for matrix, magnitudes in magnitudes_by_matrix(run.data_dir).items():
        p = np.minimum(1, magnitudes / 4)
        assert abs(counts[matrix] - p.sum()) <= 1 + 5 * math.sqrt((p * (1 - p)).sum())


@pytest.mark.result(of=cells.random_projection)
def test_random_projection(run):
    a = brute_force.as_array(brute_force.matrix_cells(run.data_dir, "a"))
    nonzero_rows = np.flatnonzero(a.any(axis=1))
    rows = run.rows
    assert [i for i, _ in rows] == nonzero_rows.tolist()
    original = a[nonzero_rows]
    projected = np.reshape([vals for _, vals in rows], (len(rows), 64))
    for before, after in (
        (original, projected),
        (np.diff(original.T).T, np.diff(projected.T).T),
    ):
        sq_norms = (before**2).sum(axis=1)
        estimates = (after**2).sum(axis=1)
        assert (np.abs(estimates - sq_norms) <= 0.5 * sq_norms).sum() >= 0.9 * len(
            sq_norms
        )


@pytest.mark.parametrize(
    "query",
    [
        documents.random_sparse_matrix,
        cells.matrix_sparsify,
        cells.random_projection,
        cells.write_matrix_table,
    ],
    ids=lambda query: query.__name__,
)
def test_hash_based_results_are_independent_of_partitioning(spark, odd_dir, query):
    expected = collect_rows(query(spark, odd_dir))
    options = {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    with settings.overriding(spark, options):
        assert collect_rows(query(spark, odd_dir)) == expected


@pytest.mark.result(of=profiles.approx_value_quantiles)
def test_approx_value_quantiles(run):
    magnitudes = magnitudes_by_matrix(run.data_dir)
    rows = run.rows
    keys = [
        (matrix, pct) for matrix in sorted(magnitudes) for pct in (1, 10, 50, 90, 99)
    ]
    assert [row[:2] for row in rows] == keys
    for matrix, pct, magnitude in rows:
        values = magnitudes[matrix]
        assert magnitude in values
        assert (values < magnitude).sum() <= (pct / 100 + 0.001) * len(values) + 1
        assert (values <= magnitude).sum() >= (pct / 100 - 0.001) * len(values) - 1


@pytest.mark.result(of=profiles.approx_product_size)
def test_approx_product_size(run):
    ctes = f"{inputs.MATRICES_SQL}, t AS (SELECT j AS i, i AS j, v FROM a)"
    joins = {"aat": "a p JOIN t q", "ab": "a p JOIN b q", "ata": "t p JOIN a q"}
    rows = run.rows
    assert [row[0] for row in rows] == list(joins)
    for product, n_terms, n_cells in rows:
        statement = f"""
            SELECT count(*), count(DISTINCT (p.i, q.j))
            FROM {joins[product]} ON p.j = q.i WHERE p.v <> 0 AND q.v <> 0"""
        [(exact_terms, exact_cells)] = brute_force.select(run.data_dir, ctes, statement)
        assert n_terms == exact_terms
        assert n_cells == pytest.approx(exact_cells, rel=0.1)


@pytest.mark.result(of=products.approx_column_similarity)
def test_approx_column_similarity(run):
    exact = run_sql(run.data_dir, products.SIMILAR_COLUMNS_SQL).to_pylist()
    cosines = {(pair["j1"], pair["j2"]): pair["cosine"] for pair in exact}
    actual = {row[:2]: row[2] for row in run.rows}
    assert actual == pytest.approx({pair: cosines[pair] for pair in actual})
    similar_pairs = {pair for pair, cosine in cosines.items() if cosine >= 0.7}
    assert len(similar_pairs & actual.keys()) >= 0.9 * len(similar_pairs)
