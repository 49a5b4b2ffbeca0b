"""Data leakage tests: changing the held-out data must not change a model's predictions."""

import pytest
from numpy.testing import assert_allclose

from gridloom.queries import models
from tests import odd_tables
from tests.frames import collect_rows


@pytest.fixture
def before_and_after(spark, odd_dir, tmp_path):
    """Return a function that runs a query before and after perturbing one edge-case table."""

    def run_query(
        query, table_name: str, perturb_row, columns: list[str]
    ) -> list[list[tuple]]:
        tables = odd_tables.generate_edge_case_rows()
        perturbed_rows = [perturb_row(*row) or row for row in tables[table_name]]
        assert perturbed_rows != tables[table_name]
        data_dirs = odd_dir, odd_tables.write_data_folder(
            tmp_path, {**tables, table_name: perturbed_rows}
        )
        results = [
            collect_rows(query(spark, data_dir).select(columns))
            for data_dir in data_dirs
        ]
        assert results[0]
        return results

    return run_query


def test_matrix_completion_ignores_held_out_cells(before_and_after):
    def perturb_row(write_id, matrix, i, j, v, timestamp):
        if None not in (i, j, v) and (i + j) % 10 == 0:
            return write_id, matrix, i, j, v + 100, timestamp

    columns = ["i", "j", "predicted"]
    assert_allclose(
        *before_and_after(
            models.matrix_completion, "matrix_cells", perturb_row, columns
        )
    )


def test_vertex_classification_ignores_held_out_labels(before_and_after):
    def perturb_row(vertex, category):
        return vertex, "other" if vertex % 5 == 0 else category

    before, after = before_and_after(
        models.vertex_classification, "vertex_labels", perturb_row, ["*"]
    )
    assert before == after


def test_vertex_embedding_ignores_held_out_edges(before_and_after):
    def perturb_row(edge_id, src, dst, weight, timestamp):
        if None in (src, dst):
            return edge_id, 19, 41, weight, timestamp

    results = before_and_after(
        models.vertex_embedding, "graph_edges", perturb_row, ["*"]
    )
    assert_allclose(
        *([[vertex, *vals] for vertex, vals in rows] for rows in results), atol=1e-12
    )


def test_link_prediction_ignores_edges_in_forecast_period(before_and_after):
    def perturb_row(edge_id, src, dst, weight, timestamp):
        if timestamp is not None and timestamp >= models.FORECAST_START:
            return edge_id, edge_id % 7, edge_id % 11, weight, timestamp

    columns = ["i", "j", "score"]
    assert_allclose(
        *before_and_after(models.link_prediction, "graph_edges", perturb_row, columns)
    )
