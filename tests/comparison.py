"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridloom.queries.inputs import TABLES, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, ignoring row order and float error."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(actual: pa.Array, expected: pa.Array, name: str) -> None:
    if pa.types.is_timestamp(actual.type):
        actual = actual.cast(pa.timestamp("us"))
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual, expected = actual.flatten(), expected.flatten()
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        values = (
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
    else:
        assert actual.equals(expected), name
