"""Helpers for building and inspecting small DataFrames in tests."""

import io
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import numpy as np
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gridloom import schemas
from gridloom.plans.workspace import create_local_frame

# Tests run in multiple threads, so these locks guard helpers that patch process-wide state.
_PRINTING = threading.Lock()
_RECORDING = threading.Lock()


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return sorted_rows(df.collect())


def make_sparse_matrix(spark: SparkSession, array) -> DataFrame:
    """Build a sparse matrix DataFrame from the non-zero entries of a nested list or array."""
    entries = [
        (i, j, float(v)) for (i, j), v in np.ndenumerate(np.array(array)) if v != 0
    ]
    return create_local_frame(spark, entries, schemas.MATRIX)


def make_vector(spark: SparkSession, values: Iterable[float]) -> DataFrame:
    return create_local_frame(spark, enumerate(map(float, values)), schemas.VECTOR)


def dense_rows(spark: SparkSession, array: np.ndarray) -> DataFrame:
    return create_local_frame(spark, enumerate(array.tolist()), schemas.DENSE_ROWS)


def make_graph(spark: SparkSession, edges: Iterable[tuple[int, int]]) -> DataFrame:
    """Build an adjacency matrix DataFrame from an edge list, ignoring duplicate edges."""
    return create_local_frame(
        spark, [(*edge, 1) for edge in set(edges)], "i bigint, j bigint, v bigint"
    )


def collect_array(matrix_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    array = np.zeros(shape)
    for entry in matrix_df.collect():
        array[entry.i, entry.j] += entry.v
    return array


def stack_rows(rows: Iterable[tuple]) -> np.ndarray:
    """Stack ``(i, vals)`` rows into one array, ordered by ``i``."""
    return np.array([vals for _, vals in sorted(rows)])


def physical_plan(df: DataFrame) -> str:
    with _PRINTING, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    part_files = sorted(directory.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


class WrittenTable(NamedTuple):
    """A table's path and row count, and how many earlier tables still existed at write time."""

    path: Path
    n_rows: int
    n_alive: int


@contextmanager
def written_tables() -> Iterator[list[WrittenTable]]:
    """Record the Parquet tables that the current thread writes inside the ``with`` block."""
    tables = []
    calling_thread = threading.current_thread()

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        if threading.current_thread() is calling_thread:
            n_existing = sum(table.path.exists() for table in tables)
            tables.append(
                WrittenTable(Path(path), ds.dataset(path).count_rows(), n_existing)
            )

    with _RECORDING:
        original_parquet = DataFrameWriter.parquet
        with patch.object(DataFrameWriter, "parquet", parquet_spy):
            yield tables
