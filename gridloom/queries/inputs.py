"""Readers for the input tables and the matrices, vectors and graphs derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gridloom import schemas
from gridloom.functions.numeric import is_finite
from gridloom.functions.parsing import parse_cell_lines
from gridloom.graph.edges import adjacency, min_weight_edges, select_valid_edges
from gridloom.linalg.tall import filter_complete_rows
from gridloom.operators.cells import current_cells, merge_duplicates
from gridloom.operators.profile import materialize_with_shape
from gridloom.operators.tiles import valid_tiles
from gridloom.plans.workspace import new_temp_path, materialize
from gridloom.schemas import Shape
from gridloom.sources.graph_files import parse_listed_cells

TABLES = {
    "matrix_cells": schemas.WRITE_LOG,
    "cell_docs": schemas.DOCUMENT_REQUESTS,
    "vector_entries": schemas.VECTOR,
    "dense_rows": f"{schemas.DENSE_ROWS}, response double, outcome int",
    "matrix_tiles": schemas.TILES,
    "dense_lines": schemas.LINES,
    "operand_lines": schemas.FILE_LINES,
    "vector_lines": schemas.FILE_LINES,
    "graph_files": schemas.GRAPH_LIST,
    "graph_lines": schemas.GRAPH_LINES,
    "graph_edges": schemas.EDGE_OBSERVATIONS,
    "vertex_labels": schemas.VERTEX_LABELS,
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double, "
        "l_returnflag string"
    ),
}

# Array length in the dense_rows table, and tile side length in the matrix_tiles table.
ROW_WIDTH = 24
STORED_TILE_SIZE = 20
SEED = 42

BY_MATRIX = ["matrix"]
BY_GRAPH = ["graph_id"]


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the query's output directory, defaulting to a new temporary path."""
    return output_dir or new_temp_path(spark, "output")


def matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest cells ``(matrix, i, j, v)`` of every matrix in the write log."""
    return current_cells(table(spark, data_dir, "matrix_cells"), BY_MATRIX)


def matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the latest cells of one matrix in the write log."""
    return current_cells(
        table(spark, data_dir, "matrix_cells").filter(col("matrix") == name)
    )


MATRICES_SQL = """
writes AS (SELECT DISTINCT * FROM matrix_cells WHERE i >= 0 AND j >= 0 AND isfinite(v)),
cells AS (SELECT matrix, i, j, arg_max(v, write_id) AS v FROM writes GROUP BY ALL),
a AS (SELECT i, j, v FROM cells WHERE matrix = 'a'),
b AS (SELECT i, j, v FROM cells WHERE matrix = 'b')"""


def read_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite entries of the input vector."""
    return table(spark, data_dir, "vector_entries").filter(is_finite("v"))


VECTOR_SQL = """
x AS (SELECT i, v FROM vector_entries WHERE isfinite(v))"""


def read_tall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete rows of the tall dense matrix, with their labels."""
    return filter_complete_rows(table(spark, data_dir, "dense_rows"), ROW_WIDTH)


TALL_MATRIX_SQL = f"""
tall AS (
    SELECT * FROM dense_rows
    WHERE len(vals) = {ROW_WIDTH} AND len([x FOR x IN vals IF isfinite(x)]) = {ROW_WIDTH}
)"""


def read_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated tiles of the tiled matrix."""
    return valid_tiles(table(spark, data_dir, "matrix_tiles"), STORED_TILE_SIZE)


TILES_SQL = f"""
tiles AS (
    SELECT DISTINCT * FROM matrix_tiles
    WHERE bi >= 0 AND bj >= 0
      AND n_rows BETWEEN 1 AND {STORED_TILE_SIZE} AND n_cols BETWEEN 1 AND {STORED_TILE_SIZE}
      AND len(vals) = n_rows::BIGINT * n_cols AND len([x FOR x IN vals IF isfinite(x)]) = len(vals)
),
tile_cells AS (
    SELECT {STORED_TILE_SIZE} * bi + p // n_cols AS i, {STORED_TILE_SIZE} * bj + p % n_cols AS j, v
    FROM (SELECT bi, bj, n_cols, unnest(range(len(vals))) AS p, unnest(vals) AS v FROM tiles)
)"""


def read_dense_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Shape]:
    """Read the dense text matrix's cells and shape, keeping the last valid line per cell."""
    valid_cells = parse_cell_lines(table(spark, data_dir, "dense_lines")).filter(
        isnotnull("v")
    )
    return materialize_with_shape(merge_duplicates(valid_cells, "last", "line_no"))


# Parses the token column as a double; null if it is not a finite number.
NUMBER_SQL = """CASE
    WHEN regexp_full_match(token, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
     AND isfinite(TRY_CAST(token AS DOUBLE)) THEN TRY_CAST(token AS DOUBLE) END"""

# Template that parses the {lines} relation into i, j and v, dropping invalid lines.
CELL_LINES_SQL = rf"""
    SELECT * EXCLUDE (tokens, token, v),
           TRY_CAST(tokens[1] AS BIGINT) AS i, TRY_CAST(tokens[2] AS BIGINT) AS j, v
    FROM (
        SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS tokens, tokens[3] AS token,
               {NUMBER_SQL} AS v
        FROM {{lines}}
    )
    WHERE v IS NOT NULL AND regexp_full_match(tokens[1] || ' ' || tokens[2], '[0-9]+ [0-9]+')
      AND greatest(len(tokens[1]), len(tokens[2])) <= 18
"""

# Template that parses every line of the {lines} relation into a vector entry (i, v).
VECTOR_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS i, {NUMBER_SQL} AS v
    FROM (SELECT *, rtrim(string_split(line, ' ')[2], '])') AS token FROM {{lines}})
"""

DENSE_MATRIX_SQL = f"""
dense AS (
    SELECT i, j, arg_max(v, line_no) AS v
    FROM ({CELL_LINES_SQL.format(lines="dense_lines")}) GROUP BY ALL
),
dense_i AS (SELECT unnest(range(max(i) + 1)) AS i FROM dense),
dense_j AS (SELECT unnest(range(max(j) + 1)) AS j FROM dense)"""


def read_graph_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the list of small graphs."""
    return table(spark, data_dir, "graph_files")


def read_listed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the valid lines of the listed graphs."""
    return parse_listed_cells(
        table(spark, data_dir, "graph_lines"), read_graph_list(spark, data_dir)
    )


def read_listed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the adjacency matrices of the listed graphs."""
    return materialize(adjacency(read_listed_lines(spark, data_dir), by=BY_GRAPH))


LISTED_GRAPHS_SQL = f"""
listed AS (
    SELECT graph_id, i, j, arg_max(v, line_no) AS v, min(line_no) AS first_line
    FROM ({CELL_LINES_SQL.format(lines="graph_lines")}) JOIN graph_files USING (graph_id)
    WHERE i < n_vertices AND j < n_vertices GROUP BY ALL
),
listed_vertices AS (SELECT graph_id, n_vertices, unnest(range(n_vertices)) AS i FROM graph_files),
listed_pairs AS (SELECT *, unnest(range(n_vertices)) AS j FROM listed_vertices),
listed_walks AS (
    SELECT graph_id, i, j, first_line FROM listed
    UNION ALL
    SELECT p.graph_id, p.i, q.j, greatest(p.first_line, q.first_line)
    FROM listed p JOIN listed q ON p.graph_id = q.graph_id AND p.j = q.i
)"""


def read_edge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the large graph's edge observations that have two valid endpoints."""
    return select_valid_edges(table(spark, data_dir, "graph_edges"))


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the adjacency matrix of the large graph."""
    return materialize(adjacency(read_edge_observations(spark, data_dir)))


EDGES_SQL = """
edges AS (SELECT DISTINCT src AS i, dst AS j FROM graph_edges WHERE src >= 0 AND dst >= 0),
vertices AS (SELECT i FROM edges UNION SELECT j FROM edges),
links AS (SELECT i, j FROM edges WHERE i <> j UNION SELECT j, i FROM edges WHERE i <> j),
walks AS (
    SELECT i, j FROM edges UNION ALL SELECT p.i, q.j FROM edges p JOIN edges q ON p.j = q.i
)"""


def read_edge_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the minimum weight of each edge of the large graph."""
    return materialize(min_weight_edges(read_edge_observations(spark, data_dir)))


EDGE_COSTS_SQL = """
costs AS (
    SELECT src AS i, dst AS j, min(weight) AS v FROM graph_edges
    WHERE src >= 0 AND dst >= 0 AND isfinite(weight) AND weight >= 0 GROUP BY ALL
)"""
