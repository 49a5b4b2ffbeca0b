"""Queries on the dense text matrix and the tiled matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridloom.functions.parsing import parse_cell_lines
from gridloom.operators import cells, profile, tiles
from gridloom.plans.workspace import materialize
from gridloom.queries import inputs
from gridloom.queries.inputs import STORED_TILE_SIZE
from gridloom.queries.text_files import TILE_PROFILE_SQL


def infer_dense_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the dense matrix's shape from line counts, and count out-of-bounds and missing cells."""
    lines = parse_cell_lines(inputs.table(spark, data_dir, "dense_lines"))
    vector = inputs.table(spark, data_dir, "operand_lines").filter(
        col("file_name") == "x"
    )
    return profile.infer_dense_shape(lines, vector)


DENSE_SHAPE_SQL = f"""
WITH {inputs.DENSE_MATRIX_SQL},
shape AS (
    SELECT (SELECT count(*) FROM dense_lines) // nullif(count(*), 0) AS n_rows, count(*) AS n_cols
    FROM operand_lines WHERE file_name = 'x'
),
counted AS (
    SELECT *, if(n_cols > 0, (SELECT count(*) FROM dense WHERE i < n_rows AND j < n_cols), NULL)
              AS n_inside
    FROM shape
)
SELECT *, (SELECT count(*) FROM dense) - n_inside AS n_outside,
       n_rows * n_cols - n_inside AS n_missing
FROM counted
"""


def is_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the dense matrix's stored tiles, and the matrix as a whole, contain no zeros."""
    return profile.is_full(*inputs.read_dense_matrix(spark, data_dir))


FULLNESS_SQL = f"SELECT stored_blocks_full, is_full FROM ({TILE_PROFILE_SQL})"


def to_dense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dense matrix to one array per row."""
    return cells.to_dense_rows(*inputs.read_dense_matrix(spark, data_dir))


DENSE_GRID_SQL = f"""{inputs.DENSE_MATRIX_SQL},
grid AS (
    SELECT i, j, v
    FROM (SELECT i, unnest(range((SELECT max(j) + 1 FROM dense))) AS j FROM dense_i)
    LEFT JOIN dense USING (i, j)
)"""

DENSE_ROWS_SQL = f"""
WITH {DENSE_GRID_SQL}
SELECT i, list(coalesce(v, 0) ORDER BY j) AS vals FROM grid GROUP BY i
"""


def to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the dense matrix into 50 by 50 tiles."""
    return tiles.to_blocks(*inputs.read_dense_matrix(spark, data_dir))


PACKED_TILES_SQL = f"""
WITH {DENSE_GRID_SQL}
SELECT i // 50 AS bi, j // 50 AS bj, count(DISTINCT i)::INT AS n_rows,
       count(DISTINCT j)::INT AS n_cols, list(coalesce(v, 0) ORDER BY i, j) AS vals
FROM grid GROUP BY ALL HAVING count(v) > 0
"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``A^T A`` of the dense matrix."""
    return tiles.gram_matrix(*inputs.read_dense_matrix(spark, data_dir))


GRAM_MATRIX_SQL = f"""
WITH {DENSE_GRID_SQL}
SELECT p.j AS i, q.j, coalesce(sum(p.v * q.v), 0) AS v
FROM grid p JOIN grid q ON p.i = q.i GROUP BY p.j, q.j
"""


def from_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the tiled matrix into cells with global coordinates."""
    return tiles.from_blocks(inputs.read_tiles(spark, data_dir), STORED_TILE_SIZE)


TILE_CELLS_SQL = f"WITH {inputs.TILES_SQL} SELECT * FROM tile_cells"


def block_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the tiled matrix by itself and return the product as tiles."""
    tiles_df = materialize(inputs.read_tiles(spark, data_dir))
    return tiles.multiply_tiles(tiles_df, tiles_df)


TILED_SQUARE_SQL = f"""
WITH {inputs.TILES_SQL},
frames AS (
    SELECT p.bi, q.bj, max(p.n_rows) AS n_rows, max(q.n_cols) AS n_cols
    FROM tiles p JOIN tiles q ON p.bj = q.bi GROUP BY ALL
),
grid AS (
    SELECT *, {STORED_TILE_SIZE} * bi + p // n_cols AS i, {STORED_TILE_SIZE} * bj + p % n_cols AS j
    FROM (SELECT *, unnest(range(n_rows * n_cols)) AS p FROM frames)
),
product AS (
    SELECT p.i, q.j, sum(p.v * q.v) AS v
    FROM tile_cells p JOIN tile_cells q ON p.j = q.i GROUP BY ALL
)
SELECT bi, bj, n_rows, n_cols, list(coalesce(v, 0) ORDER BY p) AS vals
FROM grid LEFT JOIN product USING (i, j) GROUP BY ALL
"""
