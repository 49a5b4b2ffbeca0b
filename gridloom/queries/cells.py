"""Queries that clean, convert and store the matrix cells in the write log."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.write_log import compact_log
from gridloom.operators import cells, randomized
from gridloom.operators.profile import infer_shape
from gridloom.queries import inputs
from gridloom.queries.inputs import BY_MATRIX

# Index of the row used for spot checks.
SPOT_CHECK_ROW = 38
SPARSIFY_THRESHOLD = 4.0
PROJECTION_WIDTH = 64


def write_matrix_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the log into a sharded table of each matrix's current non-zero cells."""
    out_dir = inputs.output_folder(spark, output_dir)
    log_path = inputs.table_path(data_dir, "matrix_cells")
    return compact_log(spark, log_path, f"{out_dir}/table", f"{out_dir}/quarantine")


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate writes to each cell, returning both their sum and the latest value."""
    return cells.summarize_writes(
        inputs.table(spark, data_dir, "matrix_cells"), BY_MATRIX
    )


MERGED_WRITES_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, i, j, count(*) AS n_writes, sum(v) AS v_sum, arg_max(v, write_id) AS v_last
FROM writes GROUP BY ALL
"""


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values written to each cell."""
    return cells.distinct_cells(_valid_writes(spark, data_dir), BY_MATRIX)


DISTINCT_CELLS_SQL = (
    f"WITH {inputs.MATRICES_SQL} SELECT DISTINCT matrix, i, j, v FROM writes"
)


def sort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's current cells in row-major order."""
    return cells.sort_cells(inputs.matrices(spark, data_dir), BY_MATRIX)


SORTED_CELLS_SQL = (
    f"WITH {inputs.MATRICES_SQL} SELECT * FROM cells ORDER BY matrix, i, j"
)


def drop_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's current cells, excluding explicit zeros."""
    return cells.drop_zeros(inputs.matrices(spark, data_dir))


NONZERO_CELLS_SQL = f"WITH {inputs.MATRICES_SQL} SELECT * FROM cells WHERE v <> 0"


def truncate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each matrix's values to integers."""
    return cells.truncate_values(inputs.matrices(spark, data_dir))


TRUNCATED_CELLS_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, i, j, TRY_CAST(trunc(v) AS BIGINT) AS v FROM cells
"""


def matrix_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full row of each matrix, including zeros, as a spot check."""
    shapes = infer_shape(_valid_writes(spark, data_dir), BY_MATRIX)
    return cells.matrix_row(
        inputs.matrices(spark, data_dir), SPOT_CHECK_ROW, shapes, BY_MATRIX
    )


MATRIX_ROW_SQL = f"""
WITH {inputs.MATRICES_SQL},
grid AS (
    SELECT matrix, {SPOT_CHECK_ROW} AS i, unnest(range(max(j) + 1)) AS j
    FROM cells GROUP BY matrix HAVING max(cells.i) >= {SPOT_CHECK_ROW}
)
SELECT matrix, j, coalesce(v, 0) AS v FROM grid LEFT JOIN cells USING (matrix, i, j)
"""


def matrix_sparsify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify each matrix by sampling cells by magnitude, producing an unbiased estimate."""
    matrices = inputs.matrices(spark, data_dir)
    return randomized.sparsify(matrices, SPARSIFY_THRESHOLD, inputs.SEED, BY_MATRIX)


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the rows of matrix ``a`` to 64 dimensions, roughly preserving norms and distances."""
    a = inputs.matrix(spark, data_dir, "a")
    return randomized.random_projection(a, PROJECTION_WIDTH, inputs.SEED)


def _valid_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "matrix_cells").filter(cells.is_valid_cell())
