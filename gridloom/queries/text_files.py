"""Queries that read or write plain text.

The data directory stores text files as tables with one row per line. For jobs that take text input,
the tables are first written back to text files in their original line order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridloom.functions.parsing import parse_cell_lines
from gridloom.jobs import text as text_jobs
from gridloom.jobs.write_log import export_text
from gridloom.operators.documents import flatten_documents
from gridloom.operators.profile import compute_shape
from gridloom.plans.workspace import new_temp_path
from gridloom.queries import inputs
from gridloom.schemas import DOCUMENTS
from gridloom.sources import text

OPERAND_B_SQL = f"""
b_lines AS (SELECT * FROM operand_lines WHERE file_name = 'b'),
b AS (
    SELECT i, j, arg_max(v, line_no) AS v
    FROM ({inputs.CELL_LINES_SQL.format(lines="b_lines")}) GROUP BY ALL
)"""

OPERAND_X_SQL = f"""
x_lines AS (SELECT * FROM operand_lines WHERE file_name = 'x'),
x AS ({inputs.VECTOR_LINES_SQL.format(lines="x_lines")})"""


def matvec_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply the dense text matrix by the vector file ``x``, and write the result as text."""
    out_dir = inputs.output_folder(spark, output_dir)
    matrix_path = _restore_text_files(spark, data_dir, "dense_lines")
    vector_path = _restore_text_files(spark, data_dir, "operand_lines", "x")
    return text_jobs.multiply_by_vector(
        spark, matrix_path, vector_path, f"{out_dir}/product", f"{out_dir}/quarantine"
    )


TEXT_MATVEC_SQL = f"""
WITH {inputs.DENSE_MATRIX_SQL}, {OPERAND_X_SQL}
SELECT r.i, coalesce(sum(a.v * x.v), 0) AS v
FROM dense_i r LEFT JOIN dense a ON a.i = r.i LEFT JOIN x ON x.i = a.j GROUP BY ALL
"""


def dense_product_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply the dense text matrix by the matrix file ``b``, and write sorted text."""
    out_dir = inputs.output_folder(spark, output_dir)
    left_path = _restore_text_files(spark, data_dir, "dense_lines")
    right_path = _restore_text_files(spark, data_dir, "operand_lines", "b")
    return text_jobs.multiply_dense(
        spark, left_path, right_path, f"{out_dir}/product", f"{out_dir}/quarantine"
    )


DENSE_PRODUCT_SQL = f"""
WITH {inputs.DENSE_MATRIX_SQL}, {OPERAND_B_SQL},
grid AS (SELECT i, unnest(range((SELECT max(j) + 1 FROM b))) AS j FROM dense_i),
product AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM dense a JOIN b ON a.j = b.i GROUP BY ALL)
SELECT i, j, coalesce(v, 0) AS v FROM grid LEFT JOIN product USING (i, j)
"""


def sparse_text_product_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply the dense text matrix by ``b`` and return the non-zero cells as documents.

    Input lines with duplicate coordinates are summed.
    """
    out_dir = inputs.output_folder(spark, output_dir)
    right_lines = inputs.table(spark, data_dir, "operand_lines").filter(
        col("file_name") == "b"
    )
    lines = inputs.table(spark, data_dir, "dense_lines").unionByName(
        right_lines.drop("file_name")
    )
    text_jobs.multiply_sparse_text(
        spark,
        left_path=_restore_text_files(spark, data_dir, "dense_lines"),
        right_path=_restore_text_files(spark, data_dir, "operand_lines", "b"),
        size=max(compute_shape(parse_cell_lines(lines))),
        output_path=out_dir,
        quarantine_path=f"{out_dir}/quarantine",
    )
    return flatten_documents(
        spark.read.schema(DOCUMENTS).parquet(f"{out_dir}/documents")
    )


SPARSE_TEXT_PRODUCT_SQL = f"""
WITH b_lines AS (SELECT * FROM operand_lines WHERE file_name = 'b'),
a AS (
    SELECT i, j, sum(v) AS v FROM ({inputs.CELL_LINES_SQL.format(lines="dense_lines")}) GROUP BY ALL
),
b AS (SELECT i, j, sum(v) AS v FROM ({inputs.CELL_LINES_SQL.format(lines="b_lines")}) GROUP BY ALL)
SELECT (a.i + 1) || '-' || (b.j + 1) AS id, a.i + 1 AS doc_row, b.j + 1 AS doc_col,
       sum(a.v * b.v) AS doc_val
FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j HAVING doc_val <> 0
"""


def tile_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the dense text matrix's shape, and whether its 50x50 tiles are full."""
    out_dir = inputs.output_folder(spark, output_dir)
    matrix_path = _restore_text_files(spark, data_dir, "dense_lines")
    return text_jobs.profile_tiles(spark, matrix_path, f"{out_dir}/quarantine")


TILE_PROFILE_SQL = f"""
WITH {inputs.DENSE_MATRIX_SQL},
tiles AS (
    SELECT i // 50 AS bi, j // 50 AS bj, count(*) AS stored, count(*) FILTER (v <> 0) AS nnz
    FROM dense GROUP BY ALL
),
judged AS (
    SELECT *, nnz = least(50, (SELECT max(i) + 1 FROM dense) - 50 * bi)
                  * least(50, (SELECT max(j) + 1 FROM dense) - 50 * bj) AS has_no_zero
    FROM tiles
)
SELECT (SELECT count(*) FROM dense_lines) AS n_lines,
       (SELECT max(i) FROM dense) AS max_i, (SELECT max(j) FROM dense) AS max_j,
       (SELECT max(i) = max(j) FROM dense) AS is_square,
       count(*) AS n_blocks, avg(stored) AS avg_cells, count(*) FILTER (has_no_zero) AS n_full,
       bool_and(has_no_zero) AS stored_blocks_full,
       sum(nnz) = (SELECT (max(i) + 1)::HUGEINT * (max(j) + 1) FROM dense) AS is_full
FROM judged
"""


def read_coo_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the dense matrix's lines into a typed table with a validity flag per line."""
    out_dir = inputs.output_folder(spark, output_dir)
    lines_path = inputs.table_path(data_dir, "dense_lines")
    return text_jobs.ingest_cells(
        spark, lines_path, f"{out_dir}/cells", f"{out_dir}/quarantine", "parquet"
    )


TYPED_LINES_SQL = f"""
SELECT line_no, v IS NOT NULL AS is_valid, i, j, v
FROM dense_lines LEFT JOIN ({inputs.CELL_LINES_SQL.format(lines="dense_lines")}) USING (line_no)
"""


def read_vector_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the long vector from a directory of text files, using line numbers as indices."""
    out_dir = inputs.output_folder(spark, output_dir)
    vector_path = _restore_text_files(spark, data_dir, "vector_lines")
    return text.read_vector_text(spark, vector_path, f"{out_dir}/quarantine")


TEXT_VECTOR_SQL = inputs.VECTOR_LINES_SQL.format(lines="vector_lines")


def sorted_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each matrix's distinct triples as sorted text and return them with line numbers."""
    out_dir = inputs.output_folder(spark, output_dir)
    return export_text(
        spark, inputs.table_path(data_dir, "matrix_cells"), f"{out_dir}/matrices"
    )


SORTED_TRIPLES_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, row_number() OVER (PARTITION BY matrix ORDER BY i, j, v) - 1 AS line_no, i, j, v
FROM (SELECT DISTINCT matrix, i, j, v FROM writes)
"""


def write_coo_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write matrix ``a`` as ``row col value`` text, and read it back."""
    path = f"{inputs.output_folder(spark, output_dir)}/matrix"
    text.write_coo_text(inputs.matrix(spark, data_dir, "a"), path)
    return text.read_coo_text(spark, path)


WRITTEN_MATRIX_SQL = f"WITH {inputs.MATRICES_SQL} SELECT i, j, v FROM a"


def write_vector_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long vector's finite entries as ``(index, value)`` text, and read it back."""
    path = f"{inputs.output_folder(spark, output_dir)}/vector"
    text.write_vector_text(inputs.read_vector(spark, data_dir), path)
    return text.read_indexed_vector_text(spark, path)


WRITTEN_VECTOR_SQL = f"WITH {inputs.VECTOR_SQL} SELECT i, v FROM x"


def _restore_text_files(
    spark: SparkSession, data_dir: str, table: str, file_name: str | None = None
) -> str:
    """Write a table's lines in order to a temp directory, optionally filtered by ``file_name``."""
    lines = inputs.table(spark, data_dir, table)
    if file_name is not None:
        lines = lines.filter(col("file_name") == file_name)
    path = new_temp_path(spark, table)
    text.write_sorted_lines(lines, col("line"), lines.drop("line").columns, path)
    return path
