"""Queries that profile the write log's matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridloom.operators import profile
from gridloom.operators.cells import is_valid_cell, transpose
from gridloom.operators.product_size import estimate_product_size
from gridloom.plans.workspace import materialize
from gridloom.queries import inputs
from gridloom.queries.inputs import BY_MATRIX
from gridloom.schemas import Shape

PERCENTILES = (1, 10, 50, 90, 99)


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's shape, cell counts, density and Frobenius norm."""
    return profile.matrix_profile(inputs.matrices(spark, data_dir), BY_MATRIX)


MATRIX_PROFILE_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, n_rows = n_cols AS is_square,
       count(*) AS stored, count(*) FILTER (v <> 0) AS nnz,
       (n_rows::HUGEINT * n_cols - stored)::DECIMAL(38, 0) AS zero_count,
       stored / (n_rows::DOUBLE * n_cols) AS density, sqrt(sum(v * v)) AS norm
FROM cells GROUP BY matrix
"""


def infer_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each matrix's shape. Overwrites cannot change it, so the log is not deduplicated."""
    valid_writes = inputs.table(spark, data_dir, "matrix_cells").filter(is_valid_cell())
    return profile.infer_shape(valid_writes, BY_MATRIX)


MATRIX_SHAPES_SQL = f"""
SELECT matrix, n_rows - 1 AS max_i, n_cols - 1 AS max_j, n_rows, n_cols, is_square
FROM ({MATRIX_PROFILE_SQL})
"""


def frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's Frobenius norm."""
    return profile.frobenius_norm(inputs.matrices(spark, data_dir), BY_MATRIX)


FROBENIUS_NORMS_SQL = f"SELECT matrix, norm FROM ({MATRIX_PROFILE_SQL})"


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell counts and density of matrix ``a``."""
    return profile.matrix_stats(*_load_matrix_with_shape(spark, data_dir, "a"))


MATRIX_STATS_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT count(*) AS stored, count(*) FILTER (v <> 0) AS nnz,
       coalesce((max(i) + 1)::HUGEINT * (max(j) + 1) - stored, 0)::DECIMAL(38, 0) AS zero_count,
       stored / ((max(i) + 1)::DOUBLE * (max(j) + 1)) AS density
FROM a
"""


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined density of operands ``a`` and ``b``."""
    (a, shape_a), (b, shape_b) = _load_matrix_with_shape(
        spark, data_dir, "a"
    ), _load_matrix_with_shape(spark, data_dir, "b")
    return profile.pair_density(a, b, shape_a, shape_b)


PAIR_DENSITY_SQL = f"""
SELECT sum(stored) / sum(n_rows::DOUBLE * n_cols) AS density,
       coalesce(sum(stored), 0) / 2 AS mean_stored
FROM ({MATRIX_PROFILE_SQL}) WHERE matrix IN ('a', 'b')
"""


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cell counts, density and norm of ``a``, ``b`` and their product."""
    (a, shape_a), (b, shape_b) = _load_matrix_with_shape(
        spark, data_dir, "a"
    ), _load_matrix_with_shape(spark, data_dir, "b")
    return profile.product_report(a, b, shape_a, shape_b)


PRODUCT_REPORT_SQL = f"""
WITH {inputs.MATRICES_SQL},
areas (matrix, area) AS (
    SELECT 'A', (max(i) + 1)::HUGEINT * (max(j) + 1) FROM a
    UNION ALL SELECT 'B', (max(i) + 1)::HUGEINT * (max(j) + 1) FROM b
    UNION ALL SELECT 'C', (max(i) + 1)::HUGEINT * (SELECT max(j) + 1 FROM b) FROM a
),
stored_values (matrix, v) AS (
    SELECT 'A', v FROM a
    UNION ALL SELECT 'B', v FROM b
    UNION ALL SELECT 'C', nullif(sum(a.v * b.v), 0) FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
)
SELECT matrix, count(v) AS stored, count(*) FILTER (v <> 0) AS nnz,
       coalesce(area - stored, 0)::DECIMAL(38, 0) AS zero_count, stored / area AS density,
       sqrt(coalesce(sum(v * v), 0)) AS norm
FROM areas LEFT JOIN stored_values USING (matrix) GROUP BY matrix, area
"""


def block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's 50x50 tile occupancy, to assess whether tiled storage is worthwhile."""
    return profile.block_stats(inputs.matrices(spark, data_dir), by=BY_MATRIX)


BLOCK_STATS_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, count(*) AS n_blocks, avg(n) AS avg_cells, max(n) AS max_cells
FROM (SELECT matrix, count(*) AS n FROM cells GROUP BY matrix, i // 50, j // 50) GROUP BY matrix
"""


def axis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-row and per-column counts, sums and norms for each matrix."""
    return profile.axis_profile(inputs.matrices(spark, data_dir), BY_MATRIX)


AXIS_PROFILE_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, axis, idx, count(*) AS stored, count(*) FILTER (v <> 0) AS nnz, sum(v) AS total,
       sum(abs(v)) AS abs_total, sqrt(sum(v * v)) AS norm
FROM (
    SELECT matrix, 'row' AS axis, i AS idx, v FROM cells
    UNION ALL SELECT matrix, 'col', j, v FROM cells
)
GROUP BY ALL
"""


def structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each matrix's symmetry, bandwidth and diagonal dominance."""
    return profile.structure_check(inputs.matrices(spark, data_dir), BY_MATRIX)


STRUCTURE_SQL = f"""
WITH {inputs.MATRICES_SQL},
unequal AS (
    SELECT DISTINCT p.matrix, least(p.i, p.j), greatest(p.i, p.j)
    FROM cells p LEFT JOIN cells q ON p.matrix = q.matrix AND p.i = q.j AND p.j = q.i
    WHERE p.v <> coalesce(q.v, 0)
),
weak AS (
    SELECT matrix FROM cells WHERE v <> 0 GROUP BY matrix, i
    HAVING sum(if(i = j, abs(v), 0)) <= sum(if(i <> j, abs(v), 0))
)
SELECT matrix, sum(if(i = j, v, 0)) AS trace, max(if(v <> 0, abs(i - j), 0)) AS bandwidth,
       (SELECT count(*) FROM unequal WHERE unequal.matrix = cells.matrix) AS n_asymmetric,
       (SELECT count(*) FROM weak WHERE weak.matrix = cells.matrix) AS n_weak_rows
FROM cells GROUP BY matrix
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each matrix's absolute values, for choosing pruning thresholds."""
    return profile.magnitude_quantiles(
        inputs.matrices(spark, data_dir), PERCENTILES, by=BY_MATRIX
    )


def approx_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts and estimated cell counts for ``A @ B``, ``A.T @ A`` and ``A @ A.T``.

    The products themselves are not computed.
    """
    a = materialize(inputs.matrix(spark, data_dir, "a"))
    b = inputs.matrix(spark, data_dir, "b")
    operands_by_product = {
        "ab": (a, b),
        "ata": (transpose(a), a),
        "aat": (a, transpose(a)),
    }
    ab, ata, aat = (
        estimate_product_size(left, right).select(lit(name).alias("product"), "*")
        for name, (left, right) in operands_by_product.items()
    )
    return ab.union(ata).union(aat)


def _load_matrix_with_shape(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, Shape]:
    return profile.materialize_with_shape(inputs.matrix(spark, data_dir, name))


def operand_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each matrix's column count against the length of each text vector.

    Also counts the non-zero cells that a product would ignore when the vector is too short.
    """
    operand_lines = inputs.table(spark, data_dir, "operand_lines")
    vector_lengths = {
        "long": inputs.table(spark, data_dir, "vector_lines").count(),
        "x": operand_lines.filter(col("file_name") == "x").count(),
    }
    return profile.check_dimensions(
        inputs.matrices(spark, data_dir), vector_lengths, BY_MATRIX
    )


DIMENSION_CHECK_SQL = f"""
WITH {inputs.MATRICES_SQL},
vectors AS (
    SELECT 'long' AS vector_name, count(*) AS vector_length FROM vector_lines
    UNION ALL SELECT 'x', count(*) FROM operand_lines WHERE file_name = 'x'
)
SELECT matrix, vector_name, max(j) + 1 AS n_cols, vector_length,
       n_cols = vector_length AS conforms,
       count(*) FILTER (v <> 0 AND j >= vector_length) AS n_ignored,
       count(DISTINCT i) FILTER (v <> 0 AND j >= vector_length) AS n_rows_affected
FROM cells, vectors GROUP BY matrix, vector_name, vector_length
"""
