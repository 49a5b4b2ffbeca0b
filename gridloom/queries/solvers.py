"""Queries that solve linear systems and decompose matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridloom.jobs.factors import factor_symmetric, read_factor_table
from gridloom.linalg import inverse, solvers, svd, tall
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize
from gridloom.queries import inputs
from gridloom.queries.inputs import ROW_WIDTH
from gridloom.sources.folders import write_tables


def power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant eigenvector of ``s`` and its growth factor with 20 power iterations."""
    return solvers.power_iteration(
        materialize(inputs.matrix(spark, data_dir, "s")), steps=20
    )


def linear_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve ``S @ x = b`` to a relative residual of 1e-6, where ``b`` is the input vector."""
    matrix = materialize(inputs.matrix(spark, data_dir, "s"))
    return solvers.solve(matrix, inputs.read_vector(spark, data_dir), tolerance=1e-6)


def approx_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sparse approximate inverse of ``s`` with a per-row residual of at most 0.01."""
    matrix = materialize(inputs.matrix(spark, data_dir, "s"))
    return inverse.approximate_inverse(matrix, tolerance=0.01)


def sparse_cholesky_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Cholesky factor of ``s`` and return its cells.

    Each cell includes its column's position in the elimination order and the log-determinant.
    """
    output_path = inputs.output_folder(spark, output_dir)
    report = factor_symmetric(
        spark, inputs.table_path(data_dir, "matrix_cells"), "s", output_path
    ).first()
    column_positions = read_factor_table(spark, output_path, "order").selectExpr(
        "i AS j", "place AS j_place"
    )
    factor_cells = lookup_join(
        read_factor_table(spark, output_path, "factor"), column_positions, ["j"]
    )
    log_det = lit(report.log_det).cast("double").alias("log_det")
    return factor_cells.select("i", "j", "j_place", "v", log_det)


def sparse_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve the least-squares problem for matrix ``a`` and the input vector, with damping 10."""
    a = materialize(inputs.matrix(spark, data_dir, "a"))
    return solvers.least_squares(
        a, inputs.read_vector(spark, data_dir), damping=10.0, tolerance=1e-3
    )


def truncated_svd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five singular values of ``a`` and write the singular vectors to tables."""
    a = materialize(inputs.matrix(spark, data_dir, "a"))
    svd_result = svd.truncated_svd(a, k=5, seed=inputs.SEED)
    write_tables(
        inputs.output_folder(spark, output_dir),
        left=svd_result.left,
        right=svd_result.right,
    )
    return svd_result.values


def tall_qr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the tall dense matrix's QR factorization, write Q as dense rows and return R."""
    factors = tall.tall_qr(inputs.read_tall_matrix(spark, data_dir), ROW_WIDTH)
    write_tables(inputs.output_folder(spark, output_dir), q=factors.q)
    return factors.r


def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 3-component PCA on the tall dense matrix, write the projections and return the loadings."""
    pca_result = tall.principal_components(
        inputs.read_tall_matrix(spark, data_dir), ROW_WIDTH, k=3
    )
    write_tables(
        inputs.output_folder(spark, output_dir), projections=pca_result.projections
    )
    return pca_result.loadings
