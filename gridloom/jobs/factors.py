"""Jobs that factorize a symmetric matrix and reuse the stored factor to solve linear systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridloom import schemas
from gridloom.functions.numeric import is_finite
from gridloom.linalg.cholesky import (
    ORDER_SCHEMA,
    NotPositiveDefinite,
    cholesky,
    solve_factored,
)
from gridloom.operators.cells import current_cells
from gridloom.plans.workspace import create_local_frame, tidy
from gridloom.sources.folders import replace_table, write_tables

_TABLE_SCHEMAS = {
    "factor": schemas.MATRIX,
    "order": ORDER_SCHEMA,
    "report": "is_positive_definite boolean, log_det double",
}


@tidy
def factor_symmetric(
    spark: SparkSession, log_path: str, matrix: str, output_path: str
) -> DataFrame:
    """Store the Cholesky factor of a matrix from a write log and report its log-determinant.

    Only the lower triangle, including the diagonal, is used; symmetry is assumed. Overwrites the
    ``factor``, ``order`` and ``report`` tables in the output directory and returns ``report``. If
    the matrix is not positive definite, the report flags this and the other two tables are empty.
    """
    writes = spark.read.schema(schemas.WRITE_LOG).parquet(log_path)
    try:
        result = cholesky(current_cells(writes.filter(col("matrix") == matrix)))
        tables, report_row = {"factor": result.factor, "order": result.order}, (
            True,
            result.log_det,
        )
    except NotPositiveDefinite:
        tables = {
            name: create_local_frame(spark, [], _TABLE_SCHEMAS[name])
            for name in ("factor", "order")
        }
        report_row = False, None
    write_tables(
        output_path,
        **tables,
        report=create_local_frame(spark, [report_row], _TABLE_SCHEMAS["report"]),
    )
    return read_factor_table(spark, output_path, "report")


@tidy
def solve_with_factor(
    spark: SparkSession, factor_path: str, vector_path: str, output_path: str
) -> DataFrame:
    """Solve a linear system using its stored Cholesky factor.

    The right-hand side is a Parquet vector; its non-finite entries are dropped.
    """
    if not read_factor_table(spark, factor_path, "report").first().is_positive_definite:
        raise NotPositiveDefinite(
            f"the matrix of {factor_path} is not positive definite"
        )
    factor, order = (
        read_factor_table(spark, factor_path, name) for name in ("factor", "order")
    )
    rhs = spark.read.schema(schemas.VECTOR).parquet(vector_path).filter(is_finite("v"))
    replace_table(solve_factored(factor, order, rhs), output_path)
    return spark.read.schema(schemas.VECTOR).parquet(output_path)


def read_factor_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the tables written by ``factor_symmetric``."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
