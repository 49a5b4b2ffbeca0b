"""Sums and products of sparse matrices and vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, raise_error, when

from gridloom.functions.arrays import weighted_sum
from gridloom.functions.numeric import euclidean_norm, coalesce_zero
from gridloom.operators.cells import drop_zeros, matrix_row
from gridloom.plans.joins import lookup_join, pair_join
from gridloom.plans.workspace import materialize, same_semantics
from gridloom.schemas import Keys, Shape


def matrix_add(a: DataFrame, b: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute A + B over the cells stored in either matrix. Cells that sum to zero are kept."""
    keys = [*by, "i", "j"]
    combined = a.select(*keys, "v").union(b.select(*keys, "v"))
    return combined.groupBy(*keys).agg(F.sum("v").alias("v"))


def product_terms(a: DataFrame, b: DataFrame, by: Keys = ()) -> DataFrame:
    """Return one row ``(*by, i, k, j, a, b)`` per pair of stored cells A[i,k] and B[k,j].

    Aggregating them per ``(i, j)`` gives the product in any semiring.
    """
    left = a.select(*by, "i", col("j").alias("k"), col("v").alias("a"))
    right = b.select(*by, col("i").alias("k"), "j", col("v").alias("b"))
    return pair_join(left, right, [*by, "k"])


def matmul(a: DataFrame, b: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the non-zero cells of A·B. The zero test is exact, so tiny values are kept."""
    terms = product_terms(drop_zeros(a), drop_zeros(b), by)
    return drop_zeros(
        terms.groupBy(*by, "i", "j").agg(F.sum(col("a") * col("b")).alias("v"))
    )


def matrix_square(a: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the non-zero cells of A·A; for an adjacency matrix, the counts of two-edge walks."""
    return matmul(a, a, by)


def row_of_square(
    a: DataFrame, row: int, shape: Shape | DataFrame, by: Keys = ()
) -> DataFrame:
    """Return ``matrix_row`` of A·A, multiplying only that row of A."""
    return matrix_row(matmul(a.filter(col("i") == row), a, by), row, shape, by)


def sparse_matvec(a: DataFrame, x: DataFrame) -> DataFrame:
    """Compute A·x as ``(i, v, stored)`` for non-empty rows of A; ``stored`` is the row's cell count.

    Missing or null entries of x are treated as 0.
    """
    entries = x.select(col("i").alias("j"), col("v").alias("x"))
    terms = lookup_join(a.select("i", "j", "v"), entries, ["j"], "left")
    return terms.groupBy("i").agg(
        coalesce_zero(F.sum(col("v") * col("x"))).alias("v"), count("*").alias("stored")
    )


def matvec(
    a: DataFrame, x: DataFrame, shape: Shape, check_length: bool = False
) -> DataFrame:
    """Compute A·x with an entry for every row of A's shape. An out-of-bounds cell fails the job.

    With ``check_length``, raise ``ValueError`` if the vector's last index does not match A's width.
    """
    if check_length:
        length = x.agg(coalesce_zero(F.max("i") + 1)).first()[0]
        if length != shape[1]:
            raise ValueError(
                f"the matrix has {shape[1]} columns, but the vector {length} entries"
            )
    row_indices = a.sparkSession.range(shape[0]).toDF("i")
    product = sparse_matvec(require_shape(a, shape), x)
    return row_indices.join(product, "i", "left").select(
        "i", coalesce_zero("v").alias("v")
    )


def chain_matvec(factors: Sequence[DataFrame], x: DataFrame) -> DataFrame:
    """Multiply x by all factors from right to left, which avoids matrix-matrix products."""
    for factor in reversed(factors):
        x = sparse_matvec(factor, x).select("i", "v")
    return x


def sparse_dense_product(a: DataFrame, dense_rows: DataFrame, width: int) -> DataFrame:
    """Compute A·X for the non-empty rows of A, with X given as ``(i, vals)``.

    Rows missing from X are treated as zeros.
    """
    terms = lookup_join(
        a, dense_rows.select(col("i").alias("j"), "vals"), ["j"], "left"
    )
    return terms.groupBy("i").agg(weighted_sum("v", "vals", width).alias("vals"))


def masked_product(a: DataFrame, b: DataFrame, mask: DataFrame) -> DataFrame:
    """Compute A·B only at the cells ``(i, j)`` of a mask, as ``(i, j, v, n_terms)``.

    For each cell, scan the shorter of A's row and B's column and look its entries up in the other.
    The cost is the sum of those shorter lengths, regardless of the density of the full product.
    """
    # Rows of A and columns of B share one table, keyed by "line", so one plan serves both directions.
    a_rows = drop_zeros(a).selectExpr("i AS line", "j AS k", "v")
    b_columns = drop_zeros(b).selectExpr("j AS line", "i AS k", "v")
    row_side = column_side = lit(True)
    entries = a_rows.withColumn("in_a", row_side)
    # The columns of Aᵀ are the rows of A, so A·Aᵀ needs only one copy of the entries.
    if not same_semantics(a_rows, b_columns):
        column_side = lit(False)
        entries = entries.union(b_columns.withColumn("in_a", column_side))
    entries = materialize(entries)
    lengths = materialize(entries.groupBy("in_a", "line").count())
    row_lengths = lengths.filter(col("in_a") == row_side).selectExpr(
        "line AS i", "count AS n_i"
    )
    column_lengths = lengths.filter(col("in_a") == column_side).selectExpr(
        "line AS j", "count AS n_j"
    )

    mask = mask.select("i", "j")
    with_row_lengths = lookup_join(mask, row_lengths, ["i"])
    with_lengths = lookup_join(with_row_lengths, column_lengths, ["j"], bounds=[mask])
    scans = materialize(with_lengths.selectExpr("i", "j", "n_i <= n_j AS along_row"))

    def build_join_keys(is_row: Column) -> dict[str, Column]:
        side = when(is_row, row_side).otherwise(column_side)
        return {"in_a": side, "line": when(is_row, col("i")).otherwise(col("j"))}

    scan_keys = build_join_keys(col("along_row"))
    probe_keys = build_join_keys(~col("along_row"))
    scanned = pair_join(scans.withColumns(scan_keys), entries, ["in_a", "line"])
    probes = (
        scanned.withColumnRenamed("v", "w").withColumns(probe_keys).drop("along_row")
    )
    # An entry is looked up at most once per scan that probes its line, and once per line with its k.
    bounds = [
        scans.withColumns(probe_keys),
        entries.selectExpr("line AS walked_line", "k"),
    ]
    matched = lookup_join(probes, entries, ["in_a", "line", "k"], bounds=bounds)
    terms = matched.select("i", "j", (col("v") * col("w")).alias("term"))
    return (
        terms.unionByName(mask, allowMissingColumns=True)
        .groupBy("i", "j")
        .agg(coalesce_zero(F.sum("term")).alias("v"), count("term").alias("n_terms"))
    )


def normalize_columns(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Scale every column to unit Euclidean norm, dropping zero cells."""
    nonzero = drop_zeros(cells)
    norms = nonzero.groupBy(*by, "j").agg(euclidean_norm("v").alias("norm"))
    with_norms = lookup_join(nonzero, norms, [*by, "j"])
    return with_norms.select(*by, "i", "j", (col("v") / col("norm")).alias("v"))


def require_shape(cells: DataFrame, shape: Shape) -> DataFrame:
    """Return the cells unchanged, failing the job if any is out of bounds for the shape."""
    n_rows, n_cols = shape
    in_bounds = col("i").between(0, n_rows - 1) & col("j").between(0, n_cols - 1)
    error_message = format_string(
        f"cell (%d, %d) lies outside the shape {n_rows}x{n_cols}", "i", "j"
    )
    # Spark may evaluate this before an earlier filter has removed the rows with null indices.
    return cells.filter(when(~in_bounds, raise_error(error_message)).otherwise(True))
