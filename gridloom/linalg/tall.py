"""Decompositions of a tall-and-skinny dense matrix stored as fixed-width ``(i, vals)`` rows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, concat, spark_partition_id

from gridloom import schemas
from gridloom.functions.arrays import (
    is_finite_array,
    multiply_by_matrix,
    to_arrow_list_array,
    to_numpy,
)
from gridloom.functions.draws import random_array
from gridloom.functions.numeric import Operand, as_column
from gridloom.plans.workspace import create_local_frame

_MERGE_TASKS = 8


class QR(NamedTuple):
    """QR factors: ``q`` as ``(i, vals)`` rows, and the upper triangle of ``r`` as matrix cells."""

    q: DataFrame
    r: DataFrame


class PrincipalComponents(NamedTuple):
    """PCA result: ``loadings`` as ``(component, j, loading, eigenvalue)``, ``projections`` as dense rows."""

    loadings: DataFrame
    projections: DataFrame


def filter_complete_rows(rows: DataFrame, width: int) -> DataFrame:
    """Return the rows whose ``vals`` contain exactly ``width`` numbers, all finite."""
    return rows.filter(is_finite_array("vals", width))


def triangular_factor(rows: DataFrame, values: Operand, width: int) -> np.ndarray:
    """Compute the R factor of the QR factorization of an array column, with a non-negative diagonal.

    R has ``width`` rows, or as many as the input if that has fewer. Each task reduces its rows to
    one factor, and the factors are merged the same way (TSQR; Demmel et al., 2012). Unlike forming
    the Gram matrix X^T X, this does not square the condition number.
    """

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factor = np.empty((0, width))
        for batch in batches:
            if batch.num_rows:
                factor = np.linalg.qr(
                    np.vstack([factor, to_numpy(batch["vals"])]), mode="r"
                )
        if len(factor):
            yield pa.record_batch({"vals": to_arrow_list_array(factor)})

    schema = "vals array<double>"
    partial_factors = rows.select(as_column(values).alias("vals")).mapInArrow(
        factorize_partition, schema
    )
    # A retried task may produce a different but equivalent factor, so shuffle each factor as a unit.
    with_task_id = partial_factors.withColumn("task", spark_partition_id())
    merged = with_task_id.repartition(_MERGE_TASKS, "task").mapInArrow(
        factorize_partition, schema
    )
    factor = np.linalg.qr(
        np.reshape([row.vals for row in merged.collect()], (-1, width)), mode="r"
    )
    return factor * np.where(np.diag(factor) < 0, -1, 1)[:, None] + 0.0


def tall_qr(rows: DataFrame, width: int) -> QR:
    """Factor X = QR with orthonormal columns in Q. Both are empty if X has fewer rows than columns."""
    spark = rows.sparkSession
    factor = triangular_factor(rows, "vals", width)
    if len(factor) < width:
        return QR(
            create_local_frame(spark, [], schemas.DENSE_ROWS),
            create_local_frame(spark, [], schemas.MATRIX),
        )
    cells = [(i, j, factor[i, j]) for i in range(width) for j in range(i, width)]
    return QR(
        _orthonormal_factor(rows, factor),
        create_local_frame(spark, cells, schemas.MATRIX),
    )


def principal_components(rows: DataFrame, width: int, k: int) -> PrincipalComponents:
    """Compute the top ``k`` eigenvectors of the sample covariance and project the centred rows onto them.

    Each component's largest-magnitude entry is positive. Both results are empty with fewer than two rows.
    """
    if not 1 <= k <= width:
        raise ValueError(f"k must be between 1 and the width {width}, got {k}")
    spark = rows.sparkSession
    schema = "component int, j int, loading double, eigenvalue double"
    # With a column of ones prepended, R's first row gives the means and the rest is centred.
    factor = triangular_factor(rows, array_prepend("vals", 1.0), width + 1)
    if len(factor) < 2:
        return PrincipalComponents(
            create_local_frame(spark, [], schema),
            create_local_frame(spark, [], schemas.DENSE_ROWS),
        )
    n_rows = round(factor[0, 0] ** 2)
    means = factor[0, 1:] / factor[0, 0]
    _, singular_values, components = np.linalg.svd(factor[1:, 1:])
    variances = np.pad(singular_values, (0, width))[:k] ** 2 / (n_rows - 1)
    components = components[:k]
    max_abs_indices = np.abs(components).round(12).argmax(axis=1)
    components = (
        components * np.sign(components[np.arange(k), max_abs_indices])[:, None] + 0.0
    )
    loadings = [
        (c + 1, j, components[c, j], variances[c])
        for c in range(k)
        for j in range(width)
    ]
    projections = rows.select(
        "i", multiply_by_matrix("vals", components.T, means).alias("vals")
    )
    return PrincipalComponents(create_local_frame(spark, loadings, schema), projections)


def _orthonormal_factor(rows: DataFrame, factor: np.ndarray) -> DataFrame:
    """Compute Q for a given R. If X is rank-deficient, random columns complete the basis."""
    width = len(factor)
    u, singular_values, vt = np.linalg.svd(factor)
    if singular_values[-1] > 1e-4 * singular_values[0]:
        return rows.select(
            "i", multiply_by_matrix("vals", np.linalg.inv(factor)).alias("vals")
        )

    rank = int((singular_values > 1e-13 * singular_values[0]).sum())
    basis_parts = (
        [multiply_by_matrix("vals", vt[:rank].T / singular_values[:rank])]
        if rank
        else []
    )
    if rank < width:
        basis_parts.append(random_array(0, width - rank, "i", -1.0, 1.0))
    basis = rows.select("i", concat(*basis_parts).alias("vals"))
    # Reorthogonalize, because the ill-conditioned first pass loses orthogonality.
    correction = np.linalg.inv(triangular_factor(basis, "vals", width)) @ u.T
    return basis.select("i", multiply_by_matrix("vals", correction).alias("vals"))
