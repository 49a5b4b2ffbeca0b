"""Helpers for dense vectors stored as ``array<double>`` columns."""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, arrow_udf, coalesce, forall, lit

from gridloom.functions.numeric import Operand, as_column, is_finite, coalesce_zero


def is_finite_array(values: Operand, length: Operand) -> Column:
    """Check that an array consists of exactly ``length`` finite numbers. Never returns null."""
    values = as_column(values)
    is_valid = (array_size(values) == as_column(length)) & forall(values, is_finite)
    return coalesce(is_valid, lit(False))


def dot(left: Operand, right: Operand, width: int) -> Column:
    """Return the dot product of two arrays, unrolled so that whole-stage codegen applies."""
    left, right = as_column(left), as_column(right)
    return reduce(operator.add, (left[idx] * right[idx] for idx in range(width)))


def weighted_sum(weight: Operand, values: Operand, width: int) -> Column:
    """Aggregate the element-wise sum of ``weight * values``, treating null arrays as zeros.

    Using one built-in sum per element allows partial aggregation, so even a large group shuffles
    only one row per task.
    """
    weight, values = as_column(weight), as_column(values)
    return array(*(coalesce_zero(F.sum(weight * values[idx])) for idx in range(width)))


def to_numpy(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a 2D NumPy array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def to_arrow_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow list array with one list per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def multiply_by_matrix(
    values: Operand, matrix: np.ndarray, centre: np.ndarray | float = 0.0
) -> Column:
    """Compute ``(values - centre) @ matrix`` for a small constant matrix in a vectorized UDF."""

    @arrow_udf("array<double>")
    def multiply(arrays: pa.Array) -> pa.Array:
        return to_arrow_list_array((to_numpy(arrays) - centre) @ matrix)

    return multiply(as_column(values))
