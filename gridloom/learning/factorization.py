"""Low-rank factorization of a partially observed matrix, where missing cells are unknown, not 0."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    var_pop,
)

from gridloom.functions.arrays import dot, to_arrow_list_array, to_numpy
from gridloom.functions.draws import random_array
from gridloom.functions.numeric import coalesce_zero
from gridloom.operators.cells import transpose
from gridloom.plans.iteration import PinnedMatrix, pinned
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import LoopCheckpoints, materialize

# The penalty starts at this value and halves every sweep until it reaches the requested one. Early
# sweeps therefore fit only the dominant patterns, which helps avoid poor local minima.
_INITIAL_PENALTY = 0.4
# Coordinate descent stops for a factor once no entry's relative change in a pass exceeds this.
_COORDINATE_TOLERANCE = 1e-5


class Factors(NamedTuple):
    """Row and column factors, each ``(i, vals)``, whose dot product predicts a cell's value."""

    rows: DataFrame
    columns: DataFrame
    rank: int
    mean: float

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add ``predicted`` to cells ``(i, j)``, using the mean for unseen rows or columns."""
        joined_df = lookup_join(cells, self.rows.toDF("i", "row_vals"), ["i"], "left")
        joined_df = lookup_join(
            joined_df, self.columns.toDF("j", "column_vals"), ["j"], "left"
        )
        prediction = coalesce(dot("row_vals", "column_vals", self.rank), lit(self.mean))
        return joined_df.select(*cells.columns, prediction.alias("predicted"))

    def by_axis(self) -> DataFrame:
        """Return the union of the row and column factors as ``(axis, idx, vals)``."""
        rows = self.rows.select(lit("row"), "i", "vals")
        columns = self.columns.select(lit("col"), "i", "vals")
        return rows.union(columns).toDF("axis", "idx", "vals")


def factorize(
    observed: DataFrame,
    rank: int,
    seed: int,
    nonnegative: bool = False,
    penalty: float = 0.1,
    tolerance: float = 1e-3,
    max_sweeps: int = 500,
) -> Factors:
    """Fit row and column factors to the observed cells using alternating least squares (ALS).

    The normal equations of each row or column are plain sums, so even a skewed column holding a
    third of all cells is partially aggregated within each task. ``penalty`` regularizes each factor
    towards one that predicts the global mean, and is scaled by the root mean square of the values.

    The fit converges when a sweep changes the squared error by less than ``tolerance`` times the
    error of always predicting the mean. Raises ``RuntimeError`` after ``max_sweeps`` otherwise.
    """
    if rank < 1 or penalty <= 0:
        raise ValueError("rank must be at least 1, and penalty positive")
    n_cells, mean, variance = observed.agg(count("*"), avg("v"), var_pop("v")).first()
    mean, variance = mean or 0.0, variance or 0.0
    scale = math.sqrt(mean**2 + variance) or 1.0
    convergence_threshold = tolerance * n_cells * max(variance, tolerance * scale**2)
    prior = math.sqrt(abs(mean) / rank)
    vals = col("vals")
    sums = array(
        *(F.sum(vals[a] * vals[b]) for a in range(rank) for b in range(a, rank)),
        *(F.sum(vals[a] * col("v")) for a in range(rank)),
    )

    def update_factors(
        matrix: PinnedMatrix,
        fixed_factors: DataFrame,
        reg_param: float,
        prior_mean: float,
    ) -> DataFrame:
        equations = (
            matrix.attach(fixed_factors.select("i", "vals"))
            .groupBy("i")
            .agg(sums.alias("sums"))
        )
        return equations.withColumn(
            "vals", _solve_normal_equations(rank, reg_param, prior_mean, nonnegative)
        )

    columns = observed.select(col("j").alias("i")).distinct()
    columns = columns.withColumn(
        "vals", random_array(seed, rank, "i", 0, 2 * (scale / rank) ** 0.5)
    )
    message_bytes = 4 * rank * (rank + 3)
    with (
        pinned(observed, message_bytes=message_bytes) as by_column,
        pinned(transpose(observed), message_bytes=message_bytes) as by_row,
    ):
        explained, checkpoints = -math.inf, LoopCheckpoints()
        for sweep in range(max_sweeps):
            reg_param = scale * max(penalty, _INITIAL_PENALTY / 2**sweep)
            rows = update_factors(
                by_column, columns, reg_param, math.copysign(prior, mean)
            )
            columns, metrics = checkpoints.save_measured(
                update_factors(by_row, rows, reg_param, prior),
                explained=coalesce_zero(F.sum(_explained_sum_of_squares(rank))),
            )
            delta, explained = (
                abs(metrics["explained"] - explained),
                metrics["explained"],
            )
            if reg_param == scale * penalty and delta <= convergence_threshold:
                rows = update_factors(
                    by_column, columns, reg_param, math.copysign(prior, mean)
                )
                rows, columns = (materialize(df.drop("sums")) for df in (rows, columns))
                return Factors(rows, columns, rank, mean)
    raise RuntimeError(f"the factors did not settle in {max_sweeps} sweeps")


def _explained_sum_of_squares(rank: int) -> Column:
    """Return the sum of squares of a factor's observed values minus its squared error."""
    pairs = [(a, b) for a in range(rank) for b in range(a, rank)]
    quadratic_terms = (
        f"{2 - (a == b)} * vals[{a}] * vals[{b}] * sums[{n}]"
        for n, (a, b) in enumerate(pairs)
    )
    cross_terms = (f"2 * vals[{a}] * sums[{len(pairs) + a}]" for a in range(rank))
    return expr(f"{' + '.join(cross_terms)} - {' - '.join(quadratic_terms)}")


def _solve_normal_equations(
    rank: int, reg_param: float, prior_mean: float, nonnegative: bool
) -> Column:
    """Solve the normal equations packed in ``sums``: the upper triangle of X^T X, then X^T V."""

    @arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        sums = to_numpy(equations)
        gram = np.empty((len(sums), rank, rank))
        row_idx, col_idx = np.triu_indices(rank)
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = sums[:, :-rank]
        gram += reg_param * np.eye(rank)
        rhs = sums[:, -rank:] + reg_param * prior_mean
        factors = np.linalg.solve(gram, rhs[..., None])[..., 0]
        return to_arrow_list_array(
            _solve_nonnegative(gram, rhs, factors) if nonnegative else factors
        )

    return solve("sums")


def _solve_nonnegative(
    gram: np.ndarray, rhs: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Solve a batch of non-negative least squares problems by coordinate descent.

    This converges because the penalty makes each problem strictly convex.
    """
    factors = np.maximum(initial, 0)
    active_idx = np.flatnonzero((initial < 0).any(axis=1))
    while len(active_idx):
        active_factors = factors[active_idx]
        active_gram = gram[active_idx]
        for c in range(active_factors.shape[1]):
            residual = rhs[active_idx, c] - np.einsum(
                "nk,nk->n", active_gram[:, c], active_factors
            )
            active_factors[:, c] = np.maximum(
                active_factors[:, c] + residual / active_gram[:, c, c], 0
            )
        max_deltas = np.abs(active_factors - factors[active_idx]).max(axis=1)
        factors[active_idx] = active_factors
        active_idx = active_idx[
            max_deltas > _COORDINATE_TOLERANCE * active_factors.max(axis=1)
        ]
    return factors
