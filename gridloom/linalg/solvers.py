"""Iterative methods for large sparse matrices. Vectors stay distributed throughout."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridloom.functions.numeric import euclidean_norm, coalesce_zero, safe_divide
from gridloom.graph.edges import distinct_vertices
from gridloom.operators.cells import transpose
from gridloom.plans.blocks import Arrays, Cells, blocked, product, summed
from gridloom.plans.iteration import add_terms, pinned, step_value
from gridloom.plans.workspace import LoopCheckpoints

# Stop the Jacobi method after this many consecutive iterations without a smaller correction.
_MAX_STALLED_STEPS = 5


def power_iteration(cells: DataFrame, steps: int) -> DataFrame:
    """Estimate the dominant eigenvector ``(i, v)`` in ``steps`` iterations, starting from all ones.

    ``growth`` is the norm of the last product, which estimates the eigenvalue's magnitude.
    """
    state = distinct_vertices(cells).withColumn("y", lit(1.0))
    norm = 1.0
    norm_expr = euclidean_norm("y")
    checkpoints = LoopCheckpoints()
    with pinned(cells) as matrix:
        for _ in range(steps):
            product = matrix.multiply(state, col("y") / step_value(norm), "y")
            state, metrics = checkpoints.save_measured(
                add_terms(state.select("i"), product), length=norm_expr
            )
            norm = metrics["length"]
            if norm == 0:
                break
    return state.select(
        "i", coalesce_zero(safe_divide("y", norm)).alias("v"), lit(norm).alias("growth")
    )


def solve(
    cells: DataFrame, rhs: DataFrame, tolerance: float = 1e-6, max_steps: int = 200
) -> DataFrame:
    """Solve ``S @ z = rhs`` on the indices with a non-zero diagonal and return ``(i, v, converged)``.

    Uses the Jacobi method, which does not require symmetry and converges if S is diagonally
    dominant. ``converged`` is true if the residual norm is at most ``tolerance`` times the norm of
    the right-hand side. Otherwise, ``v`` is the iterate with the smallest residual.
    """
    diagonal = cells.filter(col("i") == col("j")).select(
        "i", col("v").alias("diagonal")
    )
    has_diagonal = col("diagonal") != 0
    correction = col("residual") / col("diagonal")
    metric_exprs = {
        "error": euclidean_norm("residual"),
        "change": coalesce_zero(F.max(F.abs(correction))),
    }
    checkpoints = LoopCheckpoints()
    with pinned(cells) as matrix:
        system = add_terms(diagonal, rhs.select("i", col("v").alias("rhs"))).filter(
            has_diagonal
        )
        initial_state = system.withColumns({"z": lit(0.0), "residual": col("rhs")})
        state, metrics = checkpoints.save_measured(initial_state, **metric_exprs)
        target_error = tolerance * metrics["error"]
        best, min_error, min_change, n_stalled = (
            checkpoints.hold(),
            metrics["error"],
            metrics["change"],
            0,
        )
        for _ in range(max_steps):
            if min_error <= target_error or n_stalled == _MAX_STALLED_STEPS:
                break
            updated = state.withColumn("z", col("z") + correction).drop("residual")
            with_product = add_terms(
                updated, matrix.multiply(updated, "z", "image")
            ).filter(has_diagonal)
            with_residual = with_product.withColumn(
                "residual", col("rhs") - col("image")
            ).drop("image")
            state, metrics = checkpoints.save_measured(with_residual, **metric_exprs)
            if metrics["error"] < min_error:
                best, min_error = checkpoints.hold(), metrics["error"]
            n_stalled = 0 if metrics["change"] < min_change else n_stalled + 1
            min_change = min(min_change, metrics["change"])
    return best.select(
        "i", col("z").alias("v"), lit(min_error <= target_error).alias("converged")
    )


def least_squares(
    cells: DataFrame,
    rhs: DataFrame,
    damping: float,
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Minimize ``||A @ z - rhs||^2 + damping * ||z||^2`` and return ``(j, v)`` for A's stored columns.

    Stops once the gradient norm is at most ``tolerance`` times its initial value. Uses conjugate
    gradients (CG) on the normal equations without forming them explicitly. Diagonal (Jacobi)
    preconditioning compensates for columns with large norms, and the recurrences of Chronopoulos
    and Gear (1989) compute all of an iteration's inner products in a single pass.
    """
    if damping <= 0:
        raise ValueError(f"damping must be positive, got {damping}")
    rhs_entries = (
        rhs.dropna(subset="i")
        .groupBy("i")
        .agg(coalesce_zero(F.sum("v")).cast("double"))
    )
    with blocked(cells, transpose(cells)) as blocks:
        matrix, transposed = blocks.matrices
        rows = blocks.state(rhs_entries.toDF("i", "vals"))
        state = blocks.state()
        state.update(
            lambda _, terms: summed(terms), rows.send(transposed, _squared_norms)
        )
        state.update(
            partial(_initial_cg_state, damping), rows.send(transposed, product)
        )
        target_error, gamma, alpha, move = None, math.inf, 1.0, (0.0, 0.0)
        for _ in range(max_steps):
            rows.update(
                lambda _, terms: summed(terms),
                state.send(matrix, partial(_multiply_next_residual, move)),
            )
            block_stats = state.update(
                partial(_complete_cg_step, move, damping),
                rows.send(transposed, product),
                _cg_partial_sums,
            )
            errors, gammas, curvatures = zip(*block_stats)
            error = math.hypot(*errors)
            target_error = tolerance * error if target_error is None else target_error
            if error <= target_error:
                return state.table("i bigint, z double").toDF("j", "v")

            beta, gamma = sum(gammas) / gamma, sum(gammas)
            alpha = gamma / (sum(curvatures) - beta * gamma / alpha)
            move = beta, alpha
    raise RuntimeError(f"least squares did not converge in {max_steps} steps")


def _squared_norms(cells: Cells, _: Arrays) -> Arrays:
    return {
        "i": cells.rows,
        "mass": np.bincount(cells.slots, cells.values**2).astype(float),
    }


def _initial_cg_state(damping: float, masses: Arrays, terms: Arrays) -> Arrays:
    """Build the initial CG state from the squared column norms (``masses``) and ``A.T @ rhs``."""
    sums = masses | summed(terms)
    zeros = dict.fromkeys(
        ("z", "direction", "direction_image", "image"), np.zeros(len(sums["i"]))
    )
    return {
        "i": sums["i"],
        "residual": sums["vals"],
        "diagonal": sums["mass"] + damping,
        **zeros,
    }


def _preconditioned_residual(state: Arrays) -> np.ndarray:
    return state["residual"] / state["diagonal"]


def _apply_cg_step(state: Arrays, beta: float, alpha: float) -> Arrays:
    direction = _preconditioned_residual(state) + beta * state["direction"]
    direction_image = state["image"] + beta * state["direction_image"]
    return state | {
        "direction": direction,
        "direction_image": direction_image,
        "z": state["z"] + alpha * direction,
        "residual": state["residual"] - alpha * direction_image,
    }


def _multiply_next_residual(
    move: tuple[float, float], cells: Cells, state: Arrays
) -> Arrays:
    """Multiply A by the preconditioned residual after the CG step ``move = (beta, alpha)``.

    The step is not saved until ``_complete_cg_step``, when the residual's image is available.
    """
    return product(
        cells,
        {
            "i": state["i"],
            "vals": _preconditioned_residual(_apply_cg_step(state, *move)),
        },
    )


def _complete_cg_step(
    move: tuple[float, float], damping: float, state: Arrays, terms: Arrays
) -> Arrays:
    state = _apply_cg_step(state, *move)
    return state | {
        "image": damping * _preconditioned_residual(state) + summed(terms)["vals"]
    }


def _cg_partial_sums(state: Arrays) -> tuple[float, float, float]:
    """Return a block's contributions to the residual norm, gamma and the curvature.

    With residual r and preconditioned residual u, gamma is ``r @ u`` and curvature is ``image @ u``.
    """
    norm = np.hypot.reduce(state["residual"], initial=0.0)
    preconditioned = _preconditioned_residual(state)
    return (
        float(norm),
        float(state["residual"] @ preconditioned),
        float(state["image"] @ preconditioned),
    )
