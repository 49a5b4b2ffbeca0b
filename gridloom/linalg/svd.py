"""Truncated singular value decomposition (SVD) of a large sparse matrix."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from gridloom import schemas
from gridloom.functions.arrays import multiply_by_matrix
from gridloom.functions.draws import random_array
from gridloom.operators.algebra import sparse_dense_product
from gridloom.operators.cells import drop_zeros, transpose
from gridloom.plans.blocks import Arrays, Blocks, BlockState, blocked, product, summed
from gridloom.plans.workspace import materialize, create_local_frame

# Within one search, squared singular values below this fraction of the largest are rounding noise.
_RESOLUTION = 1e-13
# A search only locks vectors whose squared singular value exceeds this fraction of its largest.
_LOCK_THRESHOLD = 1e-9
# Singular values below this fraction of the largest are zero to within the precision of the input.
_RANK_CUTOFF = 1e-14
# Require a few iterations, since a random starting block can falsely appear converged.
_MIN_STEPS = 3
# State arrays of a search: the basis vectors of the search space, then their images under A.T @ A.
_SEARCH_SPACE_COLUMNS = ("kept", "vals", "kept_image", "image")


class TruncatedSVD(NamedTuple):
    """SVD result: ``values`` is ``(component, sigma)``; ``left`` and ``right`` are ``(component, i, v)``."""

    values: DataFrame
    left: DataFrame
    right: DataFrame


class _LockedVectors(NamedTuple):
    """``count`` converged right vectors as rows ``(i, locked)``, and their ``largest`` singular value."""

    rows: DataFrame
    count: int
    largest: float


class _RitzPairs(NamedTuple):
    """Approximate eigenpairs and their residual norms, with vectors in search space coordinates."""

    values: np.ndarray
    vectors: np.ndarray
    errors: np.ndarray


def truncated_svd(
    cells: DataFrame,
    k: int,
    tolerance: float = 1e-3,
    seed: int = 0,
    max_steps: int = 200,
) -> TruncatedSVD:
    """Compute the ``k`` largest non-zero singular values and their singular vectors.

    Each value has a relative error of at most ``tolerance / 2``. The method is a restarted block
    Krylov search on A.T @ A, applied as two sparse products. The search space and its image are
    stored in one distributed table that is never shuffled; only the R factor of its QR
    decomposition is needed to choose the next directions. A block size larger than ``k`` recovers
    repeated singular values with their multiplicity.

    A.T @ A squares the condition number, so one search cannot resolve values far below its largest.
    In that case, the vectors found so far are locked and another search runs in their orthogonal
    complement. The final values come from the R factor of A @ V, which avoids the squaring.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    cells = drop_zeros(cells)
    columns = cells.select(col("j").alias("i")).distinct()
    empty_array = array().cast("array<double>")
    locked = _LockedVectors(
        materialize(columns).withColumn("locked", empty_array), 0, 0.0
    )
    n_columns = locked.rows.count()
    sigmas = np.empty(0)
    rotation = np.empty((0, 0))
    with blocked(cells, transpose(cells), message_bytes=16 * (k + 3)) as blocks:
        while len(sigmas) < k and locked.count < n_columns:
            result = _block_krylov_search(
                blocks, locked, k - len(sigmas), tolerance, seed, max_steps
            )
            if result is None:
                break
            rows, factor = result
            _, sigmas, rotation = np.linalg.svd(factor)
            locked = _LockedVectors(rows, factor.shape[1], sigmas[0])
            sigmas = sigmas[sigmas > _RANK_CUTOFF * sigmas[0]][:k]
    return _build_svd_result(
        cells, locked.rows, sigmas.tolist(), rotation[: len(sigmas)].T
    )


def _block_krylov_search(
    blocks: Blocks,
    locked: _LockedVectors,
    k: int,
    tolerance: float,
    seed: int,
    max_steps: int,
) -> tuple[DataFrame, np.ndarray] | None:
    """Find up to ``k`` leading right singular vectors orthogonal to the locked ones.

    Return V (the locked and new vectors) and the R factor of A @ V, or None if no new ones exist.
    """
    block_size, (matrix, transposed) = k + 3, blocks.matrices
    initial_vectors = locked.rows.withColumn(
        "vals", random_array(seed + locked.count, block_size, "i", -1.0, 1.0)
    )
    search = blocks.state(initial_vectors, locked=locked.count, vals=block_size)
    rows = blocks.state()
    for step in range(1, max_steps + 1):
        _deflate(search, "vals", locked.count)
        rows.update(lambda _, terms: summed(terms), search.send(matrix, product))
        images = rows.send(transposed, product)
        search.update(
            lambda state, terms: state | {"image": summed(terms)["vals"]}, images
        )
        _deflate(search, "image", locked.count)
        factor = _qr_r_factor(search, _stack_search_space)

        ritz = _rayleigh_ritz(factor, 2 * block_size)
        largest = max(ritz.values[0], 0.0)
        noise = _RANK_CUTOFF * locked.largest
        if largest <= noise**2 and step >= _MIN_STEPS:
            return None
        error_floor = _RESOLUTION * largest
        directions = _residual_directions(factor, ritz, block_size, error_floor)
        n_lockable = int(
            (ritz.values[:k] > max(_LOCK_THRESHOLD * largest, noise**2)).sum()
        )
        max_errors = (
            tolerance * ritz.values[:n_lockable] + error_floor + noise * largest**0.5
        )
        if directions.size == 0 or (
            np.all(ritz.errors[:n_lockable] <= max_errors) and step >= _MIN_STEPS
        ):
            if n_lockable == 0:
                return None
            search.update(partial(_lock_vectors, ritz.vectors[:, :n_lockable]))
            images = search.send(matrix, partial(product, name="locked"))
            rows.update(lambda _, terms: summed(terms), images)
            factor = _qr_r_factor(rows, lambda state: state["vals"])
            return search.table("i bigint, locked array<double>"), factor
        search.update(partial(_restart, ritz.vectors, directions))
    raise RuntimeError(f"the singular values did not converge in {max_steps} steps")


def _stack_search_space(state: Arrays) -> np.ndarray:
    return np.hstack([state[name] for name in _SEARCH_SPACE_COLUMNS if name in state])


def _qr_r_factor(
    state: BlockState, select_vectors: Callable[[Arrays], np.ndarray]
) -> np.ndarray:
    """Return R from the QR factorization of the selected vectors, with a non-negative diagonal."""
    factors = state.measure(
        lambda arrays: np.linalg.qr(select_vectors(arrays), mode="r")
    )
    factor = np.linalg.qr(np.vstack(factors), mode="r")
    return factor * np.where(np.diag(factor) < 0, -1, 1)[:, None] + 0.0


def _deflate(search: BlockState, name: str, n_locked: int) -> None:
    """Orthogonalize the vectors in array ``name`` against the locked vectors."""
    if n_locked == 0:
        return
    factor = _qr_r_factor(
        search, lambda state: np.hstack([state["locked"], state[name]])
    )[:n_locked]
    coefficients = np.linalg.solve(factor[:, :n_locked], factor[:, n_locked:])
    search.update(
        lambda state, _: state | {name: state[name] - state["locked"] @ coefficients}
    )


def _rayleigh_ritz(factor: np.ndarray, count: int) -> _RitzPairs:
    """Compute the leading Ritz pairs from the R factor, which preserves the table's inner products."""
    basis, image = np.hsplit(factor, 2)
    transform = _orthonormalizing_transform(basis)
    projected = (basis @ transform).T @ (image @ transform)
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1][:count]
    vectors = transform @ rotation[:, ::-1][:, :count]
    residuals = image @ vectors - basis @ vectors * values
    return _RitzPairs(values, vectors, np.linalg.norm(residuals, axis=0))


def _residual_directions(
    factor: np.ndarray, ritz: _RitzPairs, count: int, error_floor: float
) -> np.ndarray:
    """Return orthonormal combinations of basis and image that span the leading Ritz residuals."""
    is_active = (ritz.errors > error_floor) & (np.arange(len(ritz.errors)) < count)
    residuals = np.vstack([-ritz.vectors * ritz.values, ritz.vectors])[:, is_active]
    residuals = residuals / ritz.errors[is_active]
    return (
        residuals @ _orthonormalizing_transform(factor @ residuals)
        if is_active.any()
        else residuals
    )


def _orthonormalizing_transform(columns: np.ndarray) -> np.ndarray:
    """Return a matrix that orthonormalizes ``columns``, dropping linearly dependent directions."""
    _, sigmas, directions = np.linalg.svd(columns, full_matrices=False)
    is_independent = sigmas > 1e-6 * sigmas[0]
    return directions[is_independent].T / sigmas[is_independent]


def _restart(
    kept: np.ndarray, directions: np.ndarray, state: Arrays, _: Arrays
) -> Arrays:
    """Build the next search space from the kept Ritz vectors, their images and the new directions."""
    space = _stack_search_space(state)
    basis, image = np.hsplit(space, 2)
    next_space = {
        "kept": basis @ kept,
        "kept_image": image @ kept,
        "vals": space @ directions,
    }
    return {"i": state["i"], "locked": state["locked"], **next_space}


def _lock_vectors(found: np.ndarray, state: Arrays, _: Arrays) -> Arrays:
    """Append the Ritz vectors in ``found`` to the locked vectors and discard the search space."""
    basis = _stack_search_space(state)[:, : len(found)]
    return {"i": state["i"], "locked": np.hstack([state["locked"], basis @ found])}


def _build_svd_result(
    cells: DataFrame, locked: DataFrame, sigmas: list[float], vectors: np.ndarray
) -> TruncatedSVD:
    spark = cells.sparkSession
    values = create_local_frame(
        spark, enumerate(sigmas, start=1), "component int, sigma double"
    )
    if not sigmas:
        empty = _explode_components(create_local_frame(spark, [], schemas.DENSE_ROWS))
        return TruncatedSVD(values, empty, empty)
    right = materialize(
        locked.select("i", multiply_by_matrix("locked", vectors).alias("vals"))
    )
    normalized = array(*(col("vals")[c] / sigma for c, sigma in enumerate(sigmas)))
    left = sparse_dense_product(cells, right, len(sigmas)).withColumn(
        "vals", normalized
    )
    return TruncatedSVD(values, _explode_components(left), _explode_components(right))


def _explode_components(rows: DataFrame) -> DataFrame:
    entries = rows.select("i", posexplode("vals").alias("at", "v"))
    return entries.select((col("at") + 1).alias("component"), "i", "v")
