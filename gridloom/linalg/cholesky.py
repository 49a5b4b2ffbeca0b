"""Cholesky factorization of a large sparse symmetric matrix by nested substructuring.

Indices are ordered to keep neighbours together, then split into *parts* of bounded size. When two
adjacent indices fall in different parts, one is deferred as a *separator*. All others are
*interior*: no cell connects interior indices of different parts, so each part can be eliminated
independently. The resulting updates to the separator indices (the Schur complement) are summed over
all parts to form the matrix for the next *level*.

Each task holds its part's rows in memory, including every column they reference. As with any direct
method, fill-in makes a matrix without small separators dense; use ``gridloom.linalg.solvers`` for
such matrices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    ln,
    log2,
    when,
)

from gridloom.functions.numeric import integer_divide
from gridloom.graph.edges import with_reversed_edges
from gridloom.graph.structure import join_endpoint_values
from gridloom.operators.cells import transpose
from gridloom.plans.joins import lookup_join, choose_num_partitions
from gridloom.plans.ranking import with_global_row_number
from gridloom.plans.workspace import (
    materialize,
    materialize_measured,
    scratch,
    create_local_frame,
    tidy,
)
from gridloom.schemas import MATRIX, VECTOR

ORDER_SCHEMA = "i bigint, level int, part bigint, place bigint"

# ``step`` is the elimination step that produced a factor cell, and null for Schur complement cells.
_ELIMINATION_SCHEMA = f"{MATRIX}, part bigint, step bigint"
_STRIP_CELLS = 2**20
# A pivot within rounding error of 0, relative to its diagonal cell, indicates a singular matrix.
_ROUNDING, _MOST_ROUNDING = 2.0**-50, 1e-10


@dataclass(frozen=True)
class Factorization:
    """The non-zero cells of the Cholesky ``factor`` L (S = L @ L.T) and the log-determinant of S.

    L is lower triangular when its indices are sorted by ``place`` in ``order``, which also records
    the level and part in which each index was eliminated.
    """

    factor: DataFrame
    order: DataFrame
    log_det: float


class NotPositiveDefinite(ValueError):
    """Raised when the matrix is not positive definite and so has no Cholesky factor."""


def cholesky(cells: DataFrame, part_size: int = 512) -> Factorization:
    """Factorize the symmetric matrix defined by the lower triangle of ``cells``.

    Indices without a non-zero diagonal cell are excluded. Raises ``NotPositiveDefinite`` if the
    matrix is not positive definite.
    """
    if part_size < 1:
        raise ValueError(f"part_size must be at least 1, got {part_size}")
    is_diagonal = col("i") == col("j")
    is_factor = isnotnull("step")
    levels = [
        create_local_frame(cells.sparkSession, [], f"{_ELIMINATION_SCHEMA}, level int")
    ]
    log_det = 0.0
    with scratch() as tables:
        lower = materialize(cells.where("i >= j AND v <> 0").select("i", "j", "v"))
        lower = join_endpoint_values(
            lower, lower.where(is_diagonal).select("i"), "left_semi"
        )
        remaining, remaining_metrics = materialize_measured(
            lower.withColumn("scale", when(is_diagonal, F.abs("v"))),
            n=count_if(is_diagonal),
        )
        tolerance = min(remaining_metrics["n"] * _ROUNDING, _MOST_ROUNDING)
        while remaining_metrics["n"]:
            assigned = join_endpoint_values(
                remaining, _find_interior_indices(remaining, part_size), "left"
            )
            assigned = assigned.selectExpr(
                "i", "j", "v", "scale", "coalesce(part_i, part_j) AS part"
            )
            pivot = when(is_factor & is_diagonal, col("v"))
            eliminated, metrics = materialize_measured(
                _eliminate_interiors(
                    assigned.dropna(subset="part"),
                    choose_num_partitions(remaining),
                    tolerance,
                ),
                n_failed=count_if(pivot == 0),
                log_det=2 * F.sum(ln(pivot)),
            )
            if metrics["n_failed"]:
                tables.keep_only()
                raise NotPositiveDefinite("the matrix is not positive definite")
            log_det += metrics["log_det"]
            levels.append(
                eliminated.where(is_factor).withColumn("level", lit(len(levels) - 1))
            )

            terms = assigned.where(isnull("part")).unionByName(
                eliminated.where(~is_factor), True
            )
            sums = terms.groupBy("i", "j").agg(
                F.sum("v").alias("v"), F.max("scale").alias("scale")
            )
            remaining, remaining_metrics = materialize_measured(
                sums.where(is_diagonal | (col("v") != 0)), n=count_if(is_diagonal)
            )
            tables.keep_only(remaining, *levels)

        factor = reduce(DataFrame.union, levels)
        pivots = factor.where(is_diagonal).select("i", "level", "part", "step")
        order, _ = with_global_row_number(pivots, ["level", "part", "step"], "place")
        tables.keep_only(factor, order)
    return Factorization(factor.select("i", "j", "v"), order.drop("step"), log_det)


@tidy
def solve_factored(factor: DataFrame, order: DataFrame, rhs: DataFrame) -> DataFrame:
    """Solve ``L @ L.T @ x = rhs`` for ``x``, ignoring entries outside the factorization's indices."""
    parts = order.select("i", "level", "part")
    levels = sorted(level for (level,) in parts.select("level").distinct().collect())
    forward_solution = _substitute_by_level(factor, parts, rhs, levels)
    return _substitute_by_level(
        transpose(factor), parts, forward_solution, levels[::-1]
    )


def _find_interior_indices(lower: DataFrame, part_size: int) -> DataFrame:
    """Return ``(i, part)`` for the interior indices, which can be eliminated at this level.

    Indices are sorted by their smallest neighbour, which groups the cliques created by elimination
    regardless of their numbering. For an edge between two parts, the endpoint in the later part
    becomes a separator, unless the other endpoint's row has far more non-zeros.
    """
    degree_bucket = floor(log2(1 + count("*") / part_size)).alias("crowding")
    rows = (
        with_reversed_edges(lower)
        .groupBy("i")
        .agg(F.min("j").alias("anchor"), degree_bucket)
    )
    ranked, _ = with_global_row_number(rows, ["anchor", "i"], "place")
    parts = ranked.select(
        "i", "crowding", integer_divide("place", part_size).alias("part")
    )
    separators = (
        join_endpoint_values(lower.select("i", "j"), parts)
        .where("part_i <> part_j")
        .selectExpr("if((crowding_i, part_i) > (crowding_j, part_j), i, j) AS i")
    )
    return materialize(
        parts.select("i", "part").join(separators.distinct(), "i", "left_anti")
    )


def _eliminate_interiors(
    cells: DataFrame, n_partitions: int, tolerance: float
) -> DataFrame:
    def eliminate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches)
        for i, j, v, steps in _FrontalMatrix(part, tolerance).cells():
            labels = pa.repeat(part["part"][0], len(v)), pa.array(steps, mask=steps < 0)
            yield pa.record_batch([i, j, v, *labels], ["i", "j", "v", "part", "step"])

    return (
        cells.repartition(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(eliminate, _ELIMINATION_SCHEMA)
    )


class _FrontalMatrix:
    """A part's interior rows as a dense array, with interior columns before separator columns."""

    def __init__(self, part: pa.Table, tolerance: float):
        part = part.sort_by([("i", "ascending"), ("j", "ascending")])
        i, j, v, scales = (part[name].to_numpy() for name in ("i", "j", "v", "scale"))
        self._floors = tolerance * scales[i == j]
        self._ids = np.append(i[i == j], np.setdiff1d(np.append(i, j), i[i == j]))
        self._rows = np.zeros((len(self._floors), len(self._ids)))
        i, j = (pd.Index(self._ids).get_indexer(endpoints) for endpoints in (i, j))
        for rows, columns in ((i, j), (j, i)):
            is_interior = rows < len(self._rows)
            self._rows[rows[is_interior], columns[is_interior]] = v[is_interior]

    def cells(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(i, j, v, step)`` for the factor, then for the Schur complement with step -1.

        If a pivot is not positive, yield only a single zero diagonal cell to signal failure.
        """
        ids, n = self._ids, len(self._rows)
        if (steps := self._reduce()) is None:
            yield ids[:1], ids[:1], np.zeros(1), np.zeros(1, np.int64)
            return
        pivots, columns = np.nonzero(self._rows)
        yield ids[columns], ids[pivots], self._rows[pivots, columns], steps[pivots]

        border = self._rows[:, n:]
        strip_rows = max(1, _STRIP_CELLS // len(ids))
        for start in range(0, len(ids) - n, strip_rows):
            strip = np.tril(
                border[:, start : start + strip_rows].T
                @ border[:, : start + strip_rows],
                start,
            )
            i, j = np.nonzero(strip)
            yield ids[n + start + i], ids[n + j], -strip[i, j], np.full(len(i), -1)

    def _reduce(self) -> np.ndarray | None:
        """Replace each row with its column of the factor, in minimum-degree order.

        Return each row's elimination step, or None if a pivot is not numerically positive.
        """
        rows = self._rows
        steps = np.empty(len(self._rows), np.int64)
        degrees = np.count_nonzero(rows, axis=1).astype(float)
        for step in range(len(rows)):
            pivot = degrees.argmin()
            if not rows[pivot, pivot] > self._floors[pivot]:
                return None
            rows[pivot] /= np.sqrt(rows[pivot, pivot])
            nonzero_cols = np.flatnonzero(rows[pivot])
            update_rows = nonzero_cols[
                (nonzero_cols < len(rows)) & (nonzero_cols != pivot)
            ]
            rows[update_rows[:, None], nonzero_cols] -= np.outer(
                rows[pivot, update_rows], rows[pivot, nonzero_cols]
            )
            rows[update_rows, pivot] = 0
            degrees[update_rows] = np.count_nonzero(rows[update_rows], axis=1)
            steps[pivot], degrees[pivot] = step, np.inf
        return steps


def _substitute_by_level(
    triangular: DataFrame, parts: DataFrame, rhs: DataFrame, levels: list[int]
) -> DataFrame:
    """Solve a triangular system whose rows depend only on their own part and earlier ``levels``."""

    def solve_part(part: pa.Table) -> pa.Table:
        cells = part.drop_null()
        rhs_rows = part.filter(part["j"].is_null())
        ids = pd.Index(cells["i"].unique().to_numpy())
        matrix = np.zeros((len(ids), len(ids)))
        local_rhs = np.zeros(len(ids))
        matrix[ids.get_indexer(cells["i"]), ids.get_indexer(cells["j"])] = cells["v"]
        local_rhs[ids.get_indexer(rhs_rows["i"])] = rhs_rows["v"]
        return pa.table({"i": ids, "v": _solve_triangular(matrix, local_rhs)})

    cells = materialize(
        join_endpoint_values(triangular, parts).withColumnRenamed("part_i", "part")
    )
    solved = create_local_frame(rhs.sparkSession, [], VECTOR)
    for level in levels:
        rows = cells.where(col("level_i") == level)
        known = lookup_join(
            rows.where("level_j <> level_i"), solved.toDF("j", "x"), ["j"]
        )
        terms = rhs.select("i", "v").union(known.selectExpr("i", "-v * x"))
        level_rhs = terms.groupBy("i").agg(F.sum("v").alias("v"))
        level_rhs = level_rhs.join(
            parts.where(col("level") == level).drop("level"), "i"
        )
        system = rows.where("level_j = level_i").select("part", "i", "j", "v")
        grouped = system.unionByName(level_rhs, allowMissingColumns=True).groupBy(
            "part"
        )
        solved = solved.union(materialize(grouped.applyInArrow(solve_part, VECTOR)))
    return solved


def _solve_triangular(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a permuted triangular system by repeatedly solving the rows with one unknown left."""
    x = np.zeros(len(rhs))
    n_unknown = np.count_nonzero(matrix, axis=1)
    while len(ready := np.flatnonzero(n_unknown == 1)):
        x[ready] = (rhs[ready] - matrix[ready] @ x) / matrix[ready, ready]
        n_unknown -= np.count_nonzero(matrix[:, ready], axis=1)
    return x
