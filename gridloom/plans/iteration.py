"""Helpers for iterative algorithms that repeatedly multiply a sparse matrix by a changing vector.

The matrix is partitioned and sorted by column once, then cached. The loop's *state*, a DataFrame
keyed by ``i``, stays co-partitioned with it, so each iteration shuffles only its partially
aggregated messages. Checkpoint the state with ``LoopCheckpoints`` after every iteration.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import Operand, as_column
from gridloom.plans.joins import KeySplit, split_skewed_keys
from gridloom.plans.workspace import as_computed, computing_with
from gridloom.schemas import Keys

# Message bytes per task. Tasks are added to use all cores as long as each still gets the minimum.
_MIN_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 2**27


class PinnedMatrix:
    """A matrix that is partitioned, sorted and cached for repeated joins; see ``pinned``."""

    def __init__(self, cells: DataFrame, keys: Keys, split: KeySplit):
        self._cells = cells
        self._keys = list(keys)
        self._split = split

    def attach(self, state: DataFrame) -> DataFrame:
        """Inner join each cell ``(i, j, v)`` to the state row for its column ``j``."""
        column_state = self._split.copy(state.withColumnRenamed("i", "j"))
        return self._cells.join(column_state, self._keys).drop(*self._split.columns)

    def multiply(self, state: DataFrame, vector: Operand, name: str) -> DataFrame:
        """Multiply by ``vector``, a state expression, returning ``(i, name)`` for non-empty rows."""
        terms = self.attach(state.select("i", as_column(vector).alias("entry")))
        return terms.groupBy("i").agg(expr(f"sum(v * entry) AS `{name}`"))


@contextmanager
def pinned(
    cells: DataFrame, by: Keys = (), message_bytes: int = 32
) -> Iterator[PinnedMatrix]:
    """Cache a materialized matrix on the executors for the duration of a ``with`` block.

    Skewed columns are salted. The partition count is derived from the number of cells and
    ``message_bytes``, the approximate bytes each cell emits per iteration. Results saved inside the
    block are computed with adaptive query execution (AQE) and automatic broadcast joins disabled,
    since either would break the co-partitioning.
    """
    spark = cells.sparkSession
    on = [*by, "j"]
    n_cells = cells.count()
    total_bytes = n_cells * message_bytes
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _MIN_TASK_BYTES)
    )
    n_partitions = max(2, parallelism, math.ceil(total_bytes / _MAX_TASK_BYTES))
    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.codegen.useIdInClassName": False,
    }
    with computing_with(spark, conf_overrides):
        cells = as_computed(cells)
        split = split_skewed_keys(cells, on, n_cells)
        keys = [*on, *split.columns]
        cached = (
            split.deal(cells)
            .repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        try:
            yield PinnedMatrix(cached, keys, split)
        finally:
            cached.unpersist()


def step_value(value: float) -> Column:
    """Wrap a scalar that changes every iteration for use in expressions over the state.

    A plain literal is inlined into the generated code, forcing recompilation and JIT warm-up on
    every iteration. An array element is passed as data, which makes an iteration a third faster.
    """
    return expr(f"array(double('{float(value)!r}'))[int(i & 0)]")


def add_terms(state: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum every numeric column of both DataFrames per index ``i``; an empty sum is 0.

    Inside a loop the inputs are co-partitioned, so no shuffle is needed. A join would square the
    optimizer's size estimate on every iteration, until computing the estimate dominates the runtime.
    """
    combined = state.unionByName(terms, allowMissingColumns=True)
    value_cols = (f"`{name}`" for name in combined.columns if name != "i")
    return combined.groupBy("i").agg(
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in value_cols)
    )
