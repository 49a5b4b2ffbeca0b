"""Top-k selection and row numbering without shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
)

from gridloom.plans.workspace import materialize
from gridloom.schemas import Keys

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def keep_highest(rows: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Tied rows must be exact duplicates."""
    value_cols = (name for name in rows.columns if name not in (*keys, order_by))
    deduplicated = rows.groupBy(*keys).agg(
        F.max(order_by).alias(order_by),
        *(max_by(name, order_by).alias(name) for name in value_cols),
    )
    return deduplicated.select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Keys, sort_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in a new ``place`` column.

    Spark rewrites the filter as a window group limit before the shuffle, so each task emits at most
    ``k`` rows per group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def with_global_row_number(
    rows: DataFrame, sort_cols: Keys, name: str
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers in ``sort_cols`` order, and also return the row count.

    Each task sorts and numbers one range partition. Only the partition sizes are collected.
    """
    sorted_df = materialize(
        rows.orderBy(*sort_cols).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)),
    ]
    offset = get(expr(f"array({'L, '.join(map(str, offsets))}L)"), partition_id)
    return sorted_df.withColumn(name, offset + col(name) % 2**_ROW_BITS), offsets[-1]


def first_missing_index(
    groups: DataFrame, used_indices: DataFrame, index_col: str
) -> DataFrame:
    """Return each group's smallest non-negative integer missing from ``used_indices[index_col]``.

    The result is either 0 or a used index plus 1, so the full range is never enumerated.
    """
    keys = groups.columns
    candidates = (
        used_indices.select(*keys, index_col, lit(True).alias("is_taken"))
        .union(used_indices.select(*keys, col(index_col) + 1, lit(False)))
        .union(groups.select(*keys, lit(0), lit(False)))
    )
    flagged = candidates.groupBy(*keys, index_col).agg(
        bool_or("is_taken").alias("is_taken")
    )
    return (
        flagged.filter(~col("is_taken"))
        .groupBy(*keys)
        .agg(F.min(index_col).alias(index_col))
    )
