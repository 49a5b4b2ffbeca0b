"""Query plan helpers shared by the corpus operators. All are plain DataFrame operations."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    struct,
)

from gridloom import settings
from gridloom.plans.joins import lookup_join, num_shuffle_partitions
from gridloom.plans.sizes import planned_bytes
from gridloom.plans.workspace import FrameWithMetrics, materialize, materialize_measured
from gridloom.schemas import Keys

# Maximum row count at which a counted table of fixed-width rows is broadcast.
BROADCAST_ROWS = settings.Setting("spark.gridloom.llm.broadcastRows", 500_000)

# Shuffle files are not needed once a step is materialized. They can be as large as the corpus, and
# Spark would keep them until the next garbage collection. The option does not affect results. It is
# set on the caller's session, because a separate session would start a second set of Python workers.
_STORAGE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
_CODEC = "zstd"
# An input with fewer bytes per core than this may have fewer splits than there are cores.
_SPLIT_BYTES = 2**22
_BUCKETS_PER_TASK = 16


class CountedTable(NamedTuple):
    """A materialized table and its row count."""

    rows: DataFrame
    n_rows: int

    @property
    def is_small(self) -> bool:
        return self.n_rows <= BROADCAST_ROWS.get(self.rows.sparkSession)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and clean up its shuffle files."""
    with settings.overriding(df.sparkSession, _STORAGE_CONF):
        return materialize(df, _CODEC)


def store_with_metrics(df: DataFrame, **metrics: Column) -> FrameWithMetrics:
    """Materialize like ``store``, computing aggregate metrics during the write."""
    with settings.overriding(df.sparkSession, _STORAGE_CONF):
        return materialize_measured(df, _CODEC, **metrics)


def store_with_count(df: DataFrame) -> CountedTable:
    """Materialize like ``store``, counting the rows during the write."""
    rows, metrics = store_with_metrics(df, n_rows=count("*"))
    return CountedTable(rows, metrics["n_rows"])


def attach(
    rows: DataFrame, table: CountedTable, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few fixed-width rows per join key.

    A small table is broadcast to avoid shuffling the texts. Otherwise skewed keys are split.
    """
    if table.is_small:
        return rows.join(broadcast(table.rows), list(on), how)
    return lookup_join(rows, table.rows, on, how)


def quoted(name: str) -> str:
    """Quote a column name so that any dots or backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return rows.select(*aliased_columns, struct("*").alias("row"))


def unnest_row(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing fields of the same name."""
    fields = rows.schema["row"].dataType.names
    original_columns = (
        col("row")[name].alias(name)
        for name in fields
        if name.lower() not in extra_columns
    )
    return rows.select(*original_columns, *extra_columns)


def coalesce_empty(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores. A large input already has enough splits."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, key)
        if planned_bytes(rows) < n_cores * _SPLIT_BYTES
        else rows
    )


def hash_range_bucket(spark: SparkSession, hash_column: Column) -> Column:
    """Map 64-bit hashes to order-preserving range buckets, several per task."""
    bucket_bits = math.ceil(
        math.log2(_BUCKETS_PER_TASK * num_shuffle_partitions(spark))
    )
    return shiftright(hash_column, 64 - bucket_bits)


def with_prefix_sum(
    rows: DataFrame,
    value: Column,
    name: str,
    by: Keys,
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, for groups of any size.

    Rows are ordered by ``bucket``, then by ``order_by``. Buckets are sorted independently; only a
    group's bucket totals are shuffled to a single partition. ``rows`` is scanned twice.
    """
    keys = [*by, "_bucket"]
    rows = rows.withColumns({"_bucket": bucket, "_value": value.cast("bigint")})
    frame_bounds = Window.unboundedPreceding, Window.currentRow
    group_window = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(*frame_bounds)
    bucket_window = (
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    totals = rows.groupBy(*keys).agg(F.sum("_value").alias("_total"))
    offsets = totals.select(
        *keys, (F.sum("_total").over(group_window) - col("_total")).alias("_base")
    )
    local_sums = rows.withColumn(
        name, F.sum("_value").over(bucket_window) - col("_value")
    )
    prefix_sums = local_sums.join(offsets.hint("merge"), keys).withColumn(
        name, col(name) + col("_base")
    )
    return prefix_sums.drop("_bucket", "_value", "_base")
