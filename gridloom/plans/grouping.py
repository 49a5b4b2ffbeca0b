"""Repartitioning for high-cardinality aggregations, which have nearly as many groups as rows.

By default, Spark partially aggregates each input split in one task, which gains nothing here, and
then coalesces shuffle partitions by compressed size, although a hash table needs ten times as much
memory. Scaling the partition count with the row count keeps memory per task roughly constant.
"""

import math

from pyspark.sql import DataFrame

from gridloom import settings
from gridloom.plans.joins import has_key_above
from gridloom.plans.sizes import source_bytes
from gridloom.schemas import Keys

# Approximate size of one cell, including its indices, in a compressed file.
_STORED_ROW_BYTES = 16


def repartition_by_keys(df: DataFrame, keys: Keys, n_rows: float) -> DataFrame:
    """Repartition about ``n_rows`` rows so that grouping by ``keys`` needs no further shuffle."""
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / settings.GROUP_TASK_ROWS.get(spark))
    if n_tasks <= 1:
        return df
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores * math.ceil(n_tasks / n_cores), *keys)


def repartition_by_source_size(df: DataFrame, keys: Keys, salt_col: str) -> DataFrame:
    """Call ``repartition_by_keys`` with a row count estimated from the size of the source files.

    If a group is too large for one task, ``salt_col`` is added to the partition keys and Spark
    merges the partial aggregates.
    """
    n_rows = source_bytes(df) // _STORED_ROW_BYTES
    rows_per_task = settings.GROUP_TASK_ROWS.get(df.sparkSession)
    is_skewed = n_rows > rows_per_task and has_key_above(
        df.select(*keys, salt_col), keys, rows_per_task
    )
    return repartition_by_keys(df, [*keys, salt_col] if is_skewed else keys, n_rows)
