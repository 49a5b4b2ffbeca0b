"""Random matrices, projections and samples, reproducible on any cluster for a given seed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, getbit, greatest, lit, signum

from gridloom.functions.draws import random_bits, random_fraction, random_integer
from gridloom.operators.cells import drop_zeros, merge_duplicates
from gridloom.plans.grouping import repartition_by_source_size
from gridloom.schemas import Keys

_DRAWS_PER_TASK = 5_000_000


def random_draws(
    spark: SparkSession, size: int, density: float, value_range: int, seed: int
) -> DataFrame:
    """Generate ``density * size**2`` uniform samples ``(seq, i, j, v)`` and drop the zeros.

    Cells are sampled with replacement. Values are whole numbers from ``-value_range`` (inclusive)
    to ``value_range`` (exclusive).
    """
    if size < 1 or value_range < 1 or not 0 <= density < math.inf:
        raise ValueError(
            "size and value_range must be at least 1, and density at least 0"
        )
    n_draws = math.floor(density * size**2 + 0.5)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_draws // _DRAWS_PER_TASK
    )
    value = random_integer(seed, "value", 2 * value_range, "id") - value_range
    draws = spark.range(0, n_draws, numPartitions=n_partitions).select(
        col("id").alias("seq"),
        random_integer(seed, "row", size, "id").alias("i"),
        random_integer(seed, "column", size, "id").alias("j"),
        value.cast("double").alias("v"),
    )
    return drop_zeros(draws)


def random_sparse_matrix(
    spark: SparkSession, size: int, density: float, value_range: int, seed: int
) -> DataFrame:
    """Generate a random square matrix by keeping the last of ``random_draws`` for each cell.

    Dropping zeros and duplicates makes the actual density slightly lower than ``density``.
    """
    return merge_duplicates(
        random_draws(spark, size, density, value_range, seed), "last", "seq"
    )


def random_projection(cells: DataFrame, width: int, seed: int) -> DataFrame:
    """Project each non-zero row to ``width`` dimensions, roughly preserving norms and distances.

    Uses a random sign matrix (Achlioptas, 2003). The signs for each input column are the bits of
    its hash, so that matrix is never stored or joined. Large inputs are repartitioned by row first,
    because each cell would otherwise be buffered and shuffled as ``width`` partial sums.
    """
    sign_bits = {
        f"bits_{n}": random_bits(seed, f"signs-{n}", "j")
        for n in range(-(-width // 64))
    }
    signed_sums = (
        F.sum(col("v") * (getbit(f"bits_{dim // 64}", lit(dim % 64)) * 2 - 1))
        / math.sqrt(width)
        for dim in range(width)
    )
    hashed = repartition_by_source_size(drop_zeros(cells), ["i"], "j").withColumns(
        sign_bits
    )
    return hashed.groupBy("i").agg(array(*signed_sums).alias("vals"))


def sparsify(cells: DataFrame, threshold: float, seed: int, by: Keys = ()) -> DataFrame:
    """Sparsify a matrix while preserving its expected value (Achlioptas and McSherry, 2007).

    A cell with a magnitude below ``threshold`` is sampled with probability ``abs(v) / threshold``
    and rescaled to that magnitude. Larger cells are unchanged.
    """
    if threshold <= 0:
        raise ValueError(f"threshold must be positive, got {threshold}")
    magnitude = F.abs("v")
    sampled = cells.filter(
        random_fraction(seed, "keep", *by, "i", "j") < magnitude / threshold
    )
    return sampled.withColumn("v", signum("v") * greatest(magnitude, lit(threshold)))
