"""Estimate the size of a sparse matrix product at a cost linear in the size of its operands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from gridloom.functions.numeric import coalesce_zero, to_wide_decimal
from gridloom.operators.cells import drop_zeros
from gridloom.plans.joins import lookup_join


def estimate_product_size(a: DataFrame, b: DataFrame, precision: int = 11) -> DataFrame:
    """Return one row with the exact ``n_terms`` and the estimated ``n_cells`` of ``A @ B``.

    The column indices of each row of B are summarized in a HyperLogLog sketch with ``2**precision``
    registers. Each output row is estimated from the union of the sketches that A's row joins to.
    """
    sketches = (
        drop_zeros(b)
        .groupBy(col("i").alias("k"))
        .agg(
            hll_sketch_agg("j", precision).alias("columns"), count("*").alias("length")
        )
    )
    joined = lookup_join(
        drop_zeros(a).select("i", col("j").alias("k")), sketches, ["k"]
    )
    row_stats = joined.groupBy("i").agg(
        F.sum("length").alias("n_terms"),
        F.max("length").alias("longest"),
        hll_sketch_estimate(hll_union_agg("columns")).alias("estimate"),
    )
    # Clamp the estimate: an output row has at least as many cells as the longest row of B it
    # joins to, and at most one cell per term.
    n_cells = least(greatest("estimate", "longest"), "n_terms").cast("double")
    return row_stats.agg(
        to_wide_decimal(coalesce_zero(F.sum(to_wide_decimal("n_terms")))).alias(
            "n_terms"
        ),
        coalesce_zero(F.sum(n_cells)).alias("n_cells"),
    )
