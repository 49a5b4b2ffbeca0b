"""Find column pairs with high cosine similarity, avoiding a full self-join on long rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    log2,
    min_by,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from gridloom.functions.draws import random_fraction
from gridloom.functions.numeric import bit_mask, coalesce_zero
from gridloom.operators.algebra import masked_product
from gridloom.operators.cells import drop_zeros, transpose
from gridloom.plans.grouping import repartition_by_keys
from gridloom.plans.joins import lookup_join, pair_join
from gridloom.plans.workspace import materialize, materialize_measured

# Relax bounds by this factor so that floating-point error never prunes a valid pair.
_TOLERANCE_FACTOR = 1 - 1e-9
# Rows with more cells than this produce too many pairs to enumerate.
_LONG_ROW_THRESHOLD = 256


def similar_columns(
    cells: DataFrame, threshold: float, long_row: int = _LONG_ROW_THRESHOLD
) -> DataFrame:
    """Return all pairs ``(j1 < j2, cosine)`` with a cosine similarity of at least ``threshold``.

    The result is exact and uses prefix filtering (Bayardo, Ma and Srikant, 2007). Each column
    leaves a prefix unindexed: its cells in rows longer than ``long_row``, longest first, as long as
    they cannot reach the threshold on their own. A similar pair must then share a row that both
    columns index. Prefix cells are looked up only for pairs that could still reach the threshold.
    """
    _check_threshold(threshold)
    cells = materialize(drop_zeros(cells))
    classified_cells = lookup_join(
        cells, _long_row_classes(cells, long_row), ["i"], "left"
    )
    column_stats, metrics = materialize_measured(
        _compute_prefix_bounds(classified_cells, threshold),
        n_holding=count("held_from"),
        n_columns=count("*"),
    )
    cells_with_stats = lookup_join(classified_cells, column_stats, ["j"])
    in_prefix = coalesce(col("row_class") >= col("held_from"), lit(False))
    indexed_cells = materialize(
        cells_with_stats.filter(~in_prefix).select("i", "j", "v", "mass", "held")
    )
    pairs = _dot_products(indexed_cells, metrics["n_columns"])
    if metrics["n_holding"] == 0:
        return _filter_by_cosine(pairs, threshold)

    upper_bound = col("dot") / sqrt(col("mass1") * col("mass2")) + coalesce_zero("held")
    candidates = materialize(pairs.filter(upper_bound >= threshold * _TOLERANCE_FACTOR))

    exact_pairs = candidates.filter(isnull("held"))
    rescored_pairs = _join_column_stats(
        _exact_dot_products(cells, candidates.filter(isnotnull("held"))), column_stats
    )
    return _filter_by_cosine(exact_pairs.unionByName(rescored_pairs), threshold)


def approx_similar_columns(
    cells: DataFrame,
    threshold: float,
    seed: int,
    trials: int = 24,
    min_matches: int = 2,
) -> DataFrame:
    """Return most pairs ``(j1 < j2, cosine)`` with a cosine similarity well above ``threshold``.

    Uses weighted MinHash (Moulton and Jiang, 2018). In each trial, every column samples one of its
    rows with probability proportional to the squared value, using random numbers shared by all
    columns. The exact cosine is computed for pairs that collide in at least ``min_matches`` trials.
    The cost of a long row depends only on the weight that columns have in it. With the defaults,
    recall is at least 90% for pairs with a cosine of 0.7.
    """
    _check_threshold(threshold)
    if not 1 <= min_matches <= trials <= 64:
        raise ValueError(
            "min_matches must be between 1 and trials, and trials at most 64"
        )
    cells = materialize(drop_zeros(cells))
    signed_row = when(col("v") > 0, col("i")).otherwise(bitwise_not("i"))
    exponential_draws = (
        -log1p(-random_fraction(seed, f"trial-{n}", "i")) for n in range(trials)
    )
    signature = array(
        *(min_by(signed_row, sqrt(draw) / F.abs("v")) for draw in exponential_draws)
    )
    signatures = materialize(
        cells.groupBy("j").agg(
            signature.alias("picks"), F.sum(col("v") ** 2).alias("mass")
        )
    )
    buckets = materialize(
        _sample_buckets(
            signatures, materialize(_long_row_classes(cells, _LONG_ROW_THRESHOLD))
        )
    )
    left, right = (
        buckets.toDF("pick", "lane", f"j{side}", f"trials{side}") for side in "12"
    )
    n_matches = bit_count(col("trials1").bitwiseAND(col("trials2")))
    bucket_pairs = pair_join(left, right, ["pick", "lane"]).filter(
        col("j1") < col("j2")
    )
    match_counts = (
        bucket_pairs.filter(n_matches > 0)
        .groupBy("j1", "j2")
        .agg(F.sum(n_matches).alias("n"))
    )
    candidates = materialize(match_counts.filter(col("n") >= min_matches))
    column_stats = signatures.select(
        "j", "mass", lit(None).cast("double").alias("held")
    )
    return _filter_by_cosine(
        _join_column_stats(_exact_dot_products(cells, candidates), column_stats),
        threshold,
    )


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")


def _long_row_classes(cells: DataFrame, long_row: int) -> DataFrame:
    """Classify long rows by the log2 of their length, so a column spans at most 64 classes."""
    long_rows = cells.groupBy("i").count().filter(col("count") > long_row)
    return long_rows.select("i", ceil(log2("count")).alias("row_class"))


def _sample_buckets(signatures: DataFrame, long_rows: DataFrame) -> DataFrame:
    """Return ``(pick, lane, j, trials)``, with a bitmask of the trials where ``j`` sampled ``pick``.

    ``lane`` is a secondary join key. All trials of a short row share one value, so each pair of its
    columns is joined once. A long row has one value per trial, so its columns are joined only on
    the trials in which they collide.
    """
    samples = signatures.select("j", posexplode("picks").alias("trial", "pick"))
    sampled_rows = samples.withColumn("i", greatest("pick", bitwise_not("pick")))
    sub_bucket = when(isnull("row_class"), -1).otherwise(col("trial")).alias("lane")
    classified_rows = lookup_join(sampled_rows, long_rows, ["i"], "left")
    return classified_rows.groupBy("pick", sub_bucket, "j").agg(
        bit_or(bit_mask("trial")).alias("trials")
    )


def _compute_prefix_bounds(classified_cells: DataFrame, threshold: float) -> DataFrame:
    """Compute each column's squared norm and the bounds of its unindexed prefix.

    ``mass`` is the squared norm, ``held_from`` is the lowest row class in the prefix, and ``held``
    is the norm of the prefix relative to that of the column.
    """
    squared_norms = classified_cells.groupBy("j", "row_class").agg(
        F.sum(col("v") ** 2).alias("mass")
    )
    column_window = Window.partitionBy("j")
    cumulative_window = column_window.orderBy(desc_nulls_last("row_class"))
    prefix_norm = sqrt(
        try_divide(
            F.sum("mass").over(cumulative_window), F.sum("mass").over(column_window)
        )
    )
    in_prefix = isnotnull("row_class") & (col("tail") < threshold * _TOLERANCE_FACTOR)
    return (
        squared_norms.withColumn("tail", prefix_norm)
        .groupBy("j")
        .agg(
            F.sum("mass").alias("mass"),
            F.min(when(in_prefix, col("row_class"))).alias("held_from"),
            F.max(when(in_prefix, col("tail"))).alias("held"),
        )
    )


def _dot_products(cells: DataFrame, n_columns: int) -> DataFrame:
    """Return ``dot`` and the ``_join_column_stats`` fields for each column pair sharing a row.

    The statistics are denormalized onto the cells, so the aggregated pairs can be filtered without
    another join.
    """
    left, right = (
        cells.toDF("i", f"j{side}", f"v{side}", f"mass{side}", f"held{side}")
        for side in "12"
    )
    terms = (
        pair_join(left, right, ["i"])
        .filter(col("j1") < col("j2"))
        .withColumns({"dot": col("v1") * col("v2"), "held": greatest("held1", "held2")})
        .select("j1", "j2", "dot", "mass1", "mass2", "held")
    )
    row_lengths = cells.groupBy("i").count()
    n_terms = row_lengths.agg(
        coalesce_zero(F.sum(col("count") / 2 * (col("count") - 1)))
    ).first()[0]
    # Map-side aggregation only helps when there are few columns, so that many terms share a pair.
    if n_terms < n_columns**2:
        terms = repartition_by_keys(terms, ["j1", "j2"], n_terms)
    stat_aggs = (F.max(name).alias(name) for name in ("mass1", "mass2", "held"))
    return terms.groupBy("j1", "j2").agg(F.sum("dot").alias("dot"), *stat_aggs)


def _exact_dot_products(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    mask = pairs.select("j1", "j2").toDF("i", "j")
    dot_products = masked_product(transpose(cells), cells, mask).filter(col("v") > 0)
    return materialize(dot_products.select("i", "j", "v").toDF("j1", "j2", "dot"))


def _join_column_stats(pairs: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Add both columns' squared norms and the larger of their relative prefix norms to each pair."""
    for side in "12":
        side_stats = column_stats.select("j", "mass", "held").toDF(
            f"j{side}", f"mass{side}", f"held{side}"
        )
        pairs = lookup_join(pairs, side_stats, [f"j{side}"])
    return pairs.withColumn("held", greatest("held1", "held2")).drop("held1", "held2")


def _filter_by_cosine(pairs: DataFrame, threshold: float) -> DataFrame:
    dot = col("dot")
    squared_norm_product = col("mass1") * col("mass2")
    similar_pairs = pairs.filter(
        (dot > 0) & (dot * dot >= threshold**2 * squared_norm_product)
    )
    return similar_pairs.select(
        "j1", "j2", least(dot / sqrt(squared_norm_product), lit(1.0)).alias("cosine")
    )
