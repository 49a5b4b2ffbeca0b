"""Select the top-k cells in each row of a matrix or a sparse matrix product."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    isnotnull,
    lit,
    signum,
    when,
)

from gridloom import settings
from gridloom.operators.algebra import product_terms
from gridloom.operators.cells import drop_zeros
from gridloom.plans.joins import has_key_above, lookup_join, pair_join
from gridloom.plans.ranking import top_per_group
from gridloom.plans.workspace import materialize, materialize_measured, tidy

# Each iteration multiplies the scan depth by this factor for rows whose top k is still unresolved.
_DEPTH_GROWTH_FACTOR = 8


def largest_per_row(cells: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` stored cells per row as ``(i, place, j, v)``; ties go to smaller ``j``."""
    ranked = top_per_group(cells, ["i"], [desc("v"), asc("j")], k)
    return ranked.select("i", "place", "j", "v")


@tidy
def product_top_k(
    a: DataFrame, b: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` non-zero cells per row of ``A @ B``, omitting ``excluded`` cells ``(i, j)``.

    The result is exact and has the same schema as ``largest_per_row``. Joining a dense column of A
    to a long row of B would make the product dense, so long rows are scanned only as deep as needed
    to determine the top ``k``.
    """
    a, b = (drop_zeros(operand).select("i", "j", "v") for operand in (a, b))
    excluded = (a.filter(lit(False)) if excluded is None else excluded).select("i", "j")
    long_row_threshold = settings.PAIR_CHUNK_ROWS.get(a.sparkSession)
    if not has_key_above(b, ["i"], long_row_threshold):
        return _top_k_cells(product_terms(a, b), excluded, k)
    return _search_long_rows(a, materialize(b), k, excluded, long_row_threshold)


def _top_k_cells(terms: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    cells = (
        terms.unionByName(excluded, allowMissingColumns=True)
        .groupBy("i", "j")
        .agg(
            F.sum(col("a") * col("b")).alias("v"),
            every(isnotnull("a")).alias("is_open"),
        )
    )
    return largest_per_row(drop_zeros(cells.filter("is_open")), k)


def _search_long_rows(
    a: DataFrame, b: DataFrame, k: int, excluded: DataFrame, long_row_threshold: int
) -> DataFrame:
    """Run the threshold algorithm (Fagin et al., 2003) for all rows of A at once.

    A row's candidates are all cells of the short rows of B that it joins to, plus the top-ranked
    cells of the long ones. The row is resolved once ``k`` candidates beat the upper bound on the
    unscanned cells. Otherwise the scan depth grows until computing the full output row is cheaper.
    """
    right = b.toDF("k", "j", "b")
    row_lengths = materialize(right.groupBy("k").agg(count("*").alias("length")))
    is_long = col("length") > long_row_threshold
    long_row_cells = lookup_join(right, row_lengths.filter(is_long), ["k"], "left_semi")
    signed_cells = long_row_cells.withColumn("sign", explode(lit([1, -1])))
    sort_order = [(col("sign") * col("b")).desc(), asc("j")]

    left = lookup_join(a.toDF("i", "k", "a"), row_lengths, ["k"])
    pending_cells = materialize(left.withColumn("sign", signum("a").cast("int")))
    depth, results = 2 * k, []
    while True:
        n_long = count_if(is_long)
        n_long_terms = F.sum(when(is_long, col("length")))
        n_lookups = (F.sum("length") - n_long_terms + n_long * float(depth)) * n_long
        cost_checks = pending_cells.groupBy("i").agg(
            (n_lookups < n_long_terms).alias("pays")
        )
        rows_to_search = materialize(cost_checks.filter("pays"))
        flagged_cells = lookup_join(pending_cells, rows_to_search, ["i"], "left")
        is_probe = is_long & isnotnull("pays")
        probe_cells = materialize(
            flagged_cells.filter(is_probe).select("i", "k", "a", "sign")
        )
        full_scan_terms = pair_join(
            flagged_cells.filter(~is_probe).select("i", "k", "a", "pays"), right, ["k"]
        )

        ranked_cells = materialize(
            top_per_group(signed_cells, ["k", "sign"], sort_order, depth + 1)
        )
        top_terms = pair_join(
            probe_cells, ranked_cells.filter(col("place") <= depth), ["k", "sign"]
        )
        candidates = (
            top_terms.select("i", "j")
            .union(full_scan_terms.filter("pays").select("i", "j"))
            .distinct()
        )
        lookup_terms = lookup_join(
            pair_join(materialize(candidates), probe_cells, ["i"]), right, ["k", "j"]
        )
        terms = full_scan_terms.unionByName(lookup_terms, allowMissingColumns=True)
        top_k = materialize(_top_k_cells(terms, excluded, k))

        next_terms = lookup_join(
            probe_cells, ranked_cells.filter(col("place") > depth), ["k", "sign"]
        )
        unresolved_rows, metrics = materialize_measured(
            _find_unresolved_rows(top_k, next_terms, k), n_rows=count("*")
        )
        results.append(lookup_join(top_k, unresolved_rows, ["i"], "left_anti"))
        if metrics["n_rows"] == 0:
            return reduce(DataFrame.union, results)
        pending_cells = materialize(
            lookup_join(pending_cells, unresolved_rows, ["i"], "left_semi")
        )
        excluded = lookup_join(excluded, unresolved_rows, ["i"], "left_semi")
        depth *= _DEPTH_GROWTH_FACTOR


def _find_unresolved_rows(top_k: DataFrame, next_terms: DataFrame, k: int) -> DataFrame:
    """Return the rows in which an unscanned cell could still outrank the ``k``-th best.

    ``next_terms`` holds the first unscanned term of each long row. The upper bound for a cell is
    the sum of the positive terms, or the largest term if none is positive. A cell can only equal
    that bound at or after those terms' column indices, which is used to break ties.
    """
    term = col("a") * col("b")
    upper_bounds = next_terms.groupBy("i").agg(
        coalesce(F.sum(when(term > 0, term)), F.max(term)).alias("bound"),
        coalesce(F.max(when(term > 0, col("j"))), F.min("j")).alias("first_column"),
    )
    is_resolved = expr("v > bound OR (v = bound AND j <= first_column)")
    joined = upper_bounds.join(top_k.filter(col("place") == k), "i", "left")
    return joined.filter(~coalesce(is_resolved, lit(False))).select("i")
