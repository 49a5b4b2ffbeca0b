"""Sparse approximate inverse of a large sparse matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from gridloom import settings
from gridloom.functions.numeric import is_finite, coalesce_zero
from gridloom.graph.edges import drop_self_loops
from gridloom.graph.structure import join_endpoint_values, row_degrees
from gridloom.operators.algebra import product_terms
from gridloom.operators.cells import drop_zeros
from gridloom.plans.joins import lookup_join, pair_join, choose_num_partitions
from gridloom.plans.workspace import (
    LoopCheckpoints,
    computing_with,
    materialize,
    materialize_measured,
    scratch,
    tidy,
)

# Stop iterating once the maximum row error is at least this fraction of its previous value.
_STALL_RATIO = 0.98
# Converge rows to slightly below the tolerance so that rounding cannot push them above it.
_TOLERANCE_MARGIN = 0.999
# A strip is a group of rows whose indices differ only in this many low-order bits.
_STRIP_BITS = 8
_TERMS_PER_TASK = 2**20
_CELLS_PER_CHUNK = 4096
# These settings let each iteration reuse the previous iteration's partitioning by strip.
_COLOCATED_JOIN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.requireAllClusterKeysForCoPartition": False,
}


@tidy
def approximate_inverse(cells: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return the cells ``(i, j, v, converged)`` of a matrix Z with Z @ S close to the identity.

    S is restricted to the indices with a non-zero diagonal. ``converged`` is true if every row of
    Z @ S - I has an L1 norm of at most ``tolerance``. Convergence is guaranteed if each diagonal
    value is at least twice the sum of the rest of its row, in absolute terms.

    With S = D @ (I - N), Z is the Neumann series (I + N + N^2 + ...) @ D^-1. The error I - Z @ S is
    tracked exactly. Each iteration moves the large error cells into Z and replaces them with their
    product with N. Small cells and converged rows are not expanded, so Z is only as dense as the
    tolerance requires.

    Rows are independent, so Z and the error stay partitioned by strips of rows, and an iteration
    shuffles only the rows of N that each strip needs. While any row is too wide for a single task,
    all cells are aggregated with a full shuffle instead.
    """
    cells = drop_zeros(cells)
    diagonal = materialize(cells.filter("i = j").select("i", col("v").alias("d")))
    off_diagonal = join_endpoint_values(drop_self_loops(cells), diagonal)
    iteration_matrix = materialize(
        off_diagonal.select("i", "j", (-col("v") / col("d_i")).alias("v"))
    )

    series, max_error = _sum_neumann_series(
        diagonal.selectExpr("i", "i AS j", "1d AS z"), iteration_matrix, tolerance
    )
    scaled = lookup_join(series, diagonal.toDF("j", "d"), ["j"]).selectExpr(
        "i", "j", "v / d AS v"
    )
    inverse, non_finite = materialize_measured(
        scaled, n_cells=count_if(~is_finite("v"))
    )
    converged = max_error == 0 and non_finite["n_cells"] == 0
    return drop_zeros(inverse.filter(is_finite("v"))).withColumn(
        "converged", lit(converged)
    )


def _sum_neumann_series(
    identity: DataFrame, iteration_matrix: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the Neumann series and its maximum row error, which is 0 if all rows converged.

    During iteration, each cell holds a series value ``z`` and an error ``v``; either may be null.
    """
    spark = iteration_matrix.sparkSession
    checkpoints = LoopCheckpoints()
    degree_stats = row_degrees(iteration_matrix).agg(
        *(coalesce_zero(fn("degree")) for fn in (F.max, avg, F.sum))
    )
    max_degree, mean_degree, n_terms = degree_stats.first()
    chunk_rows = settings.LOOKUP_CHUNK_ROWS.get(spark)
    n_large = size(F.filter("errors", lambda v: _is_large_error(v, tolerance)))
    metric_exprs = {
        "worst": coalesce_zero(F.max(when(_is_unconverged(tolerance), col("total")))),
        "widest": coalesce_zero(F.max("width")),
        "n_terms": coalesce_zero(F.sum(size("errors") + n_large * mean_degree)),
    }
    terms = iteration_matrix.unionByName(identity, allowMissingColumns=True)
    terms = terms.withColumn("strip", shiftright("i", _STRIP_BITS))
    state = None
    n_partitions = choose_num_partitions(iteration_matrix)
    prev_conf = None
    is_narrow = max_degree <= chunk_rows
    prev_error = float("inf")
    while True:
        while n_terms > n_partitions * _TERMS_PER_TASK:
            n_partitions *= 4
        conf = (
            _COLOCATED_JOIN_CONF | {"spark.sql.shuffle.partitions": n_partitions}
            if is_narrow
            else {}
        )
        with scratch() as tables:
            if state is None:
                terms = terms.repartition(n_partitions, "strip") if is_narrow else terms
            elif is_narrow:
                rows = _fetch_required_rows(
                    _cells(state, tolerance), iteration_matrix
                ).repartition(n_partitions, "strip")
                partitioned = (
                    state
                    if prev_conf == conf
                    else state.repartition(n_partitions, "strip")
                )
                terms = _colocated_terms(_cells(partitioned, tolerance), rows)
            else:
                terms = _shuffled_terms(
                    materialize(_cells(state, tolerance)), iteration_matrix
                )
            with computing_with(spark, conf):
                state, metrics = checkpoints.save_measured(
                    _next_state(terms, is_narrow), **metric_exprs
                )
            tables.keep_only()
        if not 0 < metrics["worst"] < _STALL_RATIO * prev_error:
            series = _cells(state, tolerance).selectExpr("i", "j", "z AS v")
            return series.filter(isnotnull("v")), metrics["worst"]
        prev_conf = conf
        prev_error = metrics["worst"]
        n_terms = metrics["n_terms"]
        is_narrow = metrics["widest"] * max_degree <= chunk_rows


def _next_state(terms: DataFrame, is_narrow: bool) -> DataFrame:
    """Aggregate terms into arrays per row, or per chunk of a wide row, with row-level statistics."""
    cells = terms.groupBy("strip", "i", "j").agg(
        F.sum("v").alias("v"), F.sum("z").alias("z")
    )
    row_stats = [
        *map(expr, ["sum(abs(v)) AS total", "count(v) AS n", "count(*) AS width"])
    ]
    cell_list = collect_list(struct("j", "v", "z")).alias("cells")
    if is_narrow:
        rows = cells.groupBy("strip", "i").agg(*row_stats, cell_list)
    else:
        cells = materialize(cells)
        with_stats = lookup_join(cells, cells.groupBy("i").agg(*row_stats), ["i"])
        chunk_id = pmod(xxhash64("j"), ceil(col("width") / _CELLS_PER_CHUNK))
        rows = with_stats.groupBy("strip", "i", "total", "n", "width", chunk_id).agg(
            cell_list
        )
    array_exprs = "cells.j AS targets", "cells.v AS errors", "cells.z AS series"
    return rows.selectExpr("strip", "i", "total", "n", "width", *array_exprs)


def _cells(state: DataFrame, tolerance: float) -> DataFrame:
    """Explode the state into cells, flagging large errors and dropping errors of converged rows."""
    cell = inline(arrays_zip("targets", "errors", "series")).alias("j", "v", "z")
    error = when(_is_unconverged(tolerance), col("v")).alias("v")
    return (
        state.select("strip", "i", "total", "n", cell)
        .select(
            "strip",
            "i",
            "j",
            error,
            "z",
            _is_large_error(col("v"), tolerance).alias("is_large"),
        )
        .filter(isnotnull("v") | isnotnull("z"))
    )


def _is_unconverged(tolerance: float) -> Column:
    return col("total") > _TOLERANCE_MARGIN * tolerance


def _is_large_error(error: Column, tolerance: float) -> Column:
    return _is_unconverged(tolerance) & (
        F.abs(coalesce_zero(error)) * col("n") > tolerance / 2
    )


def _fetch_required_rows(state: DataFrame, iteration_matrix: DataFrame) -> DataFrame:
    """Return the cells ``(k, onward, b)`` of N each strip needs, plus a null placeholder per row."""
    required_keys = materialize(
        state.filter("is_large").selectExpr("strip", "j AS k").distinct()
    )
    cells = materialize(
        pair_join(required_keys, iteration_matrix.toDF("k", "onward", "b"), ["k"])
    )
    return cells.unionByName(required_keys, allowMissingColumns=True)


def _colocated_terms(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute the next iteration's terms with a co-partitioned join.

    Each large error produces one term per cell in the matching row of N. It also matches that row's
    null placeholder, which preserves the original cell and its series value.
    """
    keyed = _absorb_large_errors(state).withColumn("k", when(col("is_large"), col("j")))
    return keyed.join(rows.hint("shuffle_hash"), ["strip", "k"], "left").selectExpr(
        "strip",
        "i",
        "nvl(onward, j) AS j",
        "nvl2(b, a * b, v) AS v",
        "nvl2(b, NULL, z) AS z",
    )


def _shuffled_terms(state: DataFrame, iteration_matrix: DataFrame) -> DataFrame:
    """Compute the same terms as ``_colocated_terms`` using a shuffle, for rows of any width."""
    terms = product_terms(state.filter("is_large"), iteration_matrix).selectExpr(
        f"shiftright(i, {_STRIP_BITS}) AS strip",
        "i",
        "j",
        "a * b AS v",
        "double(NULL) AS z",
    )
    return terms.union(_absorb_large_errors(state).select(terms.columns))


def _absorb_large_errors(state: DataFrame) -> DataFrame:
    """Move the large errors into the series, keeping their original values in column ``a``."""
    update_exprs = "if(is_large, NULL, v) AS v", "if(is_large, nvl(z, 0) + v, z) AS z"
    return state.selectExpr("strip", "i", "j", "is_large", "v AS a", *update_exprs)
