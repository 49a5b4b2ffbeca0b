"""Matrix profiling statistics: shape, density, norm, structure and tile occupancy."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_and,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    stack,
    struct,
    when,
)

from gridloom.functions.numeric import (
    euclidean_norm,
    coalesce_zero,
    safe_divide,
    to_wide_decimal,
)
from gridloom.operators.algebra import matmul
from gridloom.operators.cells import drop_zeros
from gridloom.operators.tiles import DEFAULT_TILE_SIZE, tile_extent, tile_index
from gridloom.plans.workspace import materialize_measured
from gridloom.schemas import Keys, Shape


def infer_shape(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the maximum stored indices and the inferred shape (0 by 0 for an empty matrix)."""
    return cells.groupBy(*by).agg(
        F.max("i").alias("max_i"), F.max("j").alias("max_j"), *_shape_metrics()
    )


def compute_shape(cells: DataFrame) -> Shape:
    """Return the ``(n_rows, n_cols)`` tuple inferred from the stored cells."""
    return tuple(cells.agg(_axis_length("i"), _axis_length("j")).first())


def materialize_with_shape(cells: DataFrame) -> tuple[DataFrame, Shape]:
    """Materialize a matrix and infer its shape in the same pass."""
    materialized, shape = materialize_measured(
        cells, n_rows=_axis_length("i"), n_cols=_axis_length("j")
    )
    return materialized, (shape["n_rows"], shape["n_cols"])


def infer_dense_shape(lines: DataFrame, vector: DataFrame) -> DataFrame:
    """Infer a dense shape from line counts, and count in-bounds, out-of-bounds and missing cells.

    ``lines`` holds the matrix's parsed lines, with null indices for invalid ones. The matrix has
    one column per row of ``vector``, and as many rows as its lines fill completely.
    """
    n_cols = vector.count()
    n_rows = lit(lines.count() // n_cols if n_cols else None).cast("bigint")
    coordinates = lines.filter(col("i").isNotNull()).select("i", "j").distinct()
    in_bounds = (col("i") < n_rows) & (col("j") < n_cols)
    n_in_bounds = when(n_rows.isNotNull(), count_if(in_bounds))
    return coordinates.agg(
        n_rows.alias("n_rows"),
        lit(n_cols).cast("bigint").alias("n_cols"),
        n_in_bounds.alias("n_inside"),
        (F.count("*") - n_in_bounds).alias("n_outside"),
        (n_rows * n_cols - n_in_bounds).alias("n_missing"),
    )


def check_dimensions(
    cells: DataFrame, vector_lengths: Mapping[str, int], by: Keys = ()
) -> DataFrame:
    """Check each matrix's column count against each named vector length.

    Also counts the cells, and their rows, that are ignored when the vector is too short. Explicit
    zeros count towards the matrix width, but not towards the ignored cells or affected rows.
    """
    ignored_counts = [
        count_if((col("j") >= n) & (col("v") != 0)) for n in vector_lengths.values()
    ]
    vector_checks = (
        struct(
            lit(name).alias("vector_name"),
            lit(length).cast("bigint").alias("vector_length"),
            count.alias("n_ignored"),
        )
        for (name, length), count in zip(vector_lengths.items(), ignored_counts)
    )
    row_checks = cells.groupBy(*by, "i").agg(
        F.max("j").alias("j"), array(*vector_checks).alias("checks")
    )
    return (
        row_checks.select(*by, "j", inline("checks"))
        .groupBy(*by, "vector_name")
        .agg(
            _axis_length("j").alias("n_cols"),
            F.max("vector_length").alias("vector_length"),
            (_axis_length("j") == F.max("vector_length")).alias("conforms"),
            F.sum("n_ignored").alias("n_ignored"),
            count_if(col("n_ignored") > 0).alias("n_rows_affected"),
        )
    )


def matrix_stats(cells: DataFrame, shape: Shape) -> DataFrame:
    """Return ``stored``, ``nnz``, ``zero_count`` and ``density``.

    ``zero_count`` and ``density`` are derived from ``stored``, not from ``nnz``.
    """
    return cells.agg(*_density_metrics(_total_cells(shape)))


def frobenius_norm(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the square root of the sum of squared values as ``norm`` (0 for an empty matrix)."""
    return cells.groupBy(*by).agg(euclidean_norm("v").alias("norm"))


def matrix_profile(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute the inferred shape, cell counts, density and norm in a single pass."""
    total_cells = to_wide_decimal(_axis_length("i")) * to_wide_decimal(
        _axis_length("j")
    )
    return cells.groupBy(*by).agg(
        *_shape_metrics(),
        *_density_metrics(total_cells),
        euclidean_norm("v").alias("norm"),
    )


def pair_density(
    a: DataFrame, b: DataFrame, shape_a: Shape, shape_b: Shape
) -> DataFrame:
    """Return the combined ``density`` of two operands and their mean number of stored cells."""
    n_stored = F.count("*")
    return (
        a.select("i")
        .union(b.select("i"))
        .agg(
            safe_divide(n_stored, _total_cells(shape_a) + _total_cells(shape_b)).alias(
                "density"
            ),
            (n_stored / 2).alias("mean_stored"),
        )
    )


def compare_matrices(matrices: Mapping[str, tuple[DataFrame, Shape]]) -> DataFrame:
    """Return one row of cell counts, density and norm per named matrix, including empty ones."""
    summaries = (
        cells.agg(
            lit(name).alias("matrix"),
            *_density_metrics(_total_cells(shape)),
            euclidean_norm("v").alias("norm"),
        )
        for name, (cells, shape) in matrices.items()
    )
    return reduce(lambda acc, df: acc.union(df), summaries)


def product_report(
    a: DataFrame, b: DataFrame, shape_a: Shape, shape_b: Shape
) -> DataFrame:
    """Multiply two sparse matrices and report statistics for ``A``, ``B`` and their product ``C``."""
    product = (matmul(a, b), (shape_a[0], shape_b[1]))
    return compare_matrices({"A": (a, shape_a), "B": (b, shape_b), "C": product})


def axis_profile(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute counts, sums and the norm for every row and column with at least one stored cell."""
    axes = stack(lit(2), lit("row"), "i", lit("col"), "j").alias("axis", "idx")
    return (
        cells.select(*by, axes, "v")
        .groupBy(*by, "axis", "idx")
        .agg(
            *_count_metrics(),
            F.sum("v").alias("total"),
            F.sum(F.abs("v")).alias("abs_total"),
            euclidean_norm("v").alias("norm"),
        )
    )


def structure_check(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute solver diagnostics: trace, bandwidth, and counts of asymmetric pairs and weak rows.

    ``n_weak_rows`` counts the non-zero rows that are not strictly diagonally dominant.
    """
    i, j, v = col("i"), col("j"), col("v")

    def sum_if(condition: Column, value: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, value)))

    symmetry_checks = cells.groupBy(
        *by, least(i, j).alias("low"), greatest(i, j).alias("high")
    ).agg((sum_if(i < j, v) != sum_if(i > j, v)).alias("is_asymmetric"))
    row_stats = (
        drop_zeros(cells)
        .groupBy(*by, "i")
        .agg(
            sum_if(i == j, v).alias("diagonal"),
            sum_if(i != j, F.abs(v)).alias("rest"),
            F.max(F.abs(i - j)).alias("span"),
        )
    )
    return (
        symmetry_checks.unionByName(row_stats, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            coalesce_zero(F.sum("diagonal")).alias("trace"),
            coalesce_zero(F.max("span")).alias("bandwidth"),
            count_if("is_asymmetric").alias("n_asymmetric"),
            count_if(F.abs("diagonal") <= col("rest")).alias("n_weak_rows"),
        )
    )


def magnitude_quantiles(
    cells: DataFrame, percents: Sequence[int], rank_error: float = 1e-4, by: Keys = ()
) -> DataFrame:
    """Return approximate percentiles ``(pct, magnitude)`` of the absolute non-zero values."""
    fractions = [percent / 100 for percent in percents]
    percentiles = percentile_approx(F.abs("v"), fractions, round(1 / rank_error))
    aggregated = drop_zeros(cells).groupBy(*by).agg(percentiles.alias("magnitude"))
    labelled = aggregated.withColumn("pct", lit(list(percents)))
    return labelled.select(*by, inline(arrays_zip("pct", "magnitude")))


def block_stats(
    cells: DataFrame, size: int = DEFAULT_TILE_SIZE, by: Keys = ()
) -> DataFrame:
    """Return the number of non-empty tiles and their mean and maximum number of stored cells."""
    tile_counts = cells.groupBy(*by, *tile_index(size)).agg(*_count_metrics())
    return tile_counts.groupBy(*by).agg(
        *_tile_metrics(), F.max("stored").alias("max_cells")
    )


def tile_fullness(
    cells: DataFrame, shape: Shape, size: int = DEFAULT_TILE_SIZE
) -> DataFrame:
    """Count the stored tiles and check whether they, and the whole matrix, are free of zeros.

    Edge tiles are clipped to the shape. Both flags are null for an empty matrix.
    """
    tile_counts = cells.groupBy(*tile_index(size)).agg(*_count_metrics())
    is_tile_full = col("nnz") == col("n_rows").cast("bigint") * col("n_cols")
    return tile_counts.withColumns(tile_extent(shape, size)).agg(
        *_tile_metrics(),
        count_if(is_tile_full).alias("n_full"),
        bool_and(is_tile_full).alias("stored_blocks_full"),
        (F.sum("nnz") == _total_cells(shape)).alias("is_full"),
    )


def is_full(cells: DataFrame, shape: Shape, size: int = DEFAULT_TILE_SIZE) -> DataFrame:
    """Return the two flags from ``tile_fullness``, which can differ when whole tiles are missing."""
    return tile_fullness(cells, shape, size).select("stored_blocks_full", "is_full")


def _axis_length(index_col: str) -> Column:
    return coalesce_zero(F.max(index_col) + 1)


def _total_cells(shape: Shape) -> Column:
    return to_wide_decimal(shape[0]) * to_wide_decimal(shape[1])


def _shape_metrics() -> list[Column]:
    n_rows = _axis_length("i")
    n_cols = _axis_length("j")
    return [
        n_rows.alias("n_rows"),
        n_cols.alias("n_cols"),
        (n_rows == n_cols).alias("is_square"),
    ]


def _count_metrics() -> list[Column]:
    return [F.count("*").alias("stored"), count_if(col("v") != 0).alias("nnz")]


def _density_metrics(total_cells: Column) -> list[Column]:
    n_stored = F.count("*")
    zero_count = to_wide_decimal(total_cells - n_stored)
    density = safe_divide(n_stored, total_cells)
    return [*_count_metrics(), zero_count.alias("zero_count"), density.alias("density")]


def _tile_metrics() -> list[Column]:
    return [F.count("*").alias("n_blocks"), avg("stored").alias("avg_cells")]
