"""Generate all coordinates of a matrix in parallel from linear indices, avoiding a cross join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from gridloom.functions.numeric import Operand, as_column, integer_divide
from gridloom.plans.joins import choose_num_partitions
from gridloom.schemas import Keys, Shape

# A row segment has one column per bit of a non-negative 64-bit integer.
SEGMENT_LENGTH = 63
# Maximum length of any generated array, for matrices of up to 2**48 cells.
_RUN_LENGTH = 2**16


def cell_grid(
    spark: SparkSession, shape: Shape | DataFrame, by: Keys = ()
) -> DataFrame:
    """Generate one row ``(*by, i, j)`` per cell.

    ``shape`` is ``(rows, columns)`` for one matrix, or a DataFrame ``(*by, n_rows, n_cols)`` for
    several. In the latter case, the matrices are split into index ranges that are repartitioned
    before being exploded, so one huge matrix among small ones does not end up in a single task.
    """
    if not isinstance(shape, DataFrame):
        n_rows, n_cols = shape
        if n_rows < 0 or n_cols < 0:
            raise ValueError(f"a shape cannot be negative, got {shape}")
        if by:
            raise ValueError("several matrices need a DataFrame of shapes")
        return spark.range(n_rows * n_cols).select(*_coordinates("id", max(n_cols, 1)))

    max_index = col("n_rows").cast("bigint") * col("n_cols") - 1

    def explode_range(length: int, step: int) -> Column:
        range_end = least(col("cell") + (length - 1), max_index)
        return explode(sequence("cell", range_end, lit(step).cast("bigint")))

    range_starts = sequence(lit(0).cast("bigint"), max_index, lit(_RUN_LENGTH**2))
    return (
        shape.filter((col("n_rows") > 0) & (col("n_cols") > 0))
        .withColumn("cell", explode(range_starts))
        .withColumn("cell", explode_range(_RUN_LENGTH**2, _RUN_LENGTH))
        .repartition(choose_num_partitions(shape), *by, "cell")
        .withColumn("cell", explode_range(_RUN_LENGTH, 1))
        .select(*by, *_coordinates("cell", "n_cols"))
    )


def segment_start(col_index: Operand) -> Column:
    """Return the ``first`` column index of the row segment that contains ``col_index``."""
    return as_column(col_index) - as_column(col_index) % SEGMENT_LENGTH


def segment_columns() -> Column:
    """Return the column indices of a row segment as an array."""
    return sequence("first", "last")


def row_segments(
    spark: SparkSession, shape: Shape | DataFrame, by: Keys = ()
) -> DataFrame:
    """Generate a coarser ``cell_grid`` with one row ``(*by, i, first, last, width)`` per row segment.

    A segment covers columns ``first`` to ``last`` of a matrix with ``width`` columns. Joining on
    segments and exploding them afterwards avoids shuffling a dense grid.
    """
    if isinstance(shape, DataFrame):
        n_segments = integer_divide(
            col("n_cols") + (SEGMENT_LENGTH - 1), SEGMENT_LENGTH
        )
        grid_shape = shape.withColumns({"width": col("n_cols"), "n_cols": n_segments})
        grid = cell_grid(spark, grid_shape, [*by, "width"])
    else:
        grid_shape = (shape[0], min(shape[1], -(-shape[1] // SEGMENT_LENGTH)))
        grid = cell_grid(spark, grid_shape, by).withColumn("width", lit(shape[1]))
    first = col("j") * SEGMENT_LENGTH
    last = least(first + SEGMENT_LENGTH, "width") - 1
    return grid.select(*by, "i", first.alias("first"), last.alias("last"), "width")


def _coordinates(index_col: str, n_cols: Operand) -> list[Column]:
    return [
        integer_divide(index_col, n_cols).alias("i"),
        (col(index_col) % as_column(n_cols)).alias("j"),
    ]
