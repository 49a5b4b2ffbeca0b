"""Cleaning, converting and reshaping the cells of a matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    try_element_at,
    when,
)

from gridloom.functions.numeric import is_finite, coalesce_zero, truncate_to_long
from gridloom.plans.grids import row_segments, segment_columns, segment_start
from gridloom.plans.grouping import repartition_by_source_size
from gridloom.plans.packing import pack_arrays
from gridloom.schemas import Keys, Shape


def is_valid_cell() -> Column:
    """Check that both indices are non-negative and the value is finite."""
    return (col("i") >= 0) & (col("j") >= 0) & is_finite("v")


def cell_error_reason() -> Column:
    """Return the quarantine reason for a cell, or null if it is valid."""
    has_valid_indices = (col("i") >= 0) & (col("j") >= 0)
    return (
        when(is_valid_cell(), None)
        .when(has_valid_indices, "bad_value")
        .otherwise("bad_index")
    )


def merge_duplicates(
    cells: DataFrame, how: str, order_by: str | None = None, by: Keys = ()
) -> DataFrame:
    """Deduplicate cells by coordinate, taking the ``"sum"`` or the ``"last"`` value by ``order_by``."""
    if how == "sum":
        value = F.sum("v")
    elif how == "last" and order_by is not None:
        value = max_by("v", order_by)
    else:
        raise ValueError("how must be 'sum', or 'last' together with order_by")
    return cells.groupBy(*by, "i", "j").agg(value.alias("v"))


def current_cells(writes: DataFrame, by: Keys = ()) -> DataFrame:
    """Build the current matrix from a write log, keeping each cell's valid write with the highest id."""
    valid_writes = repartition_by_source_size(
        writes.filter(is_valid_cell()), [*by, "i", "j"], "write_id"
    )
    return merge_duplicates(valid_writes, "last", "write_id", by)


def summarize_writes(writes: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the count, sum and last value of the valid writes to each cell.

    A write that was delivered more than once counts once.
    """
    valid_writes = writes.filter(is_valid_cell()).select(*by, "i", "j", "v", "write_id")
    distinct_writes = repartition_by_source_size(
        valid_writes, [*by, "i", "j"], "write_id"
    ).distinct()
    return distinct_writes.groupBy(*by, "i", "j").agg(
        count("*").alias("n_writes"),
        F.sum("v").alias("v_sum"),
        max_by("v", "write_id").alias("v_last"),
    )


def distinct_cells(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Drop duplicate ``(i, j, v)`` triples. Different values at the same coordinate are all kept."""
    return cells.select(*by, "i", "j", "v").distinct()


def sort_cells(cells: DataFrame, by: Keys = ()) -> DataFrame:
    """Sort cells numerically by row, column and value."""
    return cells.orderBy(*by, "i", "j", "v")


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Remove the cells that are exactly 0."""
    return cells.filter(col("v") != 0)


def truncate_values(cells: DataFrame) -> DataFrame:
    """Truncate values towards zero to 64-bit integers; a value that overflows becomes null."""
    return cells.withColumn("v", truncate_to_long("v"))


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return cells.withColumns({"i": col("j"), "j": col("i")})


def densify(cells: DataFrame, shape: Shape | DataFrame, by: Keys = ()) -> DataFrame:
    """Return every cell of the shape, filling missing ones with 0. Out-of-bounds cells are dropped.

    For several matrices, ``shape`` is a DataFrame ``(*by, n_rows, n_cols)``.
    """
    exploded = dense_segments(cells, shape, by).withColumn(
        "j", explode(segment_columns())
    )
    return exploded.select(*by, "i", "j", segment_value(col("j")).alias("v"))


def dense_segments(
    cells: DataFrame, shape: Shape | DataFrame, by: Keys = ()
) -> DataFrame:
    """Return every row segment of the shape, with a ``stored`` map from column index to value."""
    keys = [*by, "i", "first"]
    value_map = map_from_arrays(collect_list("j"), collect_list(coalesce_zero("v")))
    with_segment = cells.withColumn("first", segment_start("j"))
    segment_maps = with_segment.groupBy(*keys).agg(value_map.alias("stored"))
    return row_segments(cells.sparkSession, shape, by).join(segment_maps, keys, "left")


def segment_value(column: Column) -> Column:
    """Look up a column's value in a ``dense_segments`` row, defaulting to 0."""
    return coalesce_zero(try_element_at("stored", column))


def matrix_row(
    cells: DataFrame, row: int, shape: Shape | DataFrame, by: Keys = ()
) -> DataFrame:
    """Return one row as ``(*by, j, v)``, including zeros. A matrix without that row yields nothing."""
    if row < 0:
        raise ValueError(f"row must not be negative, got {row}")
    if isinstance(shape, DataFrame):
        row_shape = shape.filter(col("n_rows") > row).withColumn("n_rows", lit(1))
    else:
        row_shape = (int(row < shape[0]), shape[1])
    row_cells = cells.filter(col("i") == row).withColumn("i", col("i") - row)
    return densify(row_cells, row_shape, by).drop("i")


def to_dense_rows(cells: DataFrame, shape: Shape) -> DataFrame:
    """Return one ``vals`` array per row ``i`` of the shape, including empty rows."""
    n_rows, n_cols = shape
    in_bounds_cells = cells.filter((col("i") < n_rows) & (col("j") < n_cols))
    row_indices = cells.sparkSession.range(n_rows).toDF("i")
    entries = in_bounds_cells.withColumnRenamed("j", "at").unionByName(
        row_indices, allowMissingColumns=True
    )
    return pack_arrays(entries, ["i"], n_cols)
