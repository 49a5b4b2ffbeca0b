"""Tiled storage and block multiplication of dense matrices, using NumPy for each pair of tiles.

Tile ``(bi, bj)`` starts at cell ``(size * bi, size * bj)``. It holds ``n_rows * n_cols`` values in
row-major order and is clipped at the matrix boundary. Cells not covered by any tile are 0.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, least, lit, posexplode

from gridloom import schemas
from gridloom.functions.arrays import is_finite_array
from gridloom.functions.numeric import integer_divide
from gridloom.operators.algebra import require_shape
from gridloom.plans.grids import cell_grid
from gridloom.plans.joins import pair_join
from gridloom.plans.packing import BUFFER_VALUES, pack_arrays
from gridloom.plans.sizes import fits_broadcast
from gridloom.plans.workspace import materialize
from gridloom.schemas import Shape

# Tile side length used for packing and profiling matrices.
DEFAULT_TILE_SIZE = 50
# Larger tiles shuffle less in products: each value is replicated once per tile along one output axis.
PRODUCT_TILE_SIZE = 128

Tile = tuple[tuple[int, int], np.ndarray]


def tile_index(size: int) -> list[Column]:
    """Return the ``bi`` and ``bj`` indices of the tile that contains a cell."""
    if size < 1:
        raise ValueError(f"the tile size must be at least 1, got {size}")
    return [
        integer_divide("i", size).alias("bi"),
        integer_divide("j", size).alias("bj"),
    ]


def tile_extent(shape: Shape, size: int) -> dict[str, Column]:
    """Return ``n_rows`` and ``n_cols`` of tile ``(bi, bj)``, clipped to the matrix shape."""
    return {
        name: least(lit(size), length - col(index_col) * size).cast("int")
        for name, index_col, length in (
            ("n_rows", "bi", shape[0]),
            ("n_cols", "bj", shape[1]),
        )
    }


def valid_tiles(tiles: DataFrame, size: int) -> DataFrame:
    """Keep tiles with valid indices and dimensions and a full array of finite values.

    The result is deduplicated on ``(bi, bj)``.
    """
    has_valid_index = (col("bi") >= 0) & (col("bj") >= 0)
    has_valid_shape = col("n_rows").between(1, size) & col("n_cols").between(1, size)
    has_valid_values = is_finite_array(
        "vals", col("n_rows").cast("bigint") * col("n_cols")
    )
    return tiles.filter(
        has_valid_index & has_valid_shape & has_valid_values
    ).dropDuplicates(["bi", "bj"])


def to_blocks(
    cells: DataFrame, shape: Shape, size: int = DEFAULT_TILE_SIZE
) -> DataFrame:
    """Pack cells into zero-filled tiles, omitting tiles with no stored cells."""
    indexed_cells = require_shape(cells, shape).select("*", *tile_index(size))
    offset = col("i") % size * col("n_cols") + col("j") % size
    entries = indexed_cells.withColumns(tile_extent(shape, size)).withColumn(
        "at", offset
    )
    return pack_arrays(
        entries, ["bi", "bj", "n_rows", "n_cols"], col("n_rows") * col("n_cols")
    )


def from_blocks(tiles: DataFrame, size: int = DEFAULT_TILE_SIZE) -> DataFrame:
    """Explode tiles into cells in global coordinates, including zeros."""
    return tiles.select(
        "bi", "bj", "n_cols", posexplode("vals").alias("at", "v")
    ).select(
        (col("bi") * size + integer_divide("at", "n_cols")).alias("i"),
        (col("bj") * size + col("at") % col("n_cols")).alias("j"),
        "v",
    )


def multiply_tiles(
    left: DataFrame, right: DataFrame, transpose_left: bool = False
) -> DataFrame:
    """Return the tiles of ``L @ R``, or of ``L.T @ R`` if ``transpose_left`` is set.

    An output tile is present only if some pair of input tiles contributes to it. Products are
    pre-aggregated map-side and the partial tiles are streamed after the shuffle, so a large inner
    dimension neither overloads a single task nor exhausts its memory.
    """
    outer, inner = ("bj", "bi") if transpose_left else ("bi", "bj")
    pairs = pair_join(
        left.select(outer, inner, "n_cols", "vals").toDF(
            "bi", "k", "left_n_cols", "left_vals"
        ),
        right.select("bi", "bj", "n_cols", "vals").toDF("k", "bj", "n_cols", "vals"),
        ["k"],
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            _sum_tiles_buffered(_iter_tile_products(batches, transpose_left))
        )

    def sum_partial_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            tile
            for batch in batches
            for tile in zip(_iter_tile_indices(batch), _iter_tile_arrays(batch))
        )
        groups = groupby(tiles, key=itemgetter(0))
        return _to_batches(
            (index, reduce(_add_tiles, map(itemgetter(1), group)))
            for index, group in groups
        )

    partial_tiles = pairs.mapInArrow(multiply_partition, schemas.TILES)
    sorted_tiles = partial_tiles.repartition("bi", "bj").sortWithinPartitions(
        "bi", "bj"
    )
    return sorted_tiles.mapInArrow(sum_partial_tiles, schemas.TILES)


def block_matmul(
    a: DataFrame,
    b: DataFrame,
    shape_a: Shape,
    shape_b: Shape,
    size: int = PRODUCT_TILE_SIZE,
) -> DataFrame:
    """Return every cell of the dense product ``A @ B``, including zeros, for any compatible shapes."""
    if shape_a[1] != shape_b[0]:
        raise ValueError(f"cannot multiply the shapes {shape_a} and {shape_b}")
    left = to_blocks(a, shape_a, size)
    right = materialize(to_blocks(b, shape_b, size))
    # The left tiles are scanned twice only for skew detection, which a broadcast join skips.
    product = multiply_tiles(
        left if fits_broadcast(right) else materialize(left), right
    )
    return _expand_to_dense_cells(product, (shape_a[0], shape_b[1]), size)


def gram_matrix(a: DataFrame, shape: Shape, size: int = PRODUCT_TILE_SIZE) -> DataFrame:
    """Return every cell of ``A.T @ A`` for a dense matrix, including zeros."""
    tiles = materialize(to_blocks(a, shape, size))
    return _expand_to_dense_cells(
        multiply_tiles(tiles, tiles, transpose_left=True), (shape[1], shape[1]), size
    )


def _expand_to_dense_cells(tiles: DataFrame, shape: Shape, size: int) -> DataFrame:
    """Expand tiles to every cell of ``shape``, zero-filling gaps per tile rather than per cell."""
    tile_indices = cell_grid(
        tiles.sparkSession, (-(-shape[0] // size), -(-shape[1] // size))
    )
    tile_grid = tile_indices.toDF("bi", "bj").withColumns(tile_extent(shape, size))
    tile_values = tiles.select("bi", "bj", "vals").hint("merge")
    zeros = array_repeat(lit(0.0), col("n_rows") * col("n_cols"))
    joined = tile_grid.join(tile_values, ["bi", "bj"], "left")
    return from_blocks(joined.withColumn("vals", coalesce("vals", zeros)), size)


def _iter_tile_indices(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return zip(batch["bi"].to_pylist(), batch["bj"].to_pylist())


def _iter_tile_arrays(batch: pa.RecordBatch, prefix: str = "") -> Iterator[np.ndarray]:
    column = batch[f"{prefix}vals"]
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    for start, stop, n_cols in zip(
        offsets, offsets[1:], batch[f"{prefix}n_cols"].to_pylist()
    ):
        yield values[start:stop].reshape(-1, n_cols)


def _iter_tile_products(
    batches: Iterable[pa.RecordBatch], transpose_left: bool
) -> Iterator[Tile]:
    for batch in batches:
        for index, left, right in zip(
            _iter_tile_indices(batch),
            _iter_tile_arrays(batch, "left_"),
            _iter_tile_arrays(batch),
        ):
            left = left.T if transpose_left else left
            inner_dim = min(left.shape[1], right.shape[0])
            yield index, left[:, :inner_dim] @ right[:inner_dim]


def _add_tiles(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two tiles with the same origin, zero-padding them if their shapes differ."""
    if first.shape == second.shape:
        return first + second
    total = np.zeros(np.maximum(first.shape, second.shape))
    for tile in (first, second):
        total[: tile.shape[0], : tile.shape[1]] += tile
    return total


def _sum_tiles_buffered(tiles: Iterable[Tile]) -> Iterator[Tile]:
    partial_sums, n_buffered_values = {}, 0
    for index, tile in tiles:
        if index in partial_sums:
            partial_sums[index] = _add_tiles(partial_sums[index], tile)
            continue
        if n_buffered_values >= BUFFER_VALUES:
            yield from partial_sums.items()
            partial_sums, n_buffered_values = {}, 0
        partial_sums[index] = tile
        n_buffered_values += tile.size
    yield from partial_sums.items()


def _to_batches(tiles: Iterable[Tile]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_values = [], 0
    for index, tile in tiles:
        buffer.append((index, tile))
        n_buffered_values += tile.size
        if n_buffered_values >= BUFFER_VALUES:
            yield _to_batch(buffer)
            buffer, n_buffered_values = [], 0
    if buffer:
        yield _to_batch(buffer)


def _to_batch(tiles: list[Tile]) -> pa.RecordBatch:
    indices, arrays = zip(*tiles)
    bi, bj = np.array(indices, dtype=np.int64).T
    n_rows, n_cols = np.array([array.shape for array in arrays], dtype=np.int32).T
    vals = pa.array([array.ravel() for array in arrays], pa.list_(pa.float64()))
    return pa.record_batch(
        {"bi": bi, "bj": bj, "n_rows": n_rows, "n_cols": n_cols, "vals": vals}
    )
