"""Track which tiles of a dense matrix are full, from a stream of lines ``(line_no, line)``."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridloom import schemas
from gridloom.functions.parsing import parse_cell_lines
from gridloom.operators.tiles import DEFAULT_TILE_SIZE, tile_index
from gridloom.streaming import runner

# Record layout of each cell in a tile's state.
_CELL_DTYPE = np.dtype([("at", "<i4"), ("line_no", "<i8"), ("is_nonzero", "?")])


def follow_tile_fullness(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    tile_size: int = DEFAULT_TILE_SIZE,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``(bi, bj, stored, nnz, is_full)`` for every tile with at least one cell.

    Each cell keeps the value with the highest line number, so a correction to 0 resets ``is_full``.
    Boundary tiles are not clipped, because the shape of a streamed matrix is unknown. A tile's
    state holds at most one entry per cell.
    """
    stream = runner.read_stream(spark, lines_path, schemas.LINES, files_per_batch)
    cell_offset = col("i") % tile_size * tile_size + col("j") % tile_size
    cells = (
        parse_cell_lines(stream)
        .where(isnotnull("v"))
        .select(
            *tile_index(tile_size),
            cell_offset.alias("at"),
            "line_no",
            (col("v") != 0).alias("is_nonzero"),
        )
    )
    tiles = (
        runner.deduplicate_within_batches(cells, ["bi", "bj", "at"], "line_no")
        .groupBy("bi", "bj")
        .applyInPandasWithState(
            _update_tile,
            "bi bigint, bj bigint, stored bigint, nnz bigint",
            "cells binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("is_full", col("nnz") == tile_size**2)
    )
    return runner.upsert_stream(tiles, output_path, ["bi", "bj"])


def _update_tile(
    tile: tuple[int, int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    cells = np.frombuffer(state.get[0] if state.exists else b"", _CELL_DTYPE)
    for chunk in chunks:
        new_cells = np.rec.fromarrays(
            [chunk[name] for name in _CELL_DTYPE.names], dtype=_CELL_DTYPE
        )
        cells = np.concatenate([cells, new_cells])
        cells = cells[np.lexsort((cells["line_no"], cells["at"]))]
        cells = cells[np.append(np.diff(cells["at"]) != 0, True)]
    state.update((cells.tobytes(),))
    counts = (len(cells), int(cells["is_nonzero"].sum()))
    yield pd.DataFrame([(*tile, *counts)], columns=["bi", "bj", "stored", "nnz"])
