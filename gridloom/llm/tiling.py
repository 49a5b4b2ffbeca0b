"""Pairwise comparison of two sets of rows, per group, in tiles of bounded size.

Each side of a group is hash-partitioned into strips. A *tile* pairs a strip of one side, which its
task buffers in memory, with a strip of the other, which is streamed. Each pair of rows in a group is
compared in exactly one tile, and a large group is distributed over many tasks.
"""

from collections.abc import Callable
from functools import partial
from operator import methodcaller
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, lit, pmod, xxhash64

from gridloom.llm.buffers import Batches, group_batches_by_key
from gridloom.llm.tables import attach, store_with_count
from gridloom.plans.joins import num_shuffle_partitions
from gridloom.schemas import Keys


class TileInput(NamedTuple):
    """Rows with a ``vec_id`` that is unique within their group, and the target rows per strip."""

    rows: DataFrame
    strip_rows: int


def compare_in_tiles(
    buffered: TileInput,
    streamed: TileInput,
    on: Keys,
    compare: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile that has rows from both sides and return its output.

    Rows are grouped by the ``on`` columns; if there are none, all rows form one group. Both strips
    are sorted by ``vec_id``. Each side is scanned twice, the first time to count its rows.
    """
    sides = {"n_held": buffered, "n_streamed": streamed}
    buffered_counts, streamed_counts = (
        side.rows.groupBy(*on).agg(ceil(count("*") / side.strip_rows).alias(name))
        for name, side in sides.items()
    )
    if on:
        with_strip_counts = partial(
            attach,
            table=store_with_count(buffered_counts.join(streamed_counts, list(on))),
            on=on,
        )
    else:
        strip_counts = (
            lit(counts.first()[0] or 1) for counts in (buffered_counts, streamed_counts)
        )
        with_strip_counts = methodcaller("withColumns", dict(zip(sides, strip_counts)))

    def assign_tiles(side: TileInput, side_name: str, other_name: str) -> DataFrame:
        rows = with_strip_counts(side.rows).withColumn(
            side_name, pmod(xxhash64("vec_id"), f"n_{side_name}")
        )
        rows = rows.withColumn(
            other_name, expr(f"explode(sequence(0L, n_{other_name} - 1L))")
        )
        tile_key = xxhash64(*on, "held", "streamed").alias("tile")
        return rows.select(
            tile_key,
            lit(int(side_name == "streamed")).alias("side"),
            *side.rows.columns,
        )

    columns_by_side = buffered.rows.columns, streamed.rows.columns

    def compare_partition(batches: Batches) -> Batches:
        for _, tile in group_batches_by_key(batches, "tile"):
            buffered_strip = None
            for side, side_batches in group_batches_by_key(tile, "side"):
                strip = (batch.select(columns_by_side[side]) for batch in side_batches)
                if side == 0:
                    buffered_strip = pa.concat_batches(list(strip))
                elif buffered_strip is not None:
                    yield from compare(buffered_strip, strip)

    combined = assign_tiles(buffered, "held", "streamed").unionByName(
        assign_tiles(streamed, "streamed", "held"), allowMissingColumns=True
    )
    partitioned = combined.repartition(
        num_shuffle_partitions(combined.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "side", "vec_id").mapInArrow(
        compare_partition, schema
    )
