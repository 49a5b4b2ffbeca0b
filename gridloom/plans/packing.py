"""Pack the sparse entries of each group into a dense array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from gridloom.functions.numeric import Operand, as_column
from gridloom.schemas import Keys

# Approximate number of dense values a task buffers before emitting a batch.
BUFFER_VALUES = 2**22


def pack_arrays(entries: DataFrame, keys: Keys, length: Operand) -> DataFrame:
    """Convert entries ``(*keys, at, v)`` to arrays ``(*keys, vals)``, filling gaps with 0.

    ``length`` is the array length and may depend on the keys. Within a group, the positions ``at``
    must be unique and less than ``length``. A row with null ``at`` and ``v`` is a placeholder that
    only ensures its group appears in the output.
    """

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(
                1, BUFFER_VALUES // int(batch["_length"].to_numpy().max(initial=1))
            )
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield chunk.select(keys).append_column("vals", _scatter(chunk))

    groups = entries.groupBy(*keys).agg(
        collect_list(col("at").cast("int")).alias("_at"),
        collect_list(col("v").cast("double")).alias("_v"),
    )
    schema = f"{groups.select(*keys).schema.toNullable().toDDL()}, vals array<double>"
    return groups.withColumn("_length", as_column(length)).mapInArrow(
        densify_batches, schema
    )


def _scatter(batch: pa.RecordBatch) -> pa.Array:
    offsets = np.append(0, batch["_length"].to_numpy().cumsum())
    starts = np.repeat(offsets[:-1], batch["_at"].value_lengths().to_numpy())
    values = np.zeros(offsets[-1])
    values[starts + batch["_at"].flatten().to_numpy()] = (
        batch["_v"].flatten().to_numpy()
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
