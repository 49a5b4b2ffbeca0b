"""Block-level joins of corpus-wide n-gram statistics back to the texts that contain the n-grams.

One row per n-gram and document would be many times the size of the corpus, and common n-grams would
skew the join. Instead, each *block* of co-located texts looks up each of its distinct n-grams once.
The lookup results are then cogrouped with the block's compressed texts in one task.
Texts are read twice, so block ids must depend only on the stored data, never on the input splits.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gridloom.llm.buffers import Batches, group_batches_by_key, slice_batches
from gridloom.llm.tables import (
    attach,
    hash_range_bucket,
    store,
    store_with_count,
    with_prefix_sum,
)
from gridloom.plans.joins import num_shuffle_partitions

_BLOCK_BYTES = 2**24
_BLOCK_ROWS = 2**16
# Use extra tasks so that few of them get more than one block.
_TASK_OVERSUBSCRIPTION = 2
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_file_blocks(texts: DataFrame) -> DataFrame:
    """Add a zero-based ``block`` id for each contiguous row range of a Parquet file.

    The number of blocks per file depends on its total bytes of ``text``. Any other input is
    materialized first.
    """
    location_cols = xxhash64("_metadata.file_path").alias("_file"), expr(
        "_metadata.row_index AS _row"
    )
    try:
        texts = texts.select("*", *location_cols)
    except AnalysisException:
        texts = store(texts).select("*", *location_cols)
    n_blocks = ceil(F.sum(octet_length("text") + 1) / _BLOCK_BYTES).alias("_n_blocks")
    files = store(
        texts.groupBy("_file").agg(n_blocks, (F.max("_row") + 1).alias("_n_rows"))
    )
    bucket = hash_range_bucket(texts.sparkSession, col("_file"))
    files = store_with_count(
        with_prefix_sum(files, col("_n_blocks"), "_first", [], bucket, ["_file"])
    )
    with_file_stats = attach(texts, files, ["_file"])
    block = expr("_first + _row * _n_blocks div _n_rows AS block")
    return with_file_stats.select(*texts.drop("_file", "_row").columns, block)


def with_partition_blocks(
    texts: DataFrame, n_partitions: int, id_col: str
) -> DataFrame:
    """Add a unique ``id_col``, and a ``block`` id that splits partitions of any size into row ranges.

    Block ids are small and evenly distributed over tasks. The result must be materialized before use.
    """
    chunk_index = expr(f"{id_col} % {2**_ROW_BITS} div {_BLOCK_ROWS}")
    with_ids = texts.withColumn(id_col, monotonically_increasing_id())
    return with_ids.withColumn(
        "block", chunk_index * n_partitions + spark_partition_id()
    )


def map_blocks(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the slices of each block, and add the ``block`` column to its output.

    ``texts`` must have non-null ``block`` and ``text`` columns. If a block spans several tasks,
    each of them calls ``func`` on its own part.
    """

    def process_partition(batches: Batches) -> Batches:
        for block, rows in group_batches_by_key(
            slice_batches(batches, "text"), "block"
        ):
            for result in func(batch.drop_columns("block") for batch in rows):
                yield result.add_column(0, "block", pa.repeat(block, len(result)))

    return texts.mapInArrow(process_partition, f"block bigint, {schema}")


def cogroup_blocks(
    texts: DataFrame,
    lookup_results: DataFrame,
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block's rows of ``lookup_results`` and an iterator of its text slices."""
    lookup_schema = to_arrow_schema(lookup_results.drop("block").schema.toNullable())

    def process_partition(batches: Batches) -> Batches:
        for _, rows in group_batches_by_key(batches, "block"):
            lookup_batches = []
            for is_text, parts in group_batches_by_key(rows, "is_text"):
                if not is_text:
                    lookup_batches = [
                        batch.select(lookup_schema.names) for batch in parts
                    ]
                    continue
                empty_batch = pa.RecordBatch.from_pylist([], lookup_schema)
                yield from func(
                    pa.concat_batches(lookup_batches or [empty_batch]),
                    _decompress_batches(parts),
                )

    compressed = map_blocks(texts, _compress_batches, "packed binary").withColumn(
        "is_text", lit(1)
    )
    combined = lookup_results.withColumn("is_text", lit(0)).unionByName(
        compressed, allowMissingColumns=True
    )
    return repartition_round_robin(combined, "block", "is_text").mapInArrow(
        process_partition, schema
    )


def repartition_round_robin(rows: DataFrame, group_col: str, *order: str) -> DataFrame:
    """Partition numbered groups round-robin, which is more even than hashing, and sort each partition."""
    n_partitions = _TASK_OVERSUBSCRIPTION * num_shuffle_partitions(rows.sparkSession)
    repartitioned = rows.repartitionById(
        n_partitions, pmod(group_col, lit(n_partitions)).cast("int")
    )
    return repartitioned.sortWithinPartitions(group_col, *order)


def _compress_batches(parts: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in parts:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write(batch)
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _decompress_batches(parts: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for compressed in chain.from_iterable(batch["packed"] for batch in parts):
        yield from pa.ipc.open_stream(compressed.as_py(), options=options)
