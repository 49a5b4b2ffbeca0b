"""Helpers for reading, running and replaying file streams."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridloom import settings
from gridloom.plans.joins import choose_num_partitions
from gridloom.plans.ranking import keep_highest
from gridloom.plans.workspace import new_temp_path, create_local_frame
from gridloom.schemas import Keys
from gridloom.sources.folders import exists, replace_table
from gridloom.sources.versioned import VersionedTable

DEFAULT_FILES_PER_BATCH = 1000

_REPLAY_ROWS_PER_FILE = 2_000_000
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Without a watermark, state is never evicted, so store it in RocksDB rather than on the heap.
_STATE_STORE_OPTIONS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
}


@contextmanager
def replay(
    spark: SparkSession, table_path: str, schema: str, batches: int
) -> Iterator[tuple[str, int]]:
    """Prepare a Parquet table for replay as a stream of about ``batches`` micro-batches.

    Yields the source directory and the number of files per batch. A table with enough files is read
    in place; otherwise its rows are copied, unchanged and in order, to smaller files. For streams
    started inside the context, the number of state partitions is based on the table's size.
    """
    table = spark.read.schema(schema).parquet(table_path)
    n_files = len(table.inputFiles())
    if n_files < max(batches, 2):
        rows_per_file = min(
            math.ceil(table.count() / (2 * batches)), _REPLAY_ROWS_PER_FILE
        )
        table_path = new_temp_path(spark, "replay")
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(table_path)
        n_files = len(spark.read.schema(schema).parquet(table_path).inputFiles())
    with settings.overriding(
        spark, {"spark.sql.shuffle.partitions": choose_num_partitions(table)}
    ):
        yield table_path, max(1, math.ceil(n_files / batches))


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips a file whose timestamp is a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], output_path: str
) -> None:
    """Pass each available micro-batch and its id to ``process_batch``, which must be idempotent.

    The checkpoint is stored under ``output_path`` so that it stays with the output tables.
    """
    with settings.overriding(stream.sparkSession, _STATE_STORE_OPTIONS):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{output_path}/progress")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def open_result_table(
    spark: SparkSession, output_path: str, schema: str, keys: Keys
) -> VersionedTable:
    """Open a job's result table, which keeps the row from the latest ``batch`` for each key."""
    merge = partial(keep_highest, keys=keys, order_by="batch")
    return VersionedTable(
        spark, f"{output_path}/result", f"{schema}, batch bigint", merge
    )


def upsert_batch(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert a batch's changed rows into a table returned by ``open_result_table``."""
    table.upsert(_stamped(rows, batch_id), batch_id)


def summarize_deduplicated(
    stream: DataFrame,
    id_column: str,
    aggregate: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    """Deduplicate a stream by ``id_column`` and aggregate it into the Parquet table ``result``.

    Seen ids are tracked in Spark's state store. Each batch writes a partial aggregate of its new
    rows under ``batches``, and any unmerged partials are merged into ``result`` at the end of the
    run. ``aggregate`` must therefore return the same columns as the stream, excluding the id.
    """
    spark = stream.sparkSession
    deduplicated = stream.dropDuplicates([id_column]).drop(id_column)
    schema = f"{deduplicated.schema.toNullable().toDDL()}, batch bigint"

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        replace_table(aggregate(rows), f"{output_path}/batches/batch={batch_id}")

    def read_or_empty(name: str) -> DataFrame:
        if not exists(spark, f"{output_path}/{name}"):
            return create_local_frame(spark, [], schema)
        return spark.read.schema(schema).parquet(f"{output_path}/{name}")

    process_available_batches(deduplicated, process_batch, output_path)
    # Every result row carries the id of the last merged batch.
    (last_merged_id,) = read_or_empty("result").select("batch").first() or (-1,)
    pending = read_or_empty("batches").filter(col("batch") > last_merged_id)
    if (last_pending_id := pending.agg(F.max("batch")).first()[0]) is not None:
        summary = aggregate(read_or_empty("result").union(pending))
        replace_table(_stamped(summary, last_pending_id), f"{output_path}/result")
    return read_or_empty("result").drop("batch")


def upsert_stream(updates: DataFrame, output_path: str, keys: Keys) -> DataFrame:
    """Upsert all available output of a stateful stream into a result table and return its rows."""
    schema = updates.schema.toNullable().toDDL()
    table = open_result_table(updates.sparkSession, output_path, schema, keys)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # Already committed before a restart, but the batch must still run to update the state.
            rows.write.format("noop").mode("append").save()
        else:
            upsert_batch(table, rows, batch_id)

    process_available_batches(updates, process_batch, output_path)
    return table.read().drop("batch")


def deduplicate_within_batches(
    stream: DataFrame, keys: Keys, order_by: str
) -> DataFrame:
    """Keep only the row with the highest ``order_by`` per key in each Arrow batch of each task.

    Python stateful operators have no partial aggregation and shuffle every input row. This map-side
    deduplication takes its place, so that a hot key does not overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(order_by)
            indexed_keys = pa.table(ordered.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            last_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "max")]
            )
            yield ordered.take(last_indices["_at_max"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)


def _stamped(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch", lit(batch_id).cast("bigint"))
