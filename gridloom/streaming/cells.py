"""Streaming jobs over a log of cell writes ``(write_id, matrix, i, j, v, written_at)``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from gridloom import schemas
from gridloom.functions.numeric import euclidean_norm, is_finite, coalesce_zero
from gridloom.operators.algebra import sparse_matvec
from gridloom.operators.cells import cell_error_reason, is_valid_cell
from gridloom.plans.ranking import keep_highest
from gridloom.sources.quarantine import quarantine_invalid_rows
from gridloom.sources.versioned import KeyRanges, VersionedTable
from gridloom.streaming import runner

_ROWS_PER_RANGE = 2**16

_keep_latest_writes = partial(
    keep_highest, keys=["matrix", "i", "j"], order_by="write_id"
)


def follow_cells(
    spark: SparkSession,
    writes_path: str,
    output_path: str,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of the current cells ``(matrix, i, j, v, write_id)`` of every matrix.

    Each cell keeps the write with the highest id, regardless of arrival order. Invalid writes go to
    ``quarantine`` under the output path.
    """
    cell_table = _open_cell_table(spark, f"{output_path}/result")

    def process_batch(writes: DataFrame, batch_id: int) -> None:
        valid_writes = quarantine_invalid_rows(
            writes, cell_error_reason(), f"{output_path}/quarantine/batch={batch_id}"
        )
        cell_table.upsert(_keep_latest_writes(valid_writes), batch_id)

    stream = runner.read_stream(spark, writes_path, schemas.WRITE_LOG, files_per_batch)
    runner.process_available_batches(stream, process_batch, output_path)
    return cell_table.read()


def follow_matvec(
    spark: SparkSession,
    writes_path: str,
    vector_path: str,
    matrix: str,
    output_path: str,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the product ``(i, v, stored)`` of a changing matrix and a static Parquet vector.

    Each batch recomputes only the matrix rows it updated and reads only their partitions of the
    cell table. Rows are summed from scratch, so overwritten values leave no floating-point error.
    """
    x = spark.read.schema(schemas.VECTOR).parquet(vector_path).filter(is_finite("v"))
    cell_table = _open_cell_table(
        spark, f"{output_path}/cells", KeyRanges("i", _ROWS_PER_RANGE)
    )
    product_table = runner.open_result_table(
        spark, output_path, f"{schemas.VECTOR}, stored bigint", ["i"]
    )

    def process_batch(writes: DataFrame, batch_id: int) -> None:
        cell_table.upsert(_keep_latest_writes(writes), batch_id)
        updated_rows = cell_table.changes(batch_id).select("i").distinct()
        runner.upsert_batch(
            product_table,
            sparse_matvec(cell_table.read(batch_id, matching=updated_rows), x),
            batch_id,
        )

    stream = runner.read_stream(spark, writes_path, schemas.WRITE_LOG, files_per_batch)
    runner.process_available_batches(
        stream.filter((col("matrix") == matrix) & is_valid_cell()),
        process_batch,
        output_path,
    )
    return product_table.read().drop("batch")


def follow_write_stats(
    spark: SparkSession,
    writes_path: str,
    output_path: str,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain total, invalid and non-zero write counts and the value norm per matrix and UTC hour.

    Writes are deduplicated by ``write_id``. Writes with a null timestamp are dropped.
    """
    stream = runner.read_stream(spark, writes_path, schemas.WRITE_LOG, files_per_batch)
    micros = unix_micros("written_at")
    valid_value = when(is_valid_cell(), col("v"))
    write_metrics = stream.filter(isnotnull("written_at")).select(
        "write_id",
        "matrix",
        timestamp_micros(micros - pmod(micros, lit(3600 * 10**6))).alias("hour_start"),
        lit(1).cast("bigint").alias("n_writes"),
        valid_value.isNull().cast("bigint").alias("n_invalid"),
        (coalesce_zero(valid_value) != 0).cast("bigint").alias("nnz"),
        valid_value.alias("norm"),
    )
    return runner.summarize_deduplicated(
        write_metrics, "write_id", _aggregate_hourly_totals, output_path
    )


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("n_writes", "n_invalid", "nnz"))
    return rows.groupBy("matrix", "hour_start").agg(
        *counts, euclidean_norm("norm").alias("norm")
    )


def _open_cell_table(
    spark: SparkSession, path: str, ranges: KeyRanges | None = None
) -> VersionedTable:
    schema = f"matrix string, {schemas.MATRIX}, write_id bigint"
    return VersionedTable(spark, path, schema, _keep_latest_writes, ranges=ranges)
