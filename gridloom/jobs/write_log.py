"""Jobs for a Parquet write log ``(write_id, matrix, i, j, v, written_at)`` of named matrices."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridloom import schemas
from gridloom.operators.algebra import matmul
from gridloom.operators.cells import (
    cell_error_reason,
    current_cells,
    distinct_cells,
    drop_zeros,
    is_valid_cell,
)
from gridloom.operators.documents import to_cell_documents
from gridloom.operators.refresh import History, product_changes
from gridloom.plans.ranking import keep_highest
from gridloom.plans.workspace import materialize, tidy
from gridloom.sources.document_store import DEFAULT_SHARDS
from gridloom.sources.folders import replace_table
from gridloom.sources.quarantine import quarantine_invalid_rows
from gridloom.sources.sharded import read_matrix_table, write_matrix_table
from gridloom.sources.text import read_named_text, write_coo_text
from gridloom.sources.versioned import VersionedTable

_GROUP_KEYS = ["matrix"]

Operands = tuple[History, History]


class ProductTable:
    """Versioned table of a matrix product's non-zero cells, with support for upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark,
            path,
            f"{schemas.MATRIX}, version bigint",
            merge=lambda df: drop_zeros(keep_highest(df, ["i", "j"], "version")),
        )

    def replace(self, cells: DataFrame) -> None:
        """Overwrite the table with a full product."""
        self._table.replace(self._stamped(drop_zeros(cells)))

    def merge(self, changes: DataFrame) -> None:
        """Idempotently upsert each cell's ``new_v``. A value of 0 deletes the cell."""
        cells = changes.select("i", "j", col("new_v").alias("v"))
        self._table.upsert(self._stamped(cells), self._table.next_version())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current cells, optionally filtered to the distinct ``(i, j)`` in ``keys``."""
        return self._table.read(matching=keys, is_whole_key=True).drop("version")

    def _stamped(self, cells: DataFrame) -> DataFrame:
        return cells.withColumn(
            "version", lit(self._table.next_version()).cast("bigint")
        )


def compact_log(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    quarantine_path: str,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Overwrite a sharded table with each matrix's current non-zero cells."""
    writes = quarantine_invalid_rows(
        _read_log(spark, log_path), cell_error_reason(), quarantine_path
    )
    write_matrix_table(
        drop_zeros(current_cells(writes, _GROUP_KEYS)), table_path, shards, _GROUP_KEYS
    )
    return read_matrix_table(spark, table_path, _GROUP_KEYS)


def export_text(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Write each matrix's distinct valid triples to a directory of sorted text and read it back."""
    triples = distinct_cells(
        _read_log(spark, log_path).filter(is_valid_cell()), _GROUP_KEYS
    )
    write_coo_text(triples, output_path, _GROUP_KEYS)
    return read_named_text(spark, output_path, "matrix")


def export_documents(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Write each matrix's current cells, including zeros, as a table of 1-based documents."""
    documents = to_cell_documents(
        current_cells(_read_log(spark, log_path), _GROUP_KEYS)
    )
    replace_table(documents, output_path)
    return spark.read.schema(documents.schema).parquet(output_path)


def merge_operands(
    spark: SparkSession, log_path: str, left: str, right: str, cutoff: datetime
) -> Operands:
    """Materialize the pre-cutoff and current snapshots of two matrices, in one pass per matrix.

    Callers that run both ``store_product`` and ``refresh_product`` with this cutoff can pass the
    result to each as ``merged``, so that neither job rereads the log.
    """
    a, b = (_load_history(spark, log_path, name, cutoff) for name in (left, right))
    return a.merged(), b.merged()


@tidy
def store_product(
    spark: SparkSession,
    log_path: str,
    left: str,
    right: str,
    before: datetime,
    table_path: str,
    *,
    merged: Operands | None = None,
) -> DataFrame:
    """Store the product of two matrices, using only writes earlier than ``before``."""
    histories = merged or (
        _load_history(spark, log_path, name, before) for name in (left, right)
    )
    a, b = (history.version("old_v") for history in histories)
    table = ProductTable(spark, table_path)
    table.replace(matmul(a, b) if merged else matmul(materialize(a), materialize(b)))
    return table.read()


@tidy
def refresh_product(
    spark: SparkSession,
    log_path: str,
    left: str,
    right: str,
    since: datetime,
    table_path: str,
    *,
    merged: Operands | None = None,
) -> DataFrame:
    """Incrementally refresh a stored product with writes from ``since`` on; return the changes.

    Writes with a null timestamp are treated as new. Changes are computed against the stored table,
    so a rerun finds none. If the new writes are small enough to broadcast, only the affected rows
    and columns are materialized. Otherwise, both matrices are merged from the log once and reused.
    """
    a, b = merged or (
        _load_history(spark, log_path, name, since) for name in (left, right)
    )
    table = ProductTable(spark, table_path)
    changes = materialize(product_changes(a, b, table.read))
    table.merge(changes)
    return changes


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WRITE_LOG).parquet(path)


def _load_history(
    spark: SparkSession, log_path: str, name: str, cutoff: datetime
) -> History:
    """Load a matrix's pre-cutoff and current state. A timezone-naive cutoff is treated as UTC."""
    writes = _read_log(spark, log_path).filter(
        (col("matrix") == name) & is_valid_cell()
    )
    return History(writes, cutoff.replace(tzinfo=cutoff.tzinfo or UTC))
