"""A sharded store of cell documents, keyed by matrix and id.

The store is a plain Parquet table partitioned by matrix and shard, so any tool can read it. Each
change is published as a full snapshot through ``gridloom.sources.folders.replacing``, so the
directory contains only the current documents, regardless of which process wrote them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from gridloom import schemas, settings
from gridloom.operators.documents import latest_documents
from gridloom.plans.sizes import fits_broadcast, planned_bytes
from gridloom.plans.workspace import materialize, scratch, create_local_frame
from gridloom.sources.folders import exists, partition_label, list_backups, replacing
from gridloom.sources.sharded import partitioned_writer, with_shard

DEFAULT_SHARDS = 8

_KEY_COLUMNS = ["matrix", "id"]
_REQUEST_COLUMNS = ["seq", "matrix", "id", "doc"]
_STORE_SCHEMA = f"{schemas.DOCUMENT_REQUESTS}, matrix_folder string, shard int"


class DocumentStore:
    """Stores valid requests ``(seq, matrix, id, doc)``, keeping the highest ``seq`` per key.

    Only non-zero values are stored. A request with the value 0 is skipped and leaves the existing
    document unchanged. Upserts are idempotent, and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = DEFAULT_SHARDS):
        self._spark = spark
        self._path = path
        self._shards = shards

    def replace(self, *batches: DataFrame) -> None:
        """Overwrite the store with the merged batches. On failure, the store is unchanged."""
        *earlier_batches, last_batch = batches or [self._no_requests()]
        with replacing(self._spark, self._path) as staging_path, _stage_batches(
            earlier_batches
        ) as staged:
            self._write(staging_path, _merge_upserts([*staged, last_batch]))

    def upsert(self, *batches: DataFrame) -> None:
        """Insert new documents, and update existing ones when a request has a higher ``seq``.

        Each call rewrites the store, so pass all available batches at once. If their keys are
        small enough to broadcast, only the matching documents are shuffled; the rest are copied
        without a shuffle. This adds one small file per shard. Once the average file size is small,
        all documents are merged, which compacts the store.
        """
        existing_df = self.read().select(_REQUEST_COLUMNS)
        batches = batches or [self._no_requests()]
        with replacing(self._spark, self._path) as staging_path, _stage_batches(
            batches
        ) as staged:
            keys_df = _union_batches(staged).select(_KEY_COLUMNS)
            if self._has_large_files() and fits_broadcast(keys_df):
                matched_df = existing_df.join(
                    broadcast(keys_df), _KEY_COLUMNS, "left_semi"
                )
                unmatched_df = existing_df.join(
                    broadcast(keys_df), _KEY_COLUMNS, "left_anti"
                )
                self._write(
                    staging_path, _merge_upserts([*staged, matched_df]), unmatched_df
                )
            else:
                self._write(staging_path, _merge_upserts([*staged, existing_df]))

    def read(self, matrix: str | None = None) -> DataFrame:
        """Read documents as ``(seq, matrix, id, doc, shard)``, optionally filtered by matrix."""
        if not exists(self._spark, self._path):
            return create_local_frame(self._spark, [], _STORE_SCHEMA).drop(
                "matrix_folder"
            )
        return _scan(self._spark, self._path, matrix).select(*_REQUEST_COLUMNS, "shard")

    def previous(self) -> "DocumentStore | None":
        """Return the previous version of the store, or ``None`` if no backup exists."""
        backups = list_backups(self._spark, self._path)
        return (
            DocumentStore(self._spark, backups[-1], self._shards) if backups else None
        )

    def _no_requests(self) -> DataFrame:
        return create_local_frame(self._spark, [], schemas.DOCUMENT_REQUESTS)

    def _has_large_files(self) -> bool:
        if not exists(self._spark, self._path):
            return False
        store_df = _scan(self._spark, self._path, None)
        min_avg_bytes = settings.STORE_FILE_BYTES.get(self._spark)
        return planned_bytes(store_df) > min_avg_bytes * len(store_df.inputFiles())

    def _write(self, path: str, documents: DataFrame, *in_place: DataFrame) -> None:
        sharded_df, *in_place_dfs = (
            with_shard(df, ["id"], self._shards) for df in (documents, *in_place)
        )
        partitioned_writer(
            sharded_df, ["matrix", "shard"], in_place=in_place_dfs
        ).parquet(path)


def read_documents(
    spark: SparkSession, path: str, matrix: str | None = None
) -> DataFrame:
    """Read ``(seq, matrix, id, doc)`` from a store or request table, optionally for one matrix."""
    return _scan(spark, path, matrix).select(_REQUEST_COLUMNS)


def _scan(spark: SparkSession, path: str, matrix: str | None) -> DataFrame:
    df = spark.read.schema(_STORE_SCHEMA).parquet(path)
    if matrix is None:
        return df
    matrix_df = df.withColumn("wanted", lit(matrix)).filter("matrix = wanted")
    # Request tables are not partitioned by matrix_folder, so the column is null for them.
    partition_col = col("matrix_folder")
    return matrix_df.filter(
        partition_col.isNull() | (partition_col == partition_label(matrix_df, "wanted"))
    )


@contextmanager
def _stage_batches(batches: Sequence[DataFrame]) -> Iterator[list[DataFrame]]:
    """Deduplicate the batches into a few temporary tables in the shared directory and yield them.

    Tables are merged using a binary-counter scheme, as in size-tiered compaction, so each document
    is rewritten O(log n) times for n batches.
    """
    with scratch() as temp_tables:
        try:
            staged: list[DataFrame] = []
            for batch_number, batch in enumerate(batches, 1):
                merge_start = batch_number.bit_count() - 1
                staged[merge_start:] = [
                    materialize(_merge_upserts([*staged[merge_start:], batch]))
                ]
                temp_tables.keep_only(*staged)
            yield staged
        finally:
            temp_tables.keep_only()


def _union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (batch.select(_REQUEST_COLUMNS) for batch in batches)
    )


def _merge_upserts(batches: Sequence[DataFrame]) -> DataFrame:
    return latest_documents(_union_batches(batches).filter(col("doc.val") != 0))
