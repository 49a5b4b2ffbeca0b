"""Jobs for matrices stored as 1-based cell documents."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from gridloom.functions.numeric import coalesce_zero, safe_divide
from gridloom.operators.algebra import matmul
from gridloom.operators.cells import merge_duplicates
from gridloom.operators.documents import (
    document_changes,
    document_error_reason,
    from_cell_documents,
    to_cell_documents,
)
from gridloom.operators.profile import compare_matrices
from gridloom.operators.randomized import random_draws
from gridloom.plans.workspace import materialize_measured
from gridloom.sources.document_store import (
    DEFAULT_SHARDS,
    DocumentStore,
    read_documents,
)
from gridloom.sources.quarantine import quarantine_invalid_rows


def multiply_sparse(
    spark: SparkSession,
    size: int,
    left_path: str,
    right_path: str,
    output_path: str,
    quarantine_path: str,
    left_name: str = "a",
    right_name: str = "b",
    product_name: str = "c",
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Multiply two sparse square matrices into a document store and profile all three matrices.

    Each operand is read by name from a store or a request table, keeping the latest request per id.
    Documents that are invalid or have an index greater than ``size`` are quarantined.
    """
    if size is None or size < 0:
        raise ValueError("the matrix size is required, and must not be negative")
    a, a_count = _load_operand(
        spark, left_path, left_name, size, f"{quarantine_path}/left"
    )
    b, b_count = _load_operand(
        spark, right_path, right_name, size, f"{quarantine_path}/right"
    )
    store = DocumentStore(spark, output_path, shards)
    metadata_cols = {"matrix": lit(product_name), "seq": lit(0).cast("bigint")}
    store.replace(to_cell_documents(matmul(a, b)).withColumns(metadata_cols))

    shape = (size, size)
    c = from_cell_documents(store.read())
    report = compare_matrices({"A": (a, shape), "B": (b, shape), "C": (c, shape)})
    mean_stored = (a_count + b_count) / 2
    return report.select(
        "matrix",
        lit(size).cast("bigint").alias("n"),
        *report.drop("matrix").columns,
        lit(mean_stored).alias("mean_stored"),
        safe_divide(mean_stored, float(size**2)).alias("pair_density"),
    )


def generate_random(
    spark: SparkSession,
    stores_path: str,
    name: str,
    size: int,
    density: float,
    value_range: int,
    seed: int,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Write a random sparse square matrix to the store ``name``, overwriting any existing data."""
    if not name or "/" in name or name in (".", ".."):
        raise ValueError(f"{name!r} cannot be the name of a store")
    random_cells = random_draws(spark, size, density, value_range, seed)
    store = DocumentStore(spark, f"{stores_path}/{name}", shards)
    store.replace(to_cell_documents(random_cells).withColumn("matrix", lit(name)))
    return store.read()


def load_store(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    quarantine_path: str,
    shards: int = DEFAULT_SHARDS,
    batches: int = 2,
    keep_stored: bool = False,
    first_seq: int = -(2**63),
    last_seq: int = 2**63 - 1,
) -> DataFrame:
    """Bulk-load document requests into a new store, upserting in batches.

    Each batch covers a ``seq`` range, so it scans only that part of a sorted table. The new store
    replaces an existing one only after the load completes. With ``keep_stored``, the requests are
    upserted into the existing store instead, so a growing table can be loaded incrementally in
    ranges from ``first_seq`` to ``last_seq``.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    requests = read_documents(spark, requests_path).filter(
        col("seq").between(first_seq, last_seq)
    )
    min_seq, max_seq = requests.agg(
        coalesce_zero(F.min("seq")), coalesce_zero(F.max("seq"))
    ).first()
    valid_df = quarantine_invalid_rows(
        requests, document_error_reason(), quarantine_path
    )
    store = DocumentStore(spark, store_path, shards)
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * n // batches for n in range(batches + 1)
    ]
    load = store.upsert if keep_stored else store.replace
    load(
        *(
            valid_df.filter(col("seq").between(start, stop - 1))
            for start, stop in pairwise(bounds)
        )
    )
    return store.read()


def compare_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the documents inserted, updated or deleted by a store's latest load."""
    store = DocumentStore(spark, store_path)
    return document_changes(_read_previous_documents(store), store.read())


def restore_store(
    spark: SparkSession, store_path: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Roll back a store's latest load. The rollback counts as a load, so it can be undone too."""
    store = DocumentStore(spark, store_path, shards)
    store.replace(_read_previous_documents(store))
    return store.read()


def _read_previous_documents(store: DocumentStore) -> DataFrame:
    if (previous := store.previous()) is None:
        raise ValueError("the store has replaced no earlier one that is still kept")
    return previous.read()


def _load_operand(
    spark: SparkSession, path: str, name: str, size: int, quarantine_path: str
) -> tuple[DataFrame, int]:
    requests = read_documents(spark, path, name)
    is_out_of_range = greatest("doc.row", "doc.col") > size
    error_reason = coalesce(
        document_error_reason(), when(is_out_of_range, "out_of_range")
    )
    writes = from_cell_documents(
        quarantine_invalid_rows(requests, error_reason, quarantine_path)
    )
    cells, metrics = materialize_measured(
        merge_duplicates(writes, "last", "seq"), n=count("*")
    )
    return cells, metrics["n"]
