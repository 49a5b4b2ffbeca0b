"""Queries on cell documents and document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright

from gridloom.functions.numeric import coalesce_zero
from gridloom.jobs.documents import (
    compare_store,
    generate_random,
    load_store,
    multiply_sparse,
)
from gridloom.jobs.write_log import export_documents
from gridloom.operators import randomized
from gridloom.operators.documents import (
    check_documents,
    document_error_reason,
    flatten_documents,
)
from gridloom.queries import inputs

# Random matrices are sized to match ``vector_entries``, with about this many draws per row.
DRAWS_PER_ROW = 10
MIN_RANDOM_SIZE = 100
VALUE_RANGE = 10

VALID_DOCUMENTS_SQL = """
valid AS (
    SELECT seq, matrix, id, doc['row'] AS doc_row, doc['col'] AS doc_col, doc['val'] AS doc_val
    FROM cell_docs
    WHERE doc_row >= 1 AND doc_col >= 1 AND isfinite(doc_val) AND id = doc_row || '-' || doc_col
)"""


def sparse_product_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the product of document matrices ``a`` and ``b``, and return statistics for all three."""
    out_dir = inputs.output_folder(spark, output_dir)
    path = inputs.table_path(data_dir, "cell_docs")
    requests = inputs.table(spark, data_dir, "cell_docs")
    operands = requests.filter(
        col("matrix").isin("a", "b") & document_error_reason().isNull()
    )
    size = operands.agg(coalesce_zero(F.max(greatest("doc.row", "doc.col")))).first()[0]
    return multiply_sparse(
        spark, size, path, path, f"{out_dir}/product", f"{out_dir}/quarantine"
    )


DOCUMENT_PRODUCT_REPORT_SQL = f"""
WITH {VALID_DOCUMENTS_SQL},
operands AS (
    SELECT upper(matrix) AS matrix, doc_row AS i, doc_col AS j, arg_max(doc_val, seq) AS v
    FROM valid WHERE matrix IN ('a', 'b') GROUP BY ALL
),
cells AS (
    SELECT * FROM operands
    UNION ALL
    SELECT 'C', a.i, b.j, sum(a.v * b.v) FROM operands a JOIN operands b ON a.j = b.i
    WHERE a.matrix = 'A' AND b.matrix = 'B' GROUP BY a.i, b.j HAVING sum(a.v * b.v) <> 0
),
figures AS (
    SELECT matrix, count(v) AS stored, count(*) FILTER (v <> 0) AS nnz,
           sqrt(coalesce(sum(v * v), 0)) AS norm,
           (SELECT coalesce(max(greatest(i, j)), 0) FROM operands) AS n,
           (SELECT count(*) / 2 FROM operands) AS mean_stored
    FROM (VALUES ('A'), ('B'), ('C')) names (matrix) LEFT JOIN cells USING (matrix) GROUP BY matrix
)
SELECT matrix, n, stored, nnz, (n::HUGEINT * n - stored)::DECIMAL(38, 0) AS zero_count,
       stored / nullif(n::DOUBLE * n, 0) AS density, norm, mean_stored,
       mean_stored / nullif(n::DOUBLE * n, 0) AS pair_density
FROM figures
"""


def random_matrix_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a seeded random sparse matrix, sized to match ``vector_entries``, as documents."""
    out_dir = inputs.output_folder(spark, output_dir)
    size = _random_matrix_size(spark, data_dir)
    stored = generate_random(
        spark, out_dir, "random", size, DRAWS_PER_ROW / size, VALUE_RANGE, inputs.SEED
    )
    return flatten_documents(stored.select("id", "doc"))


def random_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the same matrix as ``random_matrix_job``, as 0-based cells, without storing it."""
    size = _random_matrix_size(spark, data_dir)
    density = DRAWS_PER_ROW / size
    return randomized.random_sparse_matrix(
        spark, size, density, VALUE_RANGE, inputs.SEED
    )


def cell_store_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk-load the document requests into a new sharded store, and read it back."""
    out_dir = inputs.output_folder(spark, output_dir)
    path = inputs.table_path(data_dir, "cell_docs")
    stored = load_store(spark, path, f"{out_dir}/store", f"{out_dir}/quarantine")
    return flatten_documents(stored.select("matrix", "id", "doc", "seq"))


LOADED_STORE_SQL = f"""
WITH {VALID_DOCUMENTS_SQL}
SELECT matrix, id, doc_row, doc_col, arg_max(doc_val, seq) AS doc_val, max(seq) AS seq
FROM valid WHERE doc_val <> 0 GROUP BY ALL
"""


def cell_store_update_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert requests in two runs split at the ``seq`` midpoint; return the second run's changes."""
    out_dir = inputs.output_folder(spark, output_dir)
    paths = inputs.table_path(data_dir, "cell_docs"), f"{out_dir}/store"
    midpoint = shiftright(F.min("seq"), 1) + shiftright(F.max("seq"), 1)
    cutoff_seq = (
        inputs.table(spark, data_dir, "cell_docs")
        .agg(coalesce_zero(midpoint))
        .first()[0]
    )
    load_store(
        spark, *paths, f"{out_dir}/quarantine/run=1", batches=1, last_seq=cutoff_seq
    )
    load_store(
        spark,
        *paths,
        f"{out_dir}/quarantine/run=2",
        keep_stored=True,
        first_seq=cutoff_seq + 1,
    )
    return compare_store(spark, f"{out_dir}/store")


STORE_CHANGES_SQL = f"""
WITH {VALID_DOCUMENTS_SQL},
cut AS (SELECT (min(seq) >> 1) + (max(seq) >> 1) AS last_seq FROM cell_docs)
SELECT matrix, id, arg_max(doc_val, seq) FILTER (seq <= last_seq) AS old_val,
       arg_max(doc_val, seq) AS new_val, if(old_val IS NULL, 'insert', 'update') AS change
FROM valid, cut WHERE doc_val <> 0 GROUP BY matrix, id HAVING old_val IS DISTINCT FROM new_val
"""


def to_cell_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each matrix's current cells as nested 1-based documents, and return them flattened."""
    out_dir = inputs.output_folder(spark, output_dir)
    log_path = inputs.table_path(data_dir, "matrix_cells")
    return flatten_documents(export_documents(spark, log_path, f"{out_dir}/documents"))


CELL_DOCUMENTS_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, (i + 1) || '-' || (j + 1) AS id, i + 1 AS doc_row, j + 1 AS doc_col, v AS doc_val
FROM cells
"""


def from_cell_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the requests, converting the valid ones to 0-based cells."""
    return check_documents(inputs.table(spark, data_dir, "cell_docs")).distinct()


CHECKED_DOCUMENTS_SQL = f"""
WITH {VALID_DOCUMENTS_SQL}
SELECT DISTINCT seq, d.matrix,
       CASE WHEN valid.id IS NOT NULL THEN 'ok'
            WHEN doc['row'] >= 1 AND doc['col'] >= 1 AND isfinite(doc['val']) THEN 'bad_id'
            ELSE 'bad_body' END AS status,
       doc_row - 1 AS i, doc_col - 1 AS j, doc_val AS v
FROM (SELECT DISTINCT * FROM cell_docs) d LEFT JOIN valid USING (seq)
"""


def _random_matrix_size(spark: SparkSession, data_dir: str) -> int:
    return max(MIN_RANDOM_SIZE, inputs.table(spark, data_dir, "vector_entries").count())
