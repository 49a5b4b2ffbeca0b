"""Jobs for matrices and vectors stored in text files.

Unless a job states otherwise, duplicate cells are resolved by keeping the last line. Invalid lines
are quarantined with their file, position and text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from gridloom.functions.parsing import parse_cell_lines
from gridloom.graph.edges import adjacency
from gridloom.graph.shallow import is_shallow
from gridloom.operators.algebra import matmul, matrix_square, matvec, row_of_square
from gridloom.operators.cells import merge_duplicates
from gridloom.operators.documents import from_cell_documents, to_cell_documents
from gridloom.operators.profile import compare_matrices, tile_fullness
from gridloom.operators.tiles import DEFAULT_TILE_SIZE, PRODUCT_TILE_SIZE, block_matmul
from gridloom.plans.workspace import materialize
from gridloom.schemas import DOCUMENTS, LINES, Shape
from gridloom.sources import text
from gridloom.sources.folders import exists, replace_table, write_tables
from gridloom.sources.quarantine import quarantine_invalid_rows


def multiply_by_vector(
    spark: SparkSession,
    matrix_path: str,
    vector_path: str,
    output_path: str,
    quarantine_path: str,
    check_length: bool = False,
) -> DataFrame:
    """Multiply a matrix by a vector and write an ``(index, value)`` line for every row.

    Invalid vector lines are treated as 0, as are entries past the end of the vector. With
    ``check_length``, a size mismatch fails the job instead. The output directory must not exist.
    """
    if exists(spark, output_path):
        raise FileExistsError(f"the output folder {output_path} already exists")
    a, shape = _load_matrix(spark, matrix_path, f"{quarantine_path}/matrix")
    x = text.read_vector_text(spark, vector_path, f"{quarantine_path}/vector")
    text.write_vector_text(matvec(a, materialize(x), shape, check_length), output_path)
    return text.read_indexed_vector_text(spark, output_path)


def multiply_dense(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_path: str,
    quarantine_path: str,
    tile_size: int = PRODUCT_TILE_SIZE,
) -> DataFrame:
    """Multiply two dense matrices and write every cell of the product as sorted text.

    Mismatched inner dimensions are zero-padded. Existing output is overwritten.
    """
    a, (n_rows, a_inner) = _load_matrix(spark, left_path, f"{quarantine_path}/left")
    b, (b_inner, n_cols) = _load_matrix(spark, right_path, f"{quarantine_path}/right")
    inner_dim = max(a_inner, b_inner)
    product = block_matmul(a, b, (n_rows, inner_dim), (inner_dim, n_cols), tile_size)
    text.write_coo_text(materialize(product), output_path)
    return text.read_coo_text(spark, output_path)


def multiply_sparse_text(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    size: int,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Multiply two sparse text matrices into 1-based documents and profile all three matrices.

    Duplicate cells are summed. Lines with an index out of range for ``size`` are quarantined, and
    densities are fractions of ``size`` squared. Overwrites two tables in the output directory:
    ``documents``, which holds the product's non-zero cells, and ``report``. Returns ``report``.
    """
    if size < 0:
        raise ValueError(f"the matrix size must not be negative, got {size}")

    def load_operand(path: str, side: str) -> DataFrame:
        raw_cells = text.load_cells(spark, path, f"{quarantine_path}/{side}", size)
        return merge_duplicates(raw_cells, "sum")

    a = load_operand(left_path, "left")
    b = materialize(load_operand(right_path, "right"))
    write_tables(output_path, documents=to_cell_documents(matmul(a, b)))
    c = from_cell_documents(
        spark.read.schema(DOCUMENTS).parquet(f"{output_path}/documents")
    )
    report = compare_matrices(
        {name: (m, (size, size)) for name, m in zip("ABC", (a, b, c))}
    )
    write_tables(output_path, report=report)
    return spark.read.schema(report.schema).parquet(f"{output_path}/report")


def check_shallow_file(
    spark: SparkSession,
    edges_path: str,
    n_vertices: int,
    adjacency_path: str,
    square_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Check whether the graph in an edge file is shallow and write its A and A @ A as dense text.

    Returns the check result and a counterexample under both rules. Existing output is overwritten.
    """
    edges = materialize(
        adjacency(text.load_cells(spark, edges_path, quarantine_path, n_vertices))
    )
    shape = (n_vertices, n_vertices)
    text.write_dense_text(edges, shape, adjacency_path)
    text.write_dense_text(matrix_square(edges), shape, square_path)
    return is_shallow(edges, n_vertices)


def square_row_file(
    spark: SparkSession, matrix_path: str, size: int, row: int, quarantine_path: str
) -> DataFrame:
    """Return one full row of A @ A for a single matrix, without computing other rows."""
    raw_cells = text.load_cells(spark, matrix_path, quarantine_path, size)
    return row_of_square(
        merge_duplicates(raw_cells, "last", "line_no"), row, (size, size)
    )


def profile_tiles(
    spark: SparkSession,
    matrix_path: str,
    quarantine_path: str,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Report a matrix's line count and shape, and whether it and its tiles are fully populated.

    Invalid lines go to the ``matrix`` table in ``quarantine_path``; other tables there are kept.
    """
    lines, n_lines, shape = text.read_cell_lines(spark, matrix_path)
    cells = _deduplicate_valid_cells(lines, f"{quarantine_path}/matrix")
    max_i, max_j = (
        lit(length - 1 if length else None).cast("bigint") for length in shape
    )
    return tile_fullness(cells, shape, tile_size).select(
        lit(n_lines).cast("bigint").alias("n_lines"),
        max_i.alias("max_i"),
        max_j.alias("max_j"),
        (max_i == max_j).alias("is_square"),
        "*",
    )


def ingest_cells(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    quarantine_path: str,
    line_format: str = "text",
) -> DataFrame:
    """Parse ``row col value`` lines into a typed table and report the validity of every line.

    The input is text or, with ``line_format="parquet"``, a table ``(line_no, line)``. Duplicates
    and zeros are kept. Returns ``(line_no, is_valid, i, j, v)``, read back from the output and
    quarantine tables.
    """
    if line_format == "text":
        lines = text.read_numbered_lines(spark, lines_path, parse_cell_lines)
    elif line_format == "parquet":
        lines = materialize(
            parse_cell_lines(spark.read.schema(LINES).parquet(lines_path))
        )
    else:
        raise ValueError(
            f"line_format must be 'text' or 'parquet', got {line_format!r}"
        )
    cells = quarantine_invalid_rows(
        lines, text.line_rejection_reason(), quarantine_path
    ).select("line_no", "i", "j", "v")
    replace_table(cells, table_path)
    combined_df = spark.read.schema(cells.schema).parquet(table_path, quarantine_path)
    return combined_df.select(
        "line_no", isnotnull("v").alias("is_valid"), "i", "j", "v"
    )


def _load_matrix(
    spark: SparkSession, path: str, quarantine_path: str
) -> tuple[DataFrame, Shape]:
    lines, _, shape = text.read_cell_lines(spark, path)
    return _deduplicate_valid_cells(lines, quarantine_path), shape


def _deduplicate_valid_cells(lines: DataFrame, quarantine_path: str) -> DataFrame:
    valid_df = quarantine_invalid_rows(
        lines, text.line_rejection_reason(), quarantine_path
    )
    return merge_duplicates(valid_df, "last", "line_no")
