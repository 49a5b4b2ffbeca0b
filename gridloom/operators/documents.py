"""Convert matrix cells to and from documents with a ``row-col`` id and a ``(row, col, val)`` body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, isnull, lit, max_by, struct, when

from gridloom.functions.numeric import is_finite


def to_cell_documents(cells: DataFrame, index_base: int = 1) -> DataFrame:
    """Replace ``i``, ``j`` and ``v`` with ``id`` and ``doc``, preserving other columns."""
    row = F.col("i") + index_base
    col = F.col("j") + index_base
    body = struct(row.alias("row"), col.alias("col"), F.col("v").alias("val"))
    return cells.withColumns({"id": _document_id(row, col), "doc": body}).drop(
        "i", "j", "v"
    )


def from_cell_documents(documents: DataFrame, index_base: int = 1) -> DataFrame:
    """Replace ``id`` and ``doc`` with 0-based ``i``, ``j`` and ``v``, preserving other columns."""
    fields = {
        "i": F.col("doc.row") - index_base,
        "j": F.col("doc.col") - index_base,
        "v": F.col("doc.val"),
    }
    return documents.withColumns(fields).drop("id", "doc")


def document_error_reason(index_base: int = 1) -> Column:
    """Return a document's validation error, or null if it is valid.

    The error is ``bad_body`` for an invalid body, or ``bad_id`` if the body is valid but the id
    does not match it.
    """
    row, col = F.col("doc.row"), F.col("doc.col")
    is_valid_body = (row >= index_base) & (col >= index_base) & is_finite("doc.val")
    id_error = when(~F.col("id").eqNullSafe(_document_id(row, col)), "bad_id")
    return when(is_valid_body, id_error).otherwise("bad_body")


def check_documents(documents: DataFrame, index_base: int = 1) -> DataFrame:
    """Validate documents and convert them to cells with a ``status`` column.

    ``i``, ``j`` and ``v`` are null unless the status is ``ok``.
    """
    with_status = documents.withColumn(
        "status", coalesce(document_error_reason(index_base), lit("ok"))
    )
    masked = with_status.withColumn("doc", when(F.col("status") == "ok", F.col("doc")))
    return from_cell_documents(masked, index_base)


def latest_documents(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests ``(seq, matrix, id, doc)`` to the highest ``seq`` per matrix and id."""
    latest_cells = (
        from_cell_documents(requests)
        .groupBy("matrix", "i", "j")
        .agg(F.max("seq").alias("seq"), max_by("v", "seq").alias("v"))
    )
    return to_cell_documents(latest_cells).select("seq", "matrix", "id", "doc")


def document_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(matrix, id, old_val, new_val, change)`` for each document whose value changed.

    ``change`` is ``insert``, ``update`` or ``delete``.
    """
    old_values, new_values = (
        documents.select("matrix", "id", F.col("doc.val").alias(name))
        for documents, name in ((old, "old_val"), (new, "new_val"))
    )
    change_type = when(isnull("old_val"), "insert").when(isnull("new_val"), "delete")
    changed = old_values.join(new_values, ["matrix", "id"], "full").filter(
        "NOT old_val <=> new_val"
    )
    return changed.withColumn("change", change_type.otherwise("update"))


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten ``doc`` into ``doc_row``, ``doc_col`` and ``doc_val``, preserving column order."""
    doc_index = documents.columns.index("doc")
    doc_fields = [
        F.col(f"doc.{field}").alias(f"doc_{field}") for field in ("row", "col", "val")
    ]
    return documents.select(
        *documents.columns[:doc_index], *doc_fields, *documents.columns[doc_index + 1 :]
    )


def _document_id(row: Column, col: Column) -> Column:
    return concat_ws("-", row, col)
