"""DataFrame schemas shared across the library.

A *matrix* has one row per stored cell, with 0-based, unique coordinates and a finite value. Missing
cells are implicitly 0, and explicit zeros are allowed. A *graph* is an adjacency matrix in which
``i`` is the source vertex of an edge and ``j`` is the target.

One DataFrame can hold multiple matrices. Functions that support this take ``by``, the grouping
columns that identify each matrix, and never combine rows from different groups.
"""

from collections.abc import Sequence

Keys = Sequence[str]
Shape = tuple[int, int]

MATRIX = "i bigint, j bigint, v double"
VECTOR = "i bigint, v double"
DENSE_ROWS = "i bigint, vals array<double>"
TILES = "bi bigint, bj bigint, n_rows int, n_cols int, vals array<double>"

DOCUMENTS = "id string, doc struct<row: bigint, col: bigint, val: double>"
DOCUMENT_REQUESTS = f"seq bigint, matrix string, {DOCUMENTS}"
WRITE_LOG = f"write_id bigint, matrix string, {MATRIX}, written_at timestamp"
EDGE_OBSERVATIONS = (
    "edge_id bigint, src bigint, dst bigint, weight double, seen_at timestamp"
)

LINES = "line_no bigint, line string"
FILE_LINES = f"file_name string, {LINES}"
GRAPH_LINES = f"graph_id bigint, {LINES}"
GRAPH_LIST = "graph_id bigint, file_name string, n_vertices bigint"
VERTEX_LABELS = "vertex_id bigint, category string"
