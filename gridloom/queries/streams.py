"""Queries that replay a table through a streaming job in arrival order."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from gridloom.queries import inputs
from gridloom.streaming import cells, graphs, runner, tiles

REPLAY_BATCHES = 3


def stream_cell_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of writes and return the latest value of each cell."""
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "matrix_cells") as (path, files_per_batch):
        return cells.follow_cells(spark, path, out_dir, files_per_batch)


CURRENT_CELLS_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, i, j, arg_max(v, write_id) AS v, max(write_id) AS write_id FROM writes GROUP BY ALL
"""


def stream_matvec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the product of matrix ``a`` and the long vector as cell writes arrive."""
    vector_path = inputs.table_path(data_dir, "vector_entries")
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "matrix_cells") as (path, files_per_batch):
        return cells.follow_matvec(
            spark, path, vector_path, "a", out_dir, files_per_batch
        )


CURRENT_MATVEC_SQL = f"""
WITH {inputs.MATRICES_SQL}, {inputs.VECTOR_SQL}
SELECT a.i, coalesce(sum(a.v * x.v), 0) AS v, count(*) AS stored
FROM a LEFT JOIN x ON a.j = x.i GROUP BY ALL
"""


def stream_write_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly total, invalid and non-zero write counts and the L2 norm per matrix."""
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "matrix_cells") as (path, files_per_batch):
        return cells.follow_write_stats(spark, path, out_dir, files_per_batch)


HOURLY_WRITES_SQL = """
SELECT matrix, make_timestamp(floor(epoch(written_at) / 3600)::BIGINT * 3600000000) AS hour_start,
       count(*) AS n_writes, count(*) FILTER (valid_v IS NULL) AS n_invalid,
       count(*) FILTER (valid_v <> 0) AS nnz, sqrt(coalesce(sum(valid_v * valid_v), 0)) AS norm
FROM (
    SELECT DISTINCT *, if(i >= 0 AND j >= 0 AND isfinite(v), v, NULL) AS valid_v FROM matrix_cells
)
WHERE written_at IS NOT NULL GROUP BY ALL
"""


def stream_tile_fullness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the dense matrix's lines and report which 50x50 tiles are full."""
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "dense_lines") as (path, files_per_batch):
        return tiles.follow_tile_fullness(
            spark, path, out_dir, files_per_batch=files_per_batch
        )


TILE_STATES_SQL = f"""
WITH {inputs.DENSE_MATRIX_SQL}
SELECT i // 50 AS bi, j // 50 AS bj, count(*) AS stored, count(*) FILTER (v <> 0) AS nnz,
       nnz = 2500 AS is_full
FROM dense GROUP BY bi, bj
"""


def stream_shallow_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each listed graph is shallow as edges arrive, and from which line number."""
    graphs_path = inputs.table_path(data_dir, "graph_files")
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "graph_lines") as (path, files_per_batch):
        return graphs.follow_shallow_verdicts(
            spark, path, graphs_path, out_dir, files_per_batch
        )


SHALLOW_SINCE_SQL = f"""
WITH {inputs.LISTED_GRAPHS_SQL},
required AS (
    SELECT graph_id, i, j, min(first_line) AS since
    FROM listed_pairs LEFT JOIN listed_walks USING (graph_id, i, j)
    WHERE i <> j AND i + j <> n_vertices - 1 GROUP BY ALL
)
SELECT g.graph_id, (SELECT count(*) FROM listed e WHERE e.graph_id = g.graph_id) AS n_edges,
       count(i) = count(since) AS shallow, if(shallow, max(since), NULL) AS shallow_at
FROM graph_files g LEFT JOIN required USING (graph_id) GROUP BY g.graph_id
"""


def stream_adjacency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the large graph's adjacency table from a stream of edge observations."""
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "graph_edges") as (path, files_per_batch):
        return graphs.follow_adjacency(spark, path, out_dir, files_per_batch)


EDGE_OBSERVATIONS_SQL = """
SELECT src AS i, dst AS j, count(DISTINCT edge_id) AS n_sightings,
       make_timestamp(epoch_us(min(seen_at))) AS first_seen,
       make_timestamp(epoch_us(max(seen_at))) AS last_seen
FROM graph_edges WHERE src >= 0 AND dst >= 0 GROUP BY ALL
"""


def stream_two_hop_walks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find two-hop walks whose second edge is observed within one day after the first."""
    out_dir = inputs.output_folder(spark, output_dir)
    with _replay_table(spark, data_dir, "graph_edges") as (path, files_per_batch):
        return graphs.follow_two_hop_walks(
            spark, path, out_dir, files_per_batch=files_per_batch
        )


TEMPORAL_WALKS_SQL = """
WITH seen AS (
    SELECT DISTINCT edge_id, src, dst, epoch_us(seen_at) AS micros FROM graph_edges
    WHERE src >= 0 AND dst >= 0
)
SELECT p.edge_id AS first_id, q.edge_id AS second_id, p.src AS i, p.dst AS k, q.dst AS j
FROM seen p JOIN seen q ON p.dst = q.src WHERE q.micros - p.micros BETWEEN 1 AND 86400000000
"""


def _replay_table(
    spark: SparkSession, data_dir: str, table: str
) -> AbstractContextManager:
    path = inputs.table_path(data_dir, table)
    return runner.replay(spark, path, inputs.TABLES[table], REPLAY_BATCHES)
