"""Graph jobs for collections of edge files and for edge observations of a single large graph.

``graphs_path`` is a Parquet manifest ``(graph_id, file_name, n_vertices)``. ``lines_path`` is the
directory containing those files or, with ``line_format="parquet"``, a table
``(graph_id, line_no, line)``. Lines that are invalid, reference out-of-range vertices or belong to
graphs missing from the manifest are quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from gridloom import schemas
from gridloom.graph.edges import (
    adjacency,
    adjacency_shapes,
    undirected_adjacency,
    select_valid_edges,
    edge_quarantine_reason,
)
from gridloom.graph.partitioning import partition_vertices
from gridloom.graph.shallow import edge_value, squared_segments, verdicts_from_segments
from gridloom.operators.algebra import row_of_square
from gridloom.operators.cells import merge_duplicates, segment_value
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize, materialize_measured, tidy
from gridloom.sources.document_store import DEFAULT_SHARDS
from gridloom.sources.folders import replace_table, replacing
from gridloom.sources.graph_files import load_listed_cells, read_graph_list
from gridloom.sources.quarantine import quarantine_invalid_rows
from gridloom.sources.sharded import partitioned_writer
from gridloom.sources.text import format_segment_lines, write_sorted_lines
from gridloom.sources.text_archive import write_archives

_GROUP_KEYS = ["graph_id"]


@tidy
def check_shallow(
    spark: SparkSession,
    lines_path: str,
    graphs_path: str,
    adjacency_path: str,
    square_path: str,
    report_path: str,
    quarantine_path: str,
    line_format: str = "text",
    exempt_antidiagonal: bool = True,
) -> DataFrame:
    """Check each graph for two-hop reachability and write its A and A @ A as dense text.

    Multiple graphs share each text file, with an index that locates each graph's lines; see
    ``gridloom.sources.text_archive``. Each report line is either ``graph_id true`` or
    ``graph_id false i j``, where ``i j`` is a counterexample. All three outputs are overwritten.
    """
    graphs = read_graph_list(spark, graphs_path)
    raw_cells = load_listed_cells(graphs, lines_path, line_format, quarantine_path)
    edges = materialize(adjacency(raw_cells, by=_GROUP_KEYS))
    segments, metrics = materialize_measured(
        squared_segments(edges, graphs), n_cells=F.sum(col("last") - col("first") + 1)
    )
    lines_by_path = {
        adjacency_path: format_segment_lines(edge_value),
        square_path: format_segment_lines(segment_value),
    }
    write_archives(segments, metrics["n_cells"] or 0, lines_by_path)

    results = materialize(verdicts_from_segments(segments, graphs, exempt_antidiagonal))
    report_line = concat_ws(" ", "graph_id", "shallow", "witness_i", "witness_j")
    write_sorted_lines(results, report_line, _GROUP_KEYS, report_path)
    return results


def square_row(
    spark: SparkSession,
    lines_path: str,
    graphs_path: str,
    row: int,
    quarantine_path: str,
    line_format: str = "text",
) -> DataFrame:
    """Return one full row of A @ A for each matrix in the manifest, without computing other rows.

    Values are used as written, and duplicate cells are resolved by keeping the last line.
    """
    graphs = read_graph_list(spark, graphs_path)
    raw_cells = load_listed_cells(graphs, lines_path, line_format, quarantine_path)
    cells = merge_duplicates(raw_cells, "last", "line_no", _GROUP_KEYS)
    return row_of_square(cells, row, adjacency_shapes(graphs), _GROUP_KEYS)


def build_adjacency(
    spark: SparkSession, sightings_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Build the sparse 0/1 adjacency table of a directed graph from edge observations."""
    edges = _load_edges(spark, sightings_path, quarantine_path)
    replace_table(edges, output_path)
    return spark.read.schema(edges.schema).parquet(output_path)


@tidy
def partition_graph(
    spark: SparkSession,
    sightings_path: str,
    output_path: str,
    quarantine_path: str,
    shards: int = DEFAULT_SHARDS,
    slack_percent: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Partition a graph's symmetric adjacency matrix into balanced row shards with few cut edges.

    Multiplying by the stored matrix then needs few entries from other shards. Overwrites two tables
    in the output directory: ``cells``, partitioned by shard, and ``vertices``, which holds each
    vertex's shard, degree and cut edges. Returns ``vertices``.
    """
    edges = materialize(_load_edges(spark, sightings_path, quarantine_path))
    assignments = materialize(partition_vertices(edges, shards, slack_percent, seed))
    cells = lookup_join(
        undirected_adjacency(edges),
        assignments.selectExpr("vertex_id AS i", "shard"),
        ["i"],
    )
    with replacing(spark, f"{output_path}/cells") as staging_path:
        partitioned_writer(cells, ["shard"]).parquet(staging_path)
        replace_table(assignments, f"{output_path}/vertices")
    return spark.read.schema(assignments.schema).parquet(f"{output_path}/vertices")


def _load_edges(
    spark: SparkSession, sightings_path: str, quarantine_path: str
) -> DataFrame:
    observations = spark.read.schema(schemas.EDGE_OBSERVATIONS).parquet(sightings_path)
    return adjacency(
        select_valid_edges(
            quarantine_invalid_rows(
                observations, edge_quarantine_reason(), quarantine_path
            )
        )
    )
