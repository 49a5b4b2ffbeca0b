"""Readers for collections of square matrices or graphs, stored as a manifest plus text lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, regexp_replace, substr, when

from gridloom import schemas
from gridloom.functions.parsing import parse_cell_lines
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize
from gridloom.sources.folders import absolute_path
from gridloom.sources.quarantine import quarantine_invalid_rows
from gridloom.sources.text import line_rejection_reason, read_numbered_lines


def read_graph_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet manifest ``(graph_id, file_name, n_vertices)``."""
    return spark.read.schema(schemas.GRAPH_LIST).parquet(path)


def load_listed_cells(
    graphs: DataFrame, path: str, line_format: str, quarantine_path: str
) -> DataFrame:
    """Read valid lines as ``(graph_id, line_no, i, j, v)`` and quarantine the rest.

    With ``line_format="text"``, ``path`` is the base directory for the file names in ``graphs``.
    With ``"parquet"`` it is a table ``(graph_id, line_no, line)``.
    """
    if line_format == "text":
        parsed_df = _parse_listed_files(graphs, path)
    elif line_format == "parquet":
        lines = graphs.sparkSession.read.schema(schemas.GRAPH_LINES).parquet(path)
        parsed_df = parse_cell_lines(lines)
    else:
        raise ValueError(
            f"line_format must be 'text' or 'parquet', got {line_format!r}"
        )
    enriched_df = _with_vertex_counts(parsed_df, graphs)
    materialized_df = materialize(
        enriched_df.withColumn(
            "line", when(_rejection_reason().isNotNull(), col("line"))
        )
    )
    return quarantine_invalid_rows(
        materialized_df, _rejection_reason(), quarantine_path
    ).select("graph_id", "line_no", "i", "j", "v")


def parse_listed_cells(lines: DataFrame, graphs: DataFrame) -> DataFrame:
    """Parse ``(graph_id, line_no, line)`` rows, keeping valid, in-bounds cells of listed graphs."""
    valid_df = _with_vertex_counts(parse_cell_lines(lines), graphs).filter(
        _rejection_reason().isNull()
    )
    return valid_df.select("graph_id", "line_no", "i", "j", "v")


def _parse_listed_files(graphs: DataFrame, base_dir: str) -> DataFrame:
    spark = graphs.sparkSession
    parsed_df = read_numbered_lines(
        spark, base_dir, parse_cell_lines, many_folders=True
    )
    abs_file_path = regexp_replace("file", "^[^:/]+:(//[^/]*)?", "")
    prefix = absolute_path(spark, base_dir).rstrip("/") + "/"
    file_lines_df = parsed_df.withColumns(
        {
            "file_name": substr(abs_file_path, lit(len(prefix) + 1)),
            "line_no": col("position"),
        }
    )
    return lookup_join(
        file_lines_df, graphs.select("file_name", "graph_id"), ["file_name"], "left"
    )


def _with_vertex_counts(parsed_df: DataFrame, graphs: DataFrame) -> DataFrame:
    return lookup_join(
        parsed_df, graphs.select("graph_id", "n_vertices"), ["graph_id"], "left"
    )


def _rejection_reason() -> Column:
    return when(isnull("n_vertices"), "unlisted_graph").otherwise(
        line_rejection_reason("n_vertices")
    )
