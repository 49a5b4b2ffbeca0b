"""Text archives that pack many matrices into a few files, with an index for lookups.

Each matrix is split into *pieces* of bounded length; most fit in one. The lines of a piece are
stored contiguously, in row-major order, in a single part file. The Parquet table ``_index`` next to
the files holds ``(graph_id, piece, part, first_line, n_lines)``. The file count scales with the
number of lines rather than the number of matrices.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract

from gridloom.functions.numeric import integer_divide
from gridloom.functions.parsing import parse_cell_lines
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import create_local_frame
from gridloom.schemas import MATRIX
from gridloom.sources.folders import replacing
from gridloom.sources.text import read_numbered_lines

INDEX_SCHEMA = (
    "graph_id bigint, piece bigint, part int, first_line bigint, n_lines bigint"
)

_PIECE_LINES = 2**20
# Use more files to increase parallelism, as long as they average at least the minimum line count.
_MIN_FILE_LINES = 2**16
_MAX_FILE_LINES = 2**23


def write_archives(
    segments: DataFrame, n_lines: int, text_by_path: Mapping[str, Column]
) -> None:
    """Write one archive of the row segments per path and text column, overwriting existing output.

    ``n_lines`` is the approximate number of cells that the segments cover.
    """
    cores = segments.sparkSession.sparkContext.defaultParallelism
    n_files = max(
        1, min(cores, n_lines // _MIN_FILE_LINES), math.ceil(n_lines / _MAX_FILE_LINES)
    )
    piece = integer_divide(col("i") * col("width") + col("first"), _PIECE_LINES)
    part = pmod(F.hash("graph_id") + piece, lit(n_files)).cast("int")
    assigned = segments.withColumns({"piece": piece, "part": part})

    line_count = F.sum(col("last") - col("first") + 1).alias("n_lines")
    running_total = F.sum("n_lines").over(
        Window.partitionBy("part").orderBy("graph_id", "piece")
    )
    index = assigned.groupBy("graph_id", "piece", "part").agg(line_count)
    index = index.withColumn("first_line", running_total - col("n_lines"))

    ordered = assigned.repartitionById(n_files, "part").sortWithinPartitions(
        "graph_id", "i", "first"
    )
    for path, text in text_by_path.items():
        with replacing(segments.sparkSession, path) as staging_path:
            ordered.select(text).write.option("maxRecordsPerFile", 0).text(staging_path)
            index.write.parquet(f"{staging_path}/_index")
        index = read_index(segments.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index, which maps each matrix piece to its part file and line range."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/_index")


def read_archived_matrix(spark: SparkSession, path: str, graph_id: int) -> DataFrame:
    """Read the cells of one matrix in line order, scanning only the files that contain it."""
    pieces = read_index(spark, path).filter(col("graph_id") == graph_id)
    part_ids = [f"{part:05d}" for (part,) in pieces.select("part").distinct().collect()]
    if not part_ids:
        return create_local_frame(spark, [], MATRIX)
    lines = read_numbered_lines(
        spark, f"{path}/part-{{{','.join(part_ids)}}}-*", parse_cell_lines
    )
    part = regexp_extract("file", r"/part-(\d+)-[^/]*$", 1).cast("int")
    joined = lookup_join(lines.withColumn("part", part), pieces, ["part"])
    is_in_piece = (col("position") - col("first_line")).between(0, col("n_lines") - 1)
    return joined.filter(is_in_piece).orderBy("piece", "position").select("i", "j", "v")
