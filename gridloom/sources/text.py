"""Read and write matrices and vectors as plain text.

A path is either a single file or a directory whose files are concatenated in name order. LF is the
only line separator. The line formats are defined in ``gridloom.functions.parsing``. Spark cannot
read files whose names start with ``_`` or ``.``, so such a file fails the job unless it is a known
marker file.
"""

import re
from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from gridloom.functions import parsing
from gridloom.functions.numeric import Operand, as_column, coalesce_zero
from gridloom.operators.cells import dense_segments, segment_value
from gridloom.plans.grids import segment_columns
from gridloom.plans.joins import lookup_join, choose_num_partitions
from gridloom.plans.workspace import materialize, materialize_measured
from gridloom.schemas import Keys, Shape
from gridloom.sources.folders import (
    partition_label,
    glob_paths,
    replacing,
    unescape_path,
)
from gridloom.sources.quarantine import quarantine_invalid_rows

# Spark pads part numbers to five digits; more files than this would not sort by name.
_MAX_SORTED_FILES = 100_000
# Hidden marker and metadata entries that writers leave next to the data and are safe to ignore.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_names|_index|_replaced|_draft-.*|\..*\.crc|\.spark-staging-.*|\.DS_Store"
)
# Broadcast the offsets table (three numbers per input split) up to this many splits.
_BROADCAST_SPLITS = 2**20


class CellLines(NamedTuple):
    """Numbered lines, the total line count, and the matrix shape inferred from the valid lines."""

    lines: DataFrame
    n_lines: int
    shape: Shape


def read_coo_text(spark: SparkSession, path: str, index_base: int = 0) -> DataFrame:
    """Read ``row col value`` lines as cells in one lazy pass. An invalid line fails the job.

    Duplicate coordinates are kept. Use ``load_cells`` to quarantine invalid lines instead.
    """
    cells = parsing.parse_cell_lines(_scan(spark, path).select("line"))
    is_valid = least("i", "j") >= index_base
    return _require_valid_lines(cells, is_valid, "cell").select(
        (col("i") - index_base).alias("i"), (col("j") - index_base).alias("j"), "v"
    )


def load_cells(
    spark: SparkSession, path: str, quarantine_path: str, size: int | None = None
) -> DataFrame:
    """Read cell lines as ``(line_no, i, j, v)``, quarantining invalid or out-of-range lines."""
    lines = read_numbered_lines(spark, path, parsing.parse_cell_lines)
    return quarantine_invalid_rows(
        lines, line_rejection_reason(size), quarantine_path
    ).select("line_no", "i", "j", "v")


def read_vector_text(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a vector ``(i, v)``, using the line number as the index.

    An invalid line keeps its index and has a null value, so later entries do not shift.
    """
    lines = read_numbered_lines(spark, path, parsing.parse_vector_lines)
    if quarantine_path is not None:
        quarantine_invalid_rows(lines, line_rejection_reason(), quarantine_path)
    return lines.select(col("line_no").alias("i"), "v")


def read_indexed_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``(index, value)`` lines written by ``write_vector_text``."""
    entries = _scan(spark, path).select(
        "line",
        parsing.extract_number(parsing.INDEXED_VECTOR_LINE_PATTERN, 1, "bigint").alias(
            "i"
        ),
        parsing.extract_number(parsing.INDEXED_VECTOR_LINE_PATTERN, 2, "double").alias(
            "v"
        ),
    )
    is_valid = col("i").isNotNull() & col("v").isNotNull()
    return _require_valid_lines(entries, is_valid, "vector").select("i", "v")


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame],
    many_folders: bool = False,
) -> DataFrame:
    """Parse each line once and add its source file and line number.

    In addition to the parsed fields, each row has its ``file``, its 0-based ``position`` in that
    file and its 0-based ``line_no`` in the directory. ``line`` keeps the raw text of invalid lines
    only. With ``many_folders``, the path may contain several directories, each numbered separately.

    Each task numbers the lines of its own input splits, and a cumulative sum of per-split line
    counts gives the offsets. Up to about a million offsets are broadcast to avoid shuffling the
    lines. The parsed lines are materialized first, so the offset computation and the join see the
    same splits.
    """
    return _add_line_numbers(
        materialize(_read_parsed_lines(spark, path, parse)), path, many_folders
    )


def read_cell_lines(spark: SparkSession, path: str) -> CellLines:
    """Read cells like ``read_numbered_lines``, computing line count and shape in the same pass."""
    shape_aggs = {
        name: coalesce_zero(F.max(when(isnotnull("v"), col(name))) + 1) for name in "ij"
    }
    parsed_df, metrics = materialize_measured(
        _read_parsed_lines(spark, path, parsing.parse_cell_lines),
        n_lines=count("*"),
        **shape_aggs,
    )
    return CellLines(
        _add_line_numbers(parsed_df, path, False),
        metrics["n_lines"],
        (metrics["i"], metrics["j"]),
    )


def read_named_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``write_coo_text`` output partitioned by the string column ``name``.

    Returns ``(name, line_no, i, j, v)``.
    """
    lines = read_numbered_lines(
        spark, path, parsing.parse_cell_lines, many_folders=True
    )
    labelled_df = lines.withColumn(
        "label", regexp_extract("file", f"/{name}=([^/]*)/[^/]*$", 1)
    )
    names_df = spark.read.schema(f"`{name}` string").parquet(f"{path}/_names")
    joined_df = lookup_join(
        labelled_df,
        names_df.withColumn("label", partition_label(names_df, name)),
        ["label"],
    )
    return joined_df.select(name, "line_no", "i", "j", "v")


def line_rejection_reason(size: Operand | None = None) -> Column:
    """Return a parsed line's rejection reason, or null if it is valid with indices below ``size``."""
    reason = when(isnull("v"), "invalid_line")
    if size is None:
        return reason
    return reason.when(greatest("i", "j") >= as_column(size), "out_of_range")


def write_coo_text(cells: DataFrame, path: str, by: Keys = ()) -> None:
    """Write ``row col value`` lines in numeric row-major order, overwriting existing output.

    Output is partitioned by ``by``, with one directory per matrix. A large matrix spans multiple
    files, which are globally sorted when read in name order. Directories are named with short
    labels, so the ``_names`` lookup table next to them stores the original ``by`` values.
    """
    write_sorted_lines(cells, concat_ws(" ", "i", "j", "v"), ["i", "j", "v"], path, by)
    if by:
        labels = (partition_label(cells, name).alias(f"{name}_folder") for name in by)
        cells.select(*by).distinct().select(*by, *labels).write.parquet(
            f"{path}/_names"
        )


def write_dense_text(
    cells: DataFrame, shape: Shape | DataFrame, path: str, by: Keys = ()
) -> None:
    """Write the densified matrix as COO text. Zeros are filled in after the last shuffle."""
    segments = dense_segments(cells, shape, by)
    write_sorted_lines(
        segments, format_segment_lines(segment_value), ["i", "first"], path, by
    )


def format_segment_lines(value_at: Callable[[Column], Column]) -> Column:
    """Format a row segment as newline-separated ``row col value`` lines, using ``value_at(j)``."""
    lines = transform(segment_columns(), lambda j: concat_ws(" ", "i", j, value_at(j)))
    return array_join(lines, "\n")


def write_vector_text(vector: DataFrame, path: str) -> None:
    """Write one ``(index, value)`` line per entry, in any order. Fails if the path exists."""
    line = concat(lit("("), concat_ws(", ", "i", "v"), lit(")"))
    vector.select(line).write.mode("errorifexists").text(path)


def write_sorted_lines(
    rows: DataFrame, line: Column, order: Keys, path: str, by: Keys = ()
) -> None:
    """Write one line per row, sorted by ``order`` across files in name order.

    Nulls are written as blank lines.
    """
    num_partitions = min(choose_num_partitions(rows), _MAX_SORTED_FILES)
    labelled_df = rows.withColumns({name: partition_label(rows, name) for name in by})
    partitioned_df = labelled_df.repartitionByRange(num_partitions, *by, *order)
    lines = partitioned_df.sortWithinPartitions(*by, *order).select(
        *by, line.alias("line")
    )
    with replacing(rows.sparkSession, path) as staging_path:
        lines.write.partitionBy(*by).text(staging_path)


def _reject_hidden_files(spark: SparkSession, path: str) -> None:
    def is_hidden_data(file_path: str) -> bool:
        name = file_path.rpartition("/")[2]
        is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        return is_hidden and not _MARKER_FILE_PATTERN.fullmatch(name)

    dir_glob = path.rstrip("/")
    has_children = any(glob_paths(spark, f"{dir_glob}/*"))
    hidden_paths = [] if has_children else list(filter(is_hidden_data, [dir_glob]))
    while has_children and not hidden_paths:
        hidden_paths = list(
            islice(filter(is_hidden_data, glob_paths(spark, f"{dir_glob}/[_.]*")), 10)
        )
        dir_glob += "/*"
        has_children = any(glob_paths(spark, f"{dir_glob}/*"))
    if hidden_paths:
        raise ValueError(
            f"Spark cannot read names that start with _ or .; rename {hidden_paths}"
        )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    _reject_hidden_files(spark, path)
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
    )


def _read_parsed_lines(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    lines = _scan(spark, path).withColumn("serial", monotonically_increasing_id())
    return parse(lines).withColumn("line", when(isnull("v"), col("line")))


def _add_line_numbers(parsed_df: DataFrame, path: str, many_folders: bool) -> DataFrame:
    offsets_df, split_metrics = materialize_measured(
        _compute_split_offsets(parsed_df),
        count=count("*"),
        first=F.min("folder"),
        last=F.max("folder"),
    )
    if split_metrics["first"] != split_metrics["last"] and not many_folders:
        raise ValueError(
            f"{path} holds text in more than one folder, so it has no line order"
        )

    join_key = xxhash64("uri", "split").alias("key")
    keyed_df = parsed_df.withColumn("key", join_key)
    offsets_df = offsets_df.select(join_key, "to_position", "to_line_no")
    if split_metrics["count"] <= _BROADCAST_SPLITS:
        joined_df = keyed_df.join(broadcast(offsets_df), "key")
    else:
        joined_df = lookup_join(keyed_df, offsets_df, ["key"])
    return joined_df.select(
        unescape_path(col("uri")).alias("file"),
        (col("serial") + col("to_position")).alias("position"),
        (col("serial") + col("to_line_no")).alias("line_no"),
        *parsed_df.drop("uri", "split", "serial").columns,
    )


def _compute_split_offsets(parsed_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert ``serial`` to ``position`` and ``line_no``."""
    splits_df = (
        parsed_df.groupBy("uri", "split")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .withColumn("file", unescape_path(col("uri")))
        .withColumn("folder", regexp_replace("file", "/[^/]*$", ""))
    )

    def offset_within(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("file", "split")
        return F.sum("n_lines").over(window) - 1 - col("last_serial")

    return splits_df.withColumn("to_line_no", offset_within("folder")).withColumn(
        "to_position", offset_within("folder", "file")
    )


def _require_valid_lines(lines: DataFrame, is_valid: Column, kind: str) -> DataFrame:
    error_message = concat(lit(f"invalid {kind} line: "), "line")
    return lines.filter(when(is_valid, True).otherwise(raise_error(error_message)))
