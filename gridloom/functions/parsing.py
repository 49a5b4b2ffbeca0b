"""Regex patterns and parsers for the lines of matrix and vector text files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from gridloom.functions.numeric import is_finite

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INDEX_PATTERN = r"[0-9]{1,18}"
_WHITESPACE_PATTERN = r"[ \t\r]"

# Matches "row col value", ignoring any trailing fields.
CELL_LINE_PATTERN = rf"\A{_WHITESPACE_PATTERN}*({_INDEX_PATTERN}){_WHITESPACE_PATTERN}+({_INDEX_PATTERN}){_WHITESPACE_PATTERN}+({_NUMBER_PATTERN})(?:{_WHITESPACE_PATTERN}|\z)"
# Matches the common case: the same fields separated by single spaces, with nothing else.
_PLAIN_CELL_LINE_PATTERN = rf"\A{_INDEX_PATTERN} {_INDEX_PATTERN} {_NUMBER_PATTERN}\z"
# Captures the second space-separated token without closing brackets: "[ 0.5]", "7 0.5", "(7, 0.5)".
VECTOR_LINE_PATTERN = rf"\A[^ ]* ({_NUMBER_PATTERN})[\])]*(?: |\z)"
# Matches "(index, value)", the output format for vectors.
INDEXED_VECTOR_LINE_PATTERN = r"\A\(([0-9]+), ([^ ]+)\)\z"


def extract_number(pattern: str, group: int, data_type: str) -> Column:
    """Extract a capture group from the ``line`` column as a number, or null if there is no match."""
    return regexp_extract("line", pattern, group).try_cast(data_type)


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``i``, ``j`` and ``v``, all null if the line is invalid."""
    # Fast path: each extracted group needs its own regex match, so split plain lines on spaces.
    split_fields = struct(
        substring_index("line", " ", 1).cast("bigint").alias("i"),
        substring_index(substring_index("line", " ", 2), " ", -1)
        .cast("bigint")
        .alias("j"),
        substring_index("line", " ", -1).cast("double").alias("v"),
    )
    regex_fields = struct(
        extract_number(CELL_LINE_PATTERN, 1, "bigint").alias("i"),
        extract_number(CELL_LINE_PATTERN, 2, "bigint").alias("j"),
        extract_number(CELL_LINE_PATTERN, 3, "double").alias("v"),
    )
    cell = when(col("line").rlike(_PLAIN_CELL_LINE_PATTERN), split_fields).otherwise(
        regex_fields
    )
    return _with_parsed_fields(lines, cell, ["i", "j", "v"])


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``v``, which is null if the line is invalid."""
    return _with_parsed_fields(
        lines,
        struct(extract_number(VECTOR_LINE_PATTERN, 1, "double").alias("v")),
        ["v"],
    )


def _with_parsed_fields(
    lines: DataFrame, record: Column, fields: list[str]
) -> DataFrame:
    # The generator blocks predicate pushdown, so filters reuse the fields instead of re-parsing.
    parsed = lines.select("*", inline(array(record)))
    return parsed.withColumns(
        {name: when(is_finite("v"), col(name)) for name in fields}
    )
