"""Arithmetic expressions that return the same results with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
    when,
)

Operand = Column | str | int | float

# Magnitudes between 1/_SAFE_MAGNITUDE and _SAFE_MAGNITUDE can be squared without overflow or
# underflow. Others are scaled into range by _RESCALE_FACTOR, a power of two, so no precision is lost.
_SAFE_MAGNITUDE = 2.0**450
_RESCALE_FACTOR = 2.0**600


def as_column(operand: Operand) -> Column:
    """Convert an operand to a Column, treating strings as column names and numbers as literals."""
    return col(operand) if isinstance(operand, str) else lit(operand)


def is_finite(value: Operand) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(as_column(value)) < math.inf


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Divide integers, truncating towards zero. Exact over the entire 64-bit range."""
    return call_function("div", as_column(dividend), as_column(divisor))


def bit_mask(position: Operand) -> Column:
    """Return a 64-bit integer with only the bit at ``position`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), as_column(position).cast("int")
    )


def to_wide_decimal(count: Operand) -> Column:
    """Cast a count to ``decimal(38,0)`` so that multiplying rows by columns cannot overflow."""
    return as_column(count).cast("decimal(38,0)")


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def coalesce_zero(value: Operand) -> Column:
    """Replace null with a 0 of the same type."""
    return coalesce(as_column(value), lit(0))


def truncate_to_long(value: Operand) -> Column:
    """Truncate a double towards zero, returning null if the result does not fit in 64 bits."""
    value = as_column(value)
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def euclidean_norm(value: Operand) -> Column:
    """Aggregate the L2 norm of a column, returning 0 if there are no values.

    Runs in a single pass and stays accurate for values whose squares would overflow or underflow.
    """
    value = as_column(value)
    max_abs = F.max(F.abs(value))

    def scaled_norm(factor: float) -> Column:
        scaled = value * factor
        return sqrt(F.sum(scaled * scaled)) / factor

    return coalesce_zero(
        when(max_abs > _SAFE_MAGNITUDE, scaled_norm(1 / _RESCALE_FACTOR))
        .when(max_abs < 1 / _SAFE_MAGNITUDE, scaled_norm(_RESCALE_FACTOR))
        .otherwise(scaled_norm(1.0))
    )
