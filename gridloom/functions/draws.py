"""Deterministic random numbers generated by hashing a seed and a row key.

Unlike ``rand``, the values do not depend on partitioning or task retries, so a job that loses an
executor recomputes exactly the same values. ``stream`` identifies an independent random sequence.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def random_bits(seed: int, stream: str, *key: Column | str) -> Column:
    """Return 64 random bits per key."""
    return xxhash64(lit(f"{seed}:{stream}"), *key)


def random_integer(seed: int, stream: str, stop: int, *key: Column | str) -> Column:
    """Return a uniform random integer in [0, stop) per key."""
    return pmod(random_bits(seed, stream, *key), lit(stop))


def random_fraction(seed: int, stream: str, *key: Column | str) -> Column:
    """Return a uniform random double in [0, 1) per key."""
    return shiftrightunsigned(random_bits(seed, stream, *key), 11) / 2.0**53


def random_array(
    seed: int, width: int, key: Column | str, low: float, high: float
) -> Column:
    """Return an array of ``width`` uniform random doubles in [low, high) per key."""
    return transform(
        sequence(lit(1), lit(width)),
        lambda position: low
        + (high - low) * random_fraction(seed, "array", position, key),
    )
