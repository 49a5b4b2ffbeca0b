"""Estimate the size of a DataFrame on disk and in memory."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gridloom.functions.numeric import coalesce_zero
from gridloom.plans.workspace import computing_session

_WORD_BYTES = 8
_VARIABLE_WIDTH_TYPES = ArrayType | BinaryType | MapType | StringType | StructType
# Spark's broadcast threshold is meant for file sizes. Decoded data may exceed it by this factor.
_MAX_DECODED_FACTOR = 2

_fits_broadcast_cache: WeakKeyDictionary[DataFrame, dict[int, bool]] = (
    WeakKeyDictionary()
)


def planned_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on compressed file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the input files. Streams and other sources count as 0."""
    if df.isStreaming:
        return 0
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(n) for n in range(leaves.size()))
    sizes = (
        s.stats().sizeInBytes() for s in sources if s.nodeName() == "LogicalRelation"
    )
    return sum(
        size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()
    )


def decoded_bytes(df: DataFrame) -> int:
    """Run a job to measure the in-memory size of a DataFrame's values."""
    total = F.sum(_value_bytes(col("row"), df.schema))
    return df.select(struct("*").alias("row")).agg(coalesce_zero(total)).first()[0]


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return _broadcast_limit(df) >= 0 and planned_bytes(df) <= _broadcast_limit(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated small and decodes to at most twice the broadcast threshold.

    Repetitive values can compress 1000x, so the decoded size is measured and the result is cached
    per DataFrame. The scan runs in a single task and stops once it has more rows than could fit.
    """
    if not is_estimated_small(df):
        return False
    limit = _MAX_DECODED_FACTOR * _broadcast_limit(df)
    cache = _fits_broadcast_cache.setdefault(df, {})
    if limit not in cache:
        cache[limit] = (
            decoded_bytes(df.coalesce(1).limit(limit // _WORD_BYTES + 1)) <= limit
        )
    return cache[limit]


def _broadcast_limit(df: DataFrame) -> int:
    return computing_session(df)._jconf.autoBroadcastJoinThreshold()


def _value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return word_bytes + coalesce_zero(octet_length(value))
        case StructType():
            return sum(
                (
                    _value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        case MapType():
            key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
            return key_bytes + _value_bytes(
                map_values(value), ArrayType(data_type.valueType)
            )
        case ArrayType(elementType=element_type) if isinstance(
            element_type, _VARIABLE_WIDTH_TYPES
        ):
            return coalesce_zero(
                aggregate(
                    value,
                    word_bytes,
                    lambda acc, x: acc + _value_bytes(x, element_type),
                )
            )
        case ArrayType():
            return word_bytes * (1 + coalesce_zero(array_size(value)))
    return word_bytes
