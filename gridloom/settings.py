"""Tuning settings read from the Spark session config. They affect query plans, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden in the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Skew threshold for many-to-one joins: a join key with more rows is split across tasks.
LOOKUP_CHUNK_ROWS = Setting("spark.gridloom.lookup.pieceRows", 50_000)
# Skew threshold per side of a many-to-many join, where each pair of chunks yields a cross product.
PAIR_CHUNK_ROWS = Setting("spark.gridloom.pairs.pieceRows", 1_000)
# Target rows per task for high-cardinality aggregations (about as many groups as rows).
GROUP_TASK_ROWS = Setting("spark.gridloom.groups.taskRows", 500_000)
# Walks through a vertex whose in-degree and out-degree both exceed this are counted, not enumerated.
HUB_DEGREE = Setting("spark.gridloom.graph.hubDegree", 256)
# A listed graph with at most this many vertices is processed as a dense array in a single task.
DENSE_VERTICES = Setting("spark.gridloom.graph.denseVertices", 512)
# Small upserts skip compaction when the store's average file size exceeds this many bytes.
STORE_FILE_BYTES = Setting("spark.gridloom.store.fileBytes", 2**22)


@contextmanager
def overriding(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
