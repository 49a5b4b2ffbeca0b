"""Parquet tables that are hash-partitioned into a fixed number of shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StringType

from gridloom import schemas
from gridloom.schemas import Keys
from gridloom.sources.folders import partition_label, replacing


def with_shard(df: DataFrame, key_cols: Keys, shards: int) -> DataFrame:
    """Add a ``shard`` column by hashing ``key_cols``, so it is deterministic across runs."""
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    return df.withColumn("shard", pmod(xxhash64(*key_cols), lit(shards)).cast("int"))


def partitioned_writer(
    df: DataFrame, partition_cols: Keys, in_place: Sequence[DataFrame] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_cols``. Large partitions are split across tasks.

    A string column ``x`` stays in the data files, and its directories are named
    ``x_folder=<label>``. ``in_place`` holds additional DataFrames that are already clustered by the
    partition columns and are written without a shuffle.
    """
    is_string = {
        name: isinstance(df.schema[name].dataType, StringType)
        for name in partition_cols
    }
    labels = {
        f"{c}_folder" if is_string[c] else c: partition_label(df, c)
        for c in partition_cols
    }
    if partition_cols:
        df = df.withColumns(labels).hint("rebalance", *labels)
    for clustered_df in in_place:
        df = df.unionByName(clustered_df.withColumns(labels))
    return df.write.partitionBy(*labels)


def write_matrix_table(cells: DataFrame, path: str, shards: int, by: Keys = ()) -> None:
    """Write each matrix in ``shards`` shards, overwriting the table at ``path``.

    The shard key includes both coordinates, so a skewed row or column is spread across all shards.
    """
    sharded_df = with_shard(cells.select(*by, "i", "j", "v"), ["i", "j"], shards)
    with replacing(cells.sparkSession, path) as staging_path:
        partitioned_writer(sharded_df, [*by, "shard"]).parquet(staging_path)


def read_matrix_table(spark: SparkSession, path: str, by: Keys = ()) -> DataFrame:
    """Read a sharded table as ``(*by, i, j, v, shard)``, with the ``by`` columns as strings."""
    schema = ", ".join(
        [schemas.MATRIX, *(f"`{name}` string" for name in by), "shard int"]
    )
    return spark.read.schema(schema).parquet(path).select(*by, "i", "j", "v", "shard")
