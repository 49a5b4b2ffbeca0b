"""Skew-aware equi-joins.

Each join first checks whether one side is small enough to broadcast once decoded. Otherwise, a job
estimates the row count per key, and the most skewed keys are salted to spread them across tasks.
The estimates only affect the plan: the result is the same as that of a plain join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from gridloom import settings
from gridloom.functions.draws import random_fraction
from gridloom.functions.numeric import coalesce_zero
from gridloom.plans.sizes import fits_broadcast, is_estimated_small, planned_bytes
from gridloom.schemas import Keys

# Splits are hash-partitioned, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 4
# Approximate number of rows sampled per split to estimate the row count of each key.
_SAMPLES_PER_SPLIT = 32
# A cluster with dynamic allocation may report very few cores at startup.
_MIN_TASKS = 8


class KeySplit:
    """A salting plan with the number of splits for each skewed key. Other keys have one split.

    Keys are identified by hash; a collision is harmless and just salts both keys. If given,
    ``at_most`` caps each row's split count, and may be keyed on different columns.
    """

    def __init__(
        self,
        on: Keys,
        split_counts: Mapping[int, int],
        name: str = "_piece",
        at_most: "KeySplit | None" = None,
    ):
        self._on = on
        self._name = name
        self._at_most = at_most
        self._hashes = defaultdict(list)
        for key_hash, count in split_counts.items():
            if count > 1:
                self._hashes[count].append(key_hash)

    @property
    def columns(self) -> list[str]:
        """The salt column to append to the join key, or an empty list if no key is salted."""
        return [self._name] if self._hashes else []

    def deal(self, rows: DataFrame, colocate_by: Keys = ()) -> DataFrame:
        """Assign each row a salt; rows with the same key and ``colocate_by`` values share one."""
        if not self._hashes:
            return rows
        salt_hash = xxhash64(*colocate_by) if colocate_by else _row_hash(rows)
        return rows.withColumn(self._name, pmod(salt_hash, self._piece_count()))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        if not self._hashes:
            return rows
        salts = sequence(lit(0).cast("bigint"), self._piece_count() - 1)
        return rows.withColumn(self._name, explode(salts))

    def _piece_count(self) -> Column:
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self._on)})"
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {count}L"
            for count, hashes in self._hashes.items()
        )
        count = expr(f"CASE {cases} ELSE 1L END")
        return least(count, self._at_most._piece_count()) if self._at_most else count


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    n_rows: int | None = None,
    bounds: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``n_rows``, if known, to
    skip skew detection for small inputs.

    Skew detection recomputes ``rows`` unless cheaper DataFrames are passed as ``bounds``. Each must
    contain a subset of the join key columns, and its row count for any values of those columns must
    be an upper bound on the row count of every matching key in ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    if how == "inner" and fits_broadcast(rows):
        return broadcast(rows).join(table, list(on))
    split = (
        _split_by_bounds(bounds, on) if bounds else split_skewed_keys(rows, on, n_rows)
    )
    replicated = split.copy(table)
    if is_estimated_small(table) or (how == "inner" and is_estimated_small(rows)):
        # Force a sort-merge join, or Spark would still broadcast based on the compressed size.
        replicated = replicated.hint("merge")
    return (
        split.deal(rows)
        .join(replicated, [*on, *split.columns], how)
        .drop(*split.columns)
    )


def pair_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a many-to-many inner join, such as the one in a sparse matrix product.

    The cost of a key is the product of its two row counts, which adaptive query execution (AQE)
    cannot infer from input sizes. Skewed keys are salted in two dimensions: each side gets its own
    salt and is replicated across the other side's salts, so each pair is joined exactly once.
    """
    if fits_broadcast(right):
        return _repartition_for_join(left, right, on).join(broadcast(right), list(on))
    if planned_bytes(left) < planned_bytes(right) and fits_broadcast(left):
        return broadcast(left).join(_repartition_for_join(right, left, on), list(on))

    left_split, right_split = _split_skewed_pairs(left, right, on)
    keys = [*on, *left_split.columns, *right_split.columns]
    n_partitions = num_shuffle_partitions(left.sparkSession)
    left = right_split.copy(left_split.deal(left)).repartition(n_partitions, *keys)
    right = left_split.copy(right_split.deal(right)).repartition(n_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop(
        *left_split.columns, *right_split.columns
    )


def split_skewed_keys(
    rows: DataFrame,
    on: Keys,
    n_rows: int | None = None,
    at_most: KeySplit | None = None,
) -> KeySplit:
    """Build a salting plan for the keys that have too many rows for one task.

    Only the largest keys, a few per task, are salted. Any other key is smaller than all of them,
    so it accounts for only a fraction of one task's load.
    """
    spark = rows.sparkSession
    rows_per_split = settings.LOOKUP_CHUNK_ROWS.get(spark)
    if n_rows is not None and n_rows <= rows_per_split:
        return KeySplit(on, {})
    max_splits = _SPLITS_PER_TASK * num_shuffle_partitions(spark)
    skewed_keys = (
        _keys_above(rows, on, rows_per_split).orderBy(desc("n")).take(max_splits)
    )
    # An extra split costs only one more copy of a lookup row, so split skewed keys aggressively.
    split_counts = {
        key: _SPLITS_PER_TASK * min(_num_splits(n, rows_per_split), max_splits)
        for key, n in skewed_keys
    }
    return KeySplit(on, split_counts, at_most=at_most)


def has_key_above(rows: DataFrame, on: Keys, n_rows: int) -> bool:
    """Estimate from a sample whether any key has more than ``n_rows`` rows."""
    return not _keys_above(rows, on, n_rows).isEmpty()


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(df: DataFrame) -> int:
    """Choose a partition count for rows that cost more to process than their size suggests.

    An explicit count stops AQE from coalescing the partitions. Small inputs get one per core.
    """
    spark = df.sparkSession
    if not is_estimated_small(df):
        return num_shuffle_partitions(spark)
    return min(
        num_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, _MIN_TASKS),
    )


def _repartition_for_join(
    streamed: DataFrame, build_side: DataFrame, on: Keys
) -> DataFrame:
    """Repartition the streamed side if it is small or a single row may have a high fan-out."""
    spark = streamed.sparkSession
    if is_estimated_small(streamed) or has_key_above(
        build_side, on, settings.PAIR_CHUNK_ROWS.get(spark)
    ):
        return streamed.repartition(
            choose_num_partitions(streamed), _row_hash(streamed)
        )
    return streamed


def _split_by_bounds(bounds: Sequence[DataFrame], on: Keys) -> KeySplit:
    """Split the keys that are skewed in every bound, stopping at the first bound without skew."""
    split = None
    for bound in bounds:
        split = split_skewed_keys(
            bound, [name for name in on if name in bound.columns], None, split
        )
        if not split.columns:
            break
    return split


def _keys_above(rows: DataFrame, on: Keys, n_rows: int) -> DataFrame:
    counts = (
        _sample_keys(rows, on, n_rows, "n").groupBy("key").agg(F.sum("n").alias("n"))
    )
    return counts.filter(col("n") > n_rows)


def _split_skewed_pairs(
    left: DataFrame, right: DataFrame, on: Keys
) -> tuple[KeySplit, KeySplit]:
    spark = left.sparkSession
    rows_per_split = settings.PAIR_CHUNK_ROWS.get(spark)
    max_splits = _SPLITS_PER_TASK * num_shuffle_partitions(spark)
    samples = _sample_keys(left, on, rows_per_split, "n_left").unionByName(
        _sample_keys(right, on, rows_per_split, "n_right"), allowMissingColumns=True
    )
    counts = samples.groupBy("key").agg(
        *(coalesce_zero(F.sum(c)).alias(c) for c in ("n_left", "n_right"))
    )
    join_cost = (col("n_left") + 1.0) * (col("n_right") + 1.0)
    skewed_keys = counts.filter(greatest("n_left", "n_right") > rows_per_split)

    left_splits, right_splits = {}, {}
    for key_hash, n_left, n_right in skewed_keys.orderBy(join_cost.desc()).take(
        max_splits
    ):
        size = rows_per_split
        while _num_splits(n_left, size) * _num_splits(n_right, size) > max_splits:
            size *= 2
        left_splits[key_hash], right_splits[key_hash] = _num_splits(
            n_left, size
        ), _num_splits(n_right, size)
    return KeySplit(on, left_splits, "_left_piece"), KeySplit(
        on, right_splits, "_right_piece"
    )


def _sample_keys(
    rows: DataFrame, on: Keys, rows_per_split: int, weight_col: str
) -> DataFrame:
    """Sample rows and return their hashed ``key``, with the inverse sampling rate in ``weight_col``.

    Sampling is a filter on the rows' own columns. Spark pushes it below an aggregation on those
    columns, so sampling a deduplicated DataFrame does not repeat the full shuffle.
    """
    inverse_rate = max(1, rows_per_split // _SAMPLES_PER_SPLIT)
    sampled = rows.filter(
        random_fraction(0, "probe", _row_hash(rows)) * inverse_rate < 1
    )
    return sampled.select(
        xxhash64(*on).alias("key"), lit(inverse_rate).alias(weight_col)
    )


def _num_splits(n_rows: int, rows_per_split: int) -> int:
    """Return the smallest power-of-two split count with at most ``rows_per_split`` rows each."""
    return 1 << (max(n_rows - 1, 0) // rows_per_split).bit_length()


def _row_hash(rows: DataFrame) -> Column:
    # A retried task must send each row to the same partition. Floating-point sums can differ in
    # their last bit between runs, so only integer and string columns are hashed.
    exact_cols = (
        f.name for f in rows.schema if isinstance(f.dataType, IntegralType | StringType)
    )
    return xxhash64(*exact_cols)
