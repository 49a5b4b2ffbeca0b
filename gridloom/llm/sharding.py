"""Build size-balanced shards that co-locate groups, using longest-processing-time scheduling.

Groups are assigned, largest first, to the least loaded shard. The heap-based scheduler needs only a
histogram of group sizes, which stays small: ``n`` bytes give fewer than ``sqrt(2 n)`` distinct
sizes. Tasks then number the groups within each size and look up their shards.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lead,
    lit,
    md5,
    octet_length,
    row_number,
    unhex,
    xxhash64,
)

from gridloom.llm.tables import (
    attach,
    nest_row,
    hash_range_bucket,
    coalesce_empty,
    store,
    store_with_count,
    with_prefix_sum,
    unnest_row,
)
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import tidy


def text_digest() -> Column:
    """Return the MD5 digest used to group identical texts. Null is treated as the empty string."""
    return unhex(md5(coalesce_empty("text")))


def text_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for a separator."""
    return octet_length(coalesce_empty("text")).cast("bigint") + 1


@tidy
def assign_shards(
    rows: DataFrame,
    n_shards: int,
    group: Column | None = None,
    size: Column | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous 0-based position within the shard.

    Rows with the same ``group`` (default: identical texts) share a shard. Per-shard totals of
    ``size`` (default: ``text_size``) differ by at most the size of the largest group. Slots are
    ordered by a hash of ``key`` and the row's index among its duplicates, so each shard is shuffled
    deterministically and duplicates are spread out. Null forms its own group and a null size counts
    as 0. Load ties go to the lowest shard id. Duplicate rows each get their own slot. Existing
    ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    spark = rows.sparkSession
    # Groups are identified by hash; a collision only puts two groups in the same shard.
    keyed_rows = nest_row(
        rows,
        group=xxhash64(text_digest() if group is None else group),
        size=coalesce((text_size() if size is None else size).cast("bigint"), lit(0)),
        draw=xxhash64(key),
    )
    total_size = F.sum("size").alias("size")
    key_stats = store(
        keyed_rows.groupBy("group", "draw").agg(
            total_size, F.count("*").alias("n_copies")
        )
    )
    groups = store(key_stats.groupBy("group").agg(total_size))
    bucket = hash_range_bucket(spark, col("group"))
    numbered = store_with_count(
        with_prefix_sum(groups, lit(1), "number", ["size"], bucket, ["group"])
    )
    range_index = F.size(F.filter("ends", lambda end: end <= col("number")))
    group_shards = lookup_join(
        numbered.rows, _plan_shards(groups, n_shards), ["size"], n_rows=numbered.n_rows
    )
    group_shards = store_with_count(
        group_shards.select("group", get("shards", range_index).alias("shard"))
    )

    copies = attach(key_stats, group_shards, ["group"]).selectExpr(
        "group", "draw", "shard", "explode(sequence(1L, n_copies)) AS copy"
    )
    copies = copies.withColumn("lot", xxhash64("draw", "copy"))
    bucket = hash_range_bucket(spark, col("lot"))
    slots = with_prefix_sum(copies, lit(1), "slot", ["shard"], bucket, ["lot", "group"])
    return unnest_row(_assign_slots(keyed_rows, slots), "shard", "slot")


def schedule(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[Counter[int]]:
    """Yield the number of groups per shard for each ``(size, count)``, given largest size first.

    The result is the same as assigning groups one at a time. The least loaded shards that are
    within one group of each other are filled round-robin until they catch up with the next shard,
    so whole rounds are assigned at once and the running time is independent of the counts.
    """
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in histogram:
        assigned: Counter[int] = Counter()
        while count:
            least_loaded = [heapq.heappop(heap)]
            load, shard = least_loaded[0]
            while heap and len(least_loaded) < count and heap[0] < (load + size, shard):
                least_loaded.append(heapq.heappop(heap))
            n_rounds = count // len(least_loaded)
            if heap and size > 0:
                n_rounds = min(
                    n_rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size)
                )
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + n_rounds * size, shard))
                assigned[shard] += n_rounds
            count -= n_rounds * len(least_loaded)
        yield assigned


def _assign_slots(keyed_rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign the n-th duplicate of a row the slot of its n-th ``copy``.

    A union followed by window functions shuffles the rows once. Numbering and then joining would
    shuffle them twice.
    """
    window = Window.partitionBy("group", "draw")
    combined = keyed_rows.unionByName(slots, allowMissingColumns=True)
    combined = combined.withColumn(
        "turn", coalesce("copy", row_number().over(window.orderBy("copy")))
    )
    assignment_cols = {
        name: lead(name).over(window.orderBy("turn", "copy"))
        for name in ("shard", "slot")
    }
    return combined.withColumns(assignment_cols).filter(isnull("copy"))


def _plan_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return, per group size, the target ``shards`` and where each one's group number range ends."""
    histogram = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    sizes, counts = (histogram[name].to_numpy() for name in ("size", "count"))
    capacity = np.minimum(counts, n_shards).sum()
    shards = np.empty(capacity, np.int32)
    ends = np.empty(capacity, np.int64)
    offsets = np.zeros(len(sizes) + 1, np.int32)
    for row, assigned in enumerate(
        schedule(zip(map(int, sizes), map(int, counts)), n_shards)
    ):
        offsets[row + 1] = offsets[row] + len(assigned)
        shards[offsets[row] : offsets[row + 1]] = list(assigned)
        ends[offsets[row] : offsets[row + 1]] = np.cumsum(list(assigned.values()))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[: offsets[-1]])
        for values in (shards, ends)
    )
    return groups.sparkSession.createDataFrame(
        pa.table([sizes, *list_arrays], ["size", "shards", "ends"])
    )
