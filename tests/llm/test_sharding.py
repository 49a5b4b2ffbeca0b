"""Test shard assignment against a greedy reference that assigns one group at a time."""

import heapq
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gridloom.llm import queries
from gridloom.llm.sharding import assign_shards, schedule
from tests.llm import corpora
from tests.llm.corpora import documents, make_table_df


def reference_shard_counts(sizes: list[int], n_shards: int) -> Counter:
    """Return the number of groups of each size assigned to each shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    group_counts = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        group_counts[size, shard] += 1
    return group_counts


def assert_valid_schedule(rows: list[tuple], n_shards: int) -> None:
    """Assert that ``(group, size, shard, slot)`` rows form a valid greedy shard assignment."""
    sizes, slots = Counter(), defaultdict(list)
    for group, size, shard, slot in rows:
        sizes[group, shard] += size
        slots[shard].append(slot)
    assert len(sizes) == len({group for group, _ in sizes})
    group_counts = Counter((size, shard) for (_, shard), size in sizes.items())
    assert group_counts == reference_shard_counts(list(sizes.values()), n_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@given(st.dictionaries(st.integers(0, 60), st.integers(1, 80)), st.integers(1, 7))
def test_bulk_schedule_matches_sequential_assignment(counts, n_shards):
    histogram = sorted(counts.items(), reverse=True)
    plans = zip(histogram, schedule(histogram, n_shards))
    group_counts = {
        (size, shard): n
        for (size, _), allocation in plans
        for shard, n in allocation.items()
    }
    assert group_counts == reference_shard_counts(
        list(Counter(counts).elements()), n_shards
    )


def test_schedule_scales_to_a_trillion_groups():
    plans = list(schedule([(10**13, 1), (100, 10**12)], 2))
    assert plans == [{0: 1}, {0: 45 * 10**10, 1: 55 * 10**10}]


def test_edge_case_rows(spark, nothing_is_small):
    texts = [
        None,
        "",
        "é" * 1_000_000,
        *["hot"] * 100,
        *(f"{n:03d}" for n in range(150)),
    ]
    docs_df = documents(spark, texts)
    docs_df = docs_df.union(docs_df.filter("doc_id = 200")).union(
        make_table_df(spark, "documents", [[None] * 5])
    )
    docs_df = corpora.with_clashing_columns(docs_df)
    sharded_df = assign_shards(docs_df, 4)
    encoded = (
        ((row.text or "").encode(), row.shard, row.slot) for row in sharded_df.collect()
    )
    rows = [(text, len(text) + 1, shard, slot) for text, shard, slot in encoded]
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert len(rows) == len(texts) + 2
    assert_valid_schedule(rows, 4)


def test_duplicate_rows_are_spread_within_their_shard(spark):
    docs_df = documents(spark, map(str, range(300)))
    slots = defaultdict(list)
    for row in assign_shards(docs_df.union(docs_df).union(docs_df), 2).collect():
        slots[row.doc_id, row.shard].append(row.slot)
    assert len(slots) == 300
    assert (
        sum(max(doc_slots) - min(doc_slots) for doc_slots in slots.values()) / 300
        > 0.4 * 450
    )


def test_custom_group_and_size_columns_and_empty_tables(spark):
    rows = [(n, "", None, [None, "a", "b"][n % 3], n if n else None) for n in range(9)]
    sharded_df = assign_shards(
        make_table_df(spark, "documents", rows), 2, col("source"), col("n_chars")
    )
    assert_valid_schedule(
        [(r.source, r.n_chars or 0, r.shard, r.slot) for r in sharded_df.collect()], 2
    )
    assert assign_shards(documents(spark, []), 16).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {
        r["doc_id"]: r["text"].encode()
        for r in corpora.read_table_rows(sample_dir, "documents")
    }
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert_valid_schedule(
        [(texts[r.doc_id], r.size, r.shard, r.slot) for r in rows], 16
    )
