"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles.

1. Deduplicate identical texts.
2. Compute the exact document frequency of each shingle over the whole corpus.
3. Compute each text's weighted MinHash signature and band it into LSH *buckets*.
4. Verify every bucket member against the bucket's first member, its *leader*. This resolves most
   buckets, regardless of size. If a bucket still spans several clusters, compare its members across
   those clusters in bounded *tiles*, which emit only the spanning edges of their matches. Pairs in
   which both texts have too much unique content to match, such as filled-in forms, can be skipped.

A shingle in ``df`` of ``n`` distinct texts has weight ``tf * (1 + log_n(n / df))``. Using base
``n`` makes weights comparable across corpus sizes, and the shared part of a text that was copied a
million times still has half the weight of the edits.
"""

import math
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridloom.llm import blocks
from gridloom.llm.buffers import (
    Batches,
    pack_binary,
    run_offsets,
    group_batches_by_key,
    unpack_binary,
)
from gridloom.llm.linking import min_connected_labels, relabel, spanning_edges
from gridloom.llm.tables import (
    CountedTable,
    attach,
    nest_row,
    coalesce_empty,
    store,
    store_with_count,
    store_with_metrics,
    unnest_row,
)
from gridloom.llm.weighted_minhash import (
    WeightedSampler,
    occurrence_keys,
    shingle_hashes,
    weighted_jaccard,
)
from gridloom.plans.joins import num_shuffle_partitions
from gridloom.plans.workspace import scratch, tidy

# Bytes of text per shingle-counting shard, or roughly a million shingles.
_SHARD_TEXT_BYTES = 2**23
# Number of slices whose counts a block pre-aggregates before the shuffle.
_SLICES_PER_COMBINE = 8
# A text's cost in a tile is its shingle count plus this overhead for its similarity matrix row.
_TEXT_OVERHEAD_BYTES = 512
# Allow for float32 rounding in the weights, so that a pair exactly at the threshold matches.
_FLOAT_TOLERANCE = 1e-7
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Configuration for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_width)**n_bands``:
    with the defaults, 6 in 100,000 at 0.8, and 3 in 10 million at 0.85. ``tile_shingles`` limits
    the size of each side of a tile and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_width: int = 6
    seed: int = 0
    tile_shingles: int = 2**19


@tidy
def duplicate_classes(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, its cluster's smallest id, per ``(doc_id, text)`` row.

    Matches are transitive. Identical texts always share a cluster, with null treated as the empty
    string; a text without words matches no other text. Duplicate rows are preserved. ``class_id``
    is null if all ids in the cluster are null. A long text is hashed in one piece, using about
    thirty times its size in memory. Other columns are ignored.
    """
    members = documents.select("doc_id", _text_digest().alias("digest"))
    return attach(members, _group_exact_duplicates(documents, rule), ["digest"]).select(
        "doc_id", "class_id"
    )


@tidy
def drop_near_duplicates(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unmodified, from each ``duplicate_classes`` cluster."""
    clusters = _group_exact_duplicates(documents, rule).rows
    canonical_keys = clusters.where("is_first").select(
        "digest", xxhash64("class_id").alias("doc")
    )
    rows = nest_row(documents, digest=_text_digest(), doc=xxhash64("doc_id"))
    canonical_rows = rows.join(
        canonical_keys.hint("merge"), ["digest", "doc"], "left_semi"
    )
    return unnest_row(canonical_rows.dropDuplicates(["digest", "doc"]))


def _text_digest() -> Column:
    """Return a 128-bit content hash of the ``text`` column."""
    return unhex(F.left(sha2(coalesce_empty("text"), 256), lit(32)))


def _group_exact_duplicates(documents: DataFrame, rule: MinHashConfig) -> CountedTable:
    """Cluster the distinct texts and return ``(digest, class_id, is_first)`` for each.

    ``is_first`` marks the canonical text of its cluster.
    """
    with scratch() as tables:
        distinct_texts = documents.groupBy(_text_digest().alias("digest")).agg(
            F.min("doc_id").alias("doc_id"), first(coalesce_empty("text")).alias("text")
        )
        n_partitions = num_shuffle_partitions(documents.sparkSession)
        partitioned = distinct_texts.repartition(n_partitions, "digest")
        texts, metrics = store_with_metrics(
            blocks.with_partition_blocks(
                partitioned.sortWithinPartitions("digest"), n_partitions, "node"
            ),
            n_texts=count("*"),
            n_bytes=F.sum(octet_length("text")),
        )
        nodes = store(texts.drop("text", "block"))
        texts = texts.select("block", "node", "text")
        frequencies = store(_document_frequencies(texts, metrics["n_bytes"] or 0, rule))
        sketches = store(
            _compute_sketches(texts, frequencies, metrics["n_texts"], rule)
        )
        tables.keep_only(nodes, sketches)

        members = store(_bucket_members(sketches))
        candidates = store_with_count(members.select("node").distinct())
        shingle_sets = store(
            attach(sketches.select("node", "keys", "weights"), candidates, ["node"])
        )
        tables.keep_only(nodes, members, shingle_sets)

    leader_labels = min_connected_labels(
        _verify_candidate_pairs(_leader_tiles(members, rule), shingle_sets, rule)
    )
    members = store(relabel(members.withColumn("label", col("node")), leader_labels))
    merged_labels = min_connected_labels(
        _verify_candidate_pairs(_cross_tiles(members, rule), shingle_sets, rule)
    )
    nodes = store(
        relabel(
            relabel(nodes.withColumn("label", col("node")), leader_labels),
            merged_labels,
        )
    )

    canonical = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
    clusters = nodes.groupBy("label").agg(
        canonical.alias("first"), count("*").alias("n_texts")
    )
    joined = attach(
        nodes, store_with_count(clusters.where(col("n_texts") > 1)), ["label"], "left"
    )
    return store_with_count(
        joined.select(
            "digest",
            coalesce("first.doc_id", "doc_id").alias("class_id"),
            (coalesce("first.digest", "digest") == col("digest")).alias("is_first"),
        )
    )


def _document_frequencies(
    texts: DataFrame, n_bytes: int, rule: MinHashConfig
) -> DataFrame:
    """Return each block's ``shingles`` that occur in multiple texts, with document ``counts``."""
    n_shards = max(
        2 * num_shuffle_partitions(texts.sparkSession), n_bytes // _SHARD_TEXT_BYTES
    )

    def pack_counts(
        key_name: str, keys: np.ndarray, shingles: np.ndarray, counts: np.ndarray
    ):
        offsets = run_offsets(keys)
        columns = [
            keys[offsets[:-1]],
            pack_binary(shingles, offsets),
            pack_binary(counts, offsets),
        ]
        return pa.record_batch(columns, [key_name, "shingles", "counts"])

    def count_locally(batches: Batches) -> Batches:
        sorted_batches = (_sorted_shingles(batch["text"], rule) for batch in batches)
        distinct_per_text = (
            shingles[run_starts[:-1]] for shingles, _, run_starts in sorted_batches
        )
        while chunk := list(islice(distinct_per_text, _SLICES_PER_COMBINE)):
            shingles, counts = np.unique(np.concatenate(chunk), return_counts=True)
            shards = ((shingles >> 32) * n_shards >> 32).astype(np.int64)
            yield pack_counts("shard", shards, shingles, counts.astype(np.float32))

    def merge_counts(batches: Batches) -> Batches:
        for _, shard_batches in group_batches_by_key(batches, "shard"):
            shard = pa.concat_batches(list(shard_batches))
            shingles, offsets = unpack_binary(shard["shingles"], np.uint64)
            codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
            totals = np.bincount(codes, unpack_binary(shard["counts"], np.float32)[0])[
                codes
            ]
            block_ids = np.repeat(shard["block"].to_numpy(), np.diff(offsets))
            shared_idx = np.flatnonzero(totals > 1)
            unique_idx = shared_idx[
                np.unique(
                    block_ids[shared_idx] << 32 | codes[shared_idx], return_index=True
                )[1]
            ]
            yield pack_counts(
                "block",
                block_ids[unique_idx],
                shingles[unique_idx],
                totals[unique_idx].astype(np.float32),
            )

    columns = "shingles binary, counts binary"
    partial_counts = blocks.map_blocks(texts, count_locally, f"shard bigint, {columns}")
    return blocks.repartition_round_robin(partial_counts, "shard").mapInArrow(
        merge_counts, f"block bigint, {columns}"
    )


def _sorted_shingles(texts: pa.Array, rule: MinHashConfig) -> tuple[np.ndarray, ...]:
    """Return the shingles sorted per text, the text offsets, and the offsets of equal-value runs."""
    shingles, offsets = shingle_hashes(texts, rule.shingle_words)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    return shingles, offsets, np.flatnonzero(is_run_start)


def _compute_sketches(
    texts: DataFrame, frequencies: DataFrame, n_texts: int, rule: MinHashConfig
) -> DataFrame:
    """Compute LSH ``buckets`` and a weighted set (``keys``, ``weights``) for each text with words.

    Matching texts differ by at most ``1 / threshold - 1`` times their shared weight. In at least
    one of the two, the shingles unique to that text therefore weigh at most half that amount.
    ``is_derivative`` flags the texts that can meet this bound.
    """
    sampler = WeightedSampler(rule.n_bands, rule.band_width, rule.seed)

    def sketch_block(block_frequencies: pa.RecordBatch, batches: Batches) -> Batches:
        shared_shingles = pd.Index(
            unpack_binary(block_frequencies["shingles"], np.uint64)[0]
        )
        # Shingles unique to one text get index -1, which selects the appended count of 1.
        counts = np.append(
            unpack_binary(block_frequencies["counts"], np.float32)[0], 1.0
        )
        idf_table = (2 - np.log(counts) / math.log(max(n_texts, 2))).astype(np.float32)
        for batch in batches:
            shingles, offsets, run_starts = _sorted_shingles(batch["text"], rule)
            nonempty_idx = np.flatnonzero(np.diff(offsets))
            offsets = np.append(offsets[nonempty_idx], offsets[-1])
            distinct, tf = shingles[run_starts[:-1]], np.diff(run_starts)
            idf_idx, spans = shared_shingles.get_indexer(distinct), np.searchsorted(
                run_starts, offsets
            )
            idf = idf_table[idf_idx]
            weights = idf * tf
            unique_weight, total = (
                np.add.reduceat(w, spans[:-1])
                for w in (weights * (idf_idx < 0), weights)
            )
            signatures = [
                sampler.samples(distinct[a:b], weights[a:b]) for a, b in pairwise(spans)
            ]
            buckets = sampler.bands(np.array(signatures, np.uint64))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(nonempty_idx),
                    "cost": np.diff(offsets) + _TEXT_OVERHEAD_BYTES,
                    "is_derivative": (total - unique_weight) / (total + unique_weight)
                    >= rule.threshold - _FLOAT_TOLERANCE,
                    "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                    "keys": pack_binary(occurrence_keys(shingles, run_starts), offsets),
                    "weights": pack_binary(np.repeat(idf, tf), offsets),
                }
            )

    schema = (
        "node bigint, cost bigint, is_derivative boolean, buckets array<bigint>, "
        "keys binary, weights binary"
    )
    return blocks.cogroup_blocks(texts, frequencies, sketch_block, schema)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, node, cost, is_derivative, leader)`` for buckets with multiple texts."""
    members = sketches.select(
        explode("buckets").alias("bucket"), "node", "cost", "is_derivative"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    return attach(
        members, store_with_count(buckets.where(col("n") > 1).drop("n")), ["bucket"]
    )


def _num_chunks(cost: Column, rule: MinHashConfig) -> Column:
    return ceil(cost / rule.tile_shingles)


def _leader_tiles(members: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Build tiles that compare each leader with the other members of the buckets it leads."""
    pairs = members.where(col("node") != col("leader")).select("leader", "node", "cost")
    pairs = store(pairs.distinct())
    leaders = store_with_count(
        pairs.groupBy("leader").agg(_num_chunks(F.sum("cost"), rule).alias("n"))
    )
    chunk_ids = explode(sequence(lit(0), col("n") - 1))
    left = leaders.rows.withColumn("piece", chunk_ids).withColumn("node", col("leader"))
    right = attach(pairs, leaders, ["leader"]).withColumn(
        "piece", pmod(xxhash64("node"), "n")
    )
    tile = xxhash64("leader", "piece").alias("tile")
    label = col("node").alias("label")
    return left.select(tile, lit(0).alias("side"), "node", label).union(
        right.select(tile, lit(1), "node", label)
    )


def _cross_tiles(members: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Build tiles for the pairs in each bucket that the leader pass left in different clusters.

    The right sides contain all of a bucket's non-leader texts. The left sides contain either the
    texts outside its largest cluster or the ``is_derivative`` texts, whichever cost less. Buckets
    with identical members are deduplicated, so they are compared only once.
    """
    members = members.where(col("node") != col("leader"))
    clusters = members.groupBy("bucket", "label").agg(
        F.sum("cost").alias("cost"),
        F.sum(col("cost") * col("is_derivative").cast("int")).alias("derivative"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    outside_cost = F.sum("cost") - F.max("cost")
    derivative_cost = F.sum("derivative")
    buckets = clusters.groupBy("bucket").agg(
        when(
            outside_cost < derivative_cost, F.max(struct("cost", "label"))["label"]
        ).alias("largest"),
        _num_chunks(least(outside_cost, derivative_cost), rule).alias("n_left"),
        _num_chunks(F.sum("cost"), rule).alias("n_right"),
        bit_xor("roster").alias("roster"),
    )
    unresolved = buckets.where(col("n_left") > 0).groupBy("roster")
    first_bucket = F.min(struct("bucket", "largest", "n_left", "n_right"))
    unresolved = unresolved.agg(first_bucket.alias("one"))
    members = attach(members, store_with_count(unresolved.select("one.*")), ["bucket"])

    def assign_tiles(
        rows: DataFrame, side_id: int, side: str, other_side: str
    ) -> DataFrame:
        chunked = rows.withColumn(side, pmod(xxhash64("node"), f"n_{side}"))
        replicated = chunked.withColumn(
            other_side, explode(sequence(lit(0), col(f"n_{other_side}") - 1))
        )
        tile = xxhash64("bucket", "left", "right").alias("tile")
        return replicated.select(tile, lit(side_id).alias("side"), "node", "label")

    left_members = members.where("coalesce(label <> largest, is_derivative)")
    return assign_tiles(left_members, 0, "left", "right").union(
        assign_tiles(members, 1, "right", "left")
    )


def _verify_candidate_pairs(
    tiles: DataFrame, shingle_sets: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return spanning edges ``(i, j)`` between the labels of the matching pairs in each tile."""

    def verify_tiles(batches: Batches) -> Batches:
        edges = []
        for _, tile_batches in group_batches_by_key(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            keys, offsets = unpack_binary(tile["keys"], np.uint32)
            weights, _ = unpack_binary(tile["weights"], np.float32)
            labels = tile["label"].to_numpy()
            n_left = (tile["side"].to_numpy() == 0).sum()
            similarity = weighted_jaccard(keys, weights, offsets, n_left)
            left, right = np.nonzero(similarity >= rule.threshold - _FLOAT_TOLERANCE)
            if len(left):
                edges.append(spanning_edges(labels, left, right + n_left))
            if len(edges) == _TILES_PER_BATCH:
                yield pa.record_batch(list(np.hstack(edges)), ["i", "j"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(np.hstack(edges)), ["i", "j"])

    joined = tiles.join(shingle_sets, "node").repartition(
        num_shuffle_partitions(shingle_sets.sparkSession), "tile"
    )
    verified_edges = joined.sortWithinPartitions("tile", "side").mapInArrow(
        verify_tiles, "i bigint, j bigint"
    )
    return verified_edges.distinct()
