"""Cluster near-duplicate documents using SimHash fingerprints (Charikar, 2002) and BK-trees.

1. Documents are deduplicated by fingerprint.
2. The bits are split into blocks. Two fingerprints within the Hamming radius differ in at most that
   many blocks, so they match on some combination of the others. Each combination partitions the
   fingerprints into small *shards* by those bits, so every similar pair shares at least one shard.
3. Each shard is indexed as a BK-tree and joined to the fingerprints that probe it, using a
   broadcast join if the total node count is small enough and a shuffle join otherwise.

Near-duplicates can skew a shard. An oversized shard is split into *pieces* by bit parities. Each
differing bit flips one parity, so a piece only probes pieces whose ids are within the radius of its
own.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gridloom.functions.numeric import coalesce_zero
from gridloom.llm import bk_tree
from gridloom.llm.bk_tree import FINGERPRINT_BITS, NODE_DTYPE
from gridloom.llm.buffers import Batches, as_arrow_mapper, iter_rows
from gridloom.llm.linking import min_connected_labels, relabel, spanning_edges
from gridloom.llm.tables import (
    CountedTable,
    attach,
    coalesce_empty,
    repartition_if_small,
    store,
    store_with_count,
    store_with_metrics,
)
from gridloom.plans.joins import choose_num_partitions
from gridloom.plans.workspace import tidy

_SHINGLES_PER_BATCH = 2**15
_TREE_SCHEMA = "shard bigint, piece bigint, nearby array<bigint>, tree binary"


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters. Texts are linked if their fingerprints differ in at most ``radius`` bits.

    ``tree_nodes`` limits the size of a tree and of each batch of probes. It does not affect results.
    """

    radius: int = 3
    shingle_words: int = 3
    seed: int = 42
    tree_nodes: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.radius < FINGERPRINT_BITS:
            raise ValueError(
                f"radius must be from 0 to {FINGERPRINT_BITS - 1}, got {self.radius}"
            )
        if min(self.shingle_words, self.tree_nodes) < 1:
            raise ValueError("shingle_words and tree_nodes must be at least 1")


def compute_fingerprints(
    documents: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and the full text's 64-bit ``fingerprint`` per ``(doc_id, text)`` row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates; a tie leaves it unset. A text
    with too few words forms a single shingle, and a null or blank text has fingerprint 0.
    Tokenizing a long text takes about ten times its size in memory.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_simhash(text.as_buffer().to_pybytes(), rule) for text in texts
        )
        return pa.array(np.frombuffer(b"".join(hashes), "<i8"))

    texts = repartition_if_small(
        documents.select("doc_id", coalesce_empty("text").alias("text")), "doc_id"
    )
    return texts.select("doc_id", simhash_udf("text").alias("fingerprint"))


@tidy
def link_fingerprints(
    printed: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to each ``(doc_id, fingerprint)`` row.

    Links are transitive and the search is exact. Duplicate rows are preserved. ``component_id`` is
    null if every id in the component is null. A row with a null fingerprint forms a singleton
    component. Other columns are ignored.
    """
    printed = store(printed.select("doc_id", col("fingerprint").cast("bigint")))
    by_fingerprint = printed.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct = store_with_count(
        by_fingerprint.agg(F.min("doc_id").alias("id"), count("*").alias("n"))
    )
    min_labels = min_connected_labels(
        _find_similar_edges(_build_shard_trees(distinct, rule), rule)
    )
    labelled = store(
        relabel(distinct.rows.withColumn("label", col("fingerprint")), min_labels)
    )

    # Singleton components use the document's own id, so they are left out of the lookup table.
    components = labelled.groupBy("label").agg(
        F.min("id").alias("first"), F.sum("n").alias("size")
    )
    non_singletons = attach(
        labelled, store_with_count(components.filter("size > 1")), ["label"]
    )
    component_ids = store_with_count(non_singletons.select("fingerprint", "first"))
    joined = attach(printed, component_ids, ["fingerprint"], "left")
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def _compute_simhash(text: bytes, rule: SimHashConfig) -> bytes:
    words = text.lower().split()
    starts = range(min(rule.shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(rule.seed))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        n_set = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * n_set.astype(np.int64) - len(batch)
    return np.packbits(bit_votes > 0).tobytes()


def _agreement_masks(n_shards: int, radius: int) -> list[int]:
    """Return the fewest masks that can address all shards, with one avoiding any ``radius`` bits."""
    n_blocks = radius + 1
    while (
        n_blocks < FINGERPRINT_BITS
        and 2 ** (FINGERPRINT_BITS // n_blocks * (n_blocks - radius)) < n_shards
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first, FINGERPRINT_BITS, n_blocks))
        for first in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _xor_fold(n_bits: Column) -> Column:
    """XOR-fold the fingerprint to ``n_bits`` bits."""

    def xor_shifted(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftrightunsigned", col("fingerprint"), shift)
        )

    zero = lit(0).cast("bigint")
    folded = aggregate(
        sequence(lit(0), lit(FINGERPRINT_BITS - 1), n_bits), zero, xor_shifted
    )
    return pmod(folded, call_function("shiftleft", zero + 1, n_bits))


def _build_shard_trees(distinct: CountedTable, rule: SimHashConfig) -> CountedTable:
    """Return size-bounded BK-trees with the ``nearby`` pieces to probe, and the total node count."""
    # Target half a tree per shard, so random variation rarely causes an overflow.
    n_shards = max(1, math.ceil(2 * distinct.n_rows / rule.tree_nodes))
    shard_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_shards))
        + mask_index * n_shards
        for mask_index, mask in enumerate(_agreement_masks(n_shards, rule.radius))
    ]
    members = distinct.rows.select(
        explode(array(*shard_ids)).alias("shard"), "fingerprint"
    )
    n_bits = ceil(log2(2 * col("count") / rule.tree_nodes)).cast("int").alias("n_bits")
    oversized = members.groupBy("shard").count().filter(col("count") > rule.tree_nodes)
    members = attach(
        members, store_with_count(oversized.select("shard", n_bits)), ["shard"], "left"
    )
    piece = when(isnull("n_bits"), 0).otherwise(_xor_fold(col("n_bits"))).alias("piece")
    pieces = members.select(
        "shard", piece, coalesce_zero("n_bits").alias("n_bits"), "fingerprint"
    )

    def build_trees(batches: Batches) -> Iterator[tuple]:
        for (shard, piece, n_bits), rows in groupby(
            iter_rows(batches), key=lambda row: row[:3]
        ):
            bits = [1 << bit for bit in range(n_bits)]
            flips = (
                sum(flip)
                for n in range(rule.radius + 1)
                for flip in combinations(bits, n)
            )
            nearby = [piece ^ flip for flip in flips if piece ^ flip >= piece]
            while nodes := [row[3] for row in islice(rows, rule.tree_nodes)]:
                tree = bk_tree.build_tree(np.array(nodes, np.int64).view(np.uint64))
                yield shard, piece, nearby, tree.tobytes()

    partitioned = pieces.repartition(
        choose_num_partitions(distinct.rows), "shard", "piece"
    )
    trees, metrics = store_with_metrics(
        partitioned.sortWithinPartitions(*partitioned.columns).mapInArrow(
            as_arrow_mapper(build_trees, _TREE_SCHEMA), _TREE_SCHEMA
        ),
        n_bytes=coalesce_zero(F.sum(octet_length("tree"))),
    )
    return CountedTable(trees, metrics["n_bytes"] // NODE_DTYPE.itemsize)


def _find_similar_edges(trees: CountedTable, rule: SimHashConfig) -> DataFrame:
    """Return ``(i, j)`` edges between fingerprints: a spanning forest of each search's matches."""

    def search_trees(batches: Batches) -> Batches:
        for probe_bytes, tree_bytes in iter_rows(batches):
            probes = np.frombuffer(probe_bytes, NODE_DTYPE)["fingerprint"]
            tree = np.frombuffer(tree_bytes, NODE_DTYPE)
            left, right, _ = bk_tree.search(tree, probes.copy(), rule.radius)
            fingerprints = np.append(probes, tree["fingerprint"]).view(np.int64)
            if (edges := spanning_edges(fingerprints, left, right + len(probes))).size:
                yield pa.record_batch(list(edges), ["i", "j"])

    probes = trees.rows.selectExpr(
        "shard", "explode(nearby) AS piece", "tree AS probes"
    )
    probes = probes.repartition(choose_num_partitions(trees.rows), "shard", "piece")
    probe_tree_pairs = attach(
        probes, trees._replace(rows=trees.rows.drop("nearby")), ["shard", "piece"]
    )
    return (
        probe_tree_pairs.select("probes", "tree")
        .mapInArrow(search_trees, "i bigint, j bigint")
        .distinct()
    )
