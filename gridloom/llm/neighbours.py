"""Approximate nearest neighbour search using an inverted file (IVF) index with adaptive scans.

Each query first scans its own list to get a distance bound, then scans the other probed lists,
using that bound to prune most candidates early. Lists and queries are compared in tiles of bounded
size, regardless of how many vectors or queries there are. Vectors are shuffled in their original
form and rotated within each tile.
"""

import math
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, forall, isnotnull, lit

from gridloom.functions.draws import random_bits
from gridloom.llm.buffers import Batches, to_padded_matrix
from gridloom.llm.dimension_scan import Vectors, scan_nearest
from gridloom.llm.inverted_lists import ListTree, fit_tree, grow_tree
from gridloom.llm.tables import store, store_with_count
from gridloom.llm.tiling import TileInput, compare_in_tiles
from gridloom.plans.ranking import top_per_group
from gridloom.plans.workspace import scratch, tidy
from gridloom.schemas import Keys

_CALIBRATION_QUERIES = 256
_TILE_ROWS = 1024


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of ``(vec_id, vector, list)`` entries, with a default ``n_probes`` for search."""

    tree: ListTree
    entries: DataFrame
    n_probes: int


def build_index(
    embeddings: DataFrame,
    sample_values: int = 2**21,
    recall: float = 0.97,
    list_rows: int = 4096,
    seed: int = 0,
) -> VectorIndex:
    """Index the valid ``(vec_id, embedding)`` rows in inverted lists of at most ``list_rows`` rows.

    The initial centroids are fitted on a random sample of at most ``sample_values`` coordinates.
    The number of probes is tuned to reach the target ``recall`` on a set of calibration queries.

    A row is skipped if its id is null, or its vector is null, all zeros, or contains a null or
    non-finite value. Vectors of different lengths are compared as if zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    with scratch() as tables:
        vectors = _valid_embeddings(embeddings)
        tree, n_probes = fit_tree(vectors, sample_values, recall, seed)
        tree, assignments = grow_tree(tree, vectors, list_rows, seed)
        index = VectorIndex(tree, store(vectors.join(assignments, "vec_id")), n_probes)
        if tree.splits:
            index = replace(index, n_probes=_tune_n_probes(index, recall, seed))
        tables.keep_only(index.entries, *tree.splits)
    return index


@tidy
def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    n_probes: int | None = None,
    caution: float = 2.1,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, vec_id, score)``.

    ``queries`` are ``(vec_id, embedding)`` rows, validated as in ``build_index``. The entry with
    the query's own id is excluded. The score is the double-precision Euclidean distance between the
    original vectors, with ties broken by the smaller id. ``caution`` is passed to ``scan_nearest``.
    """
    query_vectors = _valid_embeddings(queries)
    probes = index.tree.route(query_vectors, n_probes or index.n_probes)

    def scan_lists(bounded_queries: DataFrame, condition: str) -> DataFrame:
        routed_queries = (
            probes.filter(condition)
            .select("vec_id", "list")
            .join(bounded_queries, "vec_id")
        )
        return _scan(index, routed_queries, ["list"], k, caution, tile_rows)

    def with_bounds(top_k: DataFrame) -> DataFrame:
        bounds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bound"
        )
        return query_vectors.join(bounds, "vec_id", "left").fillna({"bound": math.inf})

    top_k = store(
        _top_k_neighbours(
            scan_lists(_with_infinite_bound(query_vectors), "place = 1"), k
        )
    )
    top_k = store(
        _top_k_neighbours(
            top_k.drop("rank").union(scan_lists(with_bounds(top_k), "place > 1")), k
        )
    )

    # Fall back to scanning all lists for queries with fewer than k candidates.
    incomplete = store_with_count(with_bounds(top_k).filter(col("bound") == math.inf))
    if incomplete.n_rows == 0:
        return top_k
    full_scan = _scan(index, incomplete.rows, [], k, caution, tile_rows)
    return _top_k_neighbours(
        top_k.drop("rank").union(full_scan).dropDuplicates(["query_id", "vec_id"]), k
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of ``search``, using an exhaustive scan as ground truth."""
    exact = _exact_neighbours(index, _valid_embeddings(queries), k)
    joined = exact.join(search(index, queries, k), exact.columns, "left")
    n_true, n_found = joined.agg(count("*"), count("score")).first()
    return n_found / n_true if n_true else 1.0


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return store(by_id.agg(F.min(vector).alias("vector")))


def _with_infinite_bound(query_vectors: DataFrame) -> DataFrame:
    return query_vectors.withColumn("bound", lit(math.inf))


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(candidates, ["query_id"], [col("score"), col("vec_id")], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _exact_neighbours(
    index: VectorIndex, query_vectors: DataFrame, k: int
) -> DataFrame:
    candidates = _scan(
        index, _with_infinite_bound(query_vectors), [], k, math.inf, _TILE_ROWS
    )
    return _top_k_neighbours(candidates, k).select("query_id", "vec_id")


def _tune_n_probes(index: VectorIndex, recall: float, seed: int) -> int:
    """Double the probe count until queries sampled from the index reach the target ``recall``."""
    sample = index.entries.orderBy(random_bits(seed, "trial", "vec_id")).limit(
        _CALIBRATION_QUERIES
    )
    queries = store(sample.drop("list"))
    n_probes = index.n_probes
    true_neighbours = _exact_neighbours(index, queries, 10).join(
        index.entries.drop("vector"), "vec_id"
    )
    required_lists = store(true_neighbours.selectExpr("query_id AS vec_id", "list"))
    while True:
        coverage = required_lists.join(
            index.tree.route(queries, n_probes), required_lists.columns, "left"
        )
        n_required, n_covered = coverage.agg(count("*"), count("place")).first()
        if n_covered >= min(recall, 1) * n_required:
            return n_probes
        n_probes *= 2


def _scan(
    index: VectorIndex,
    query_vectors: DataFrame,
    on: Keys,
    k: int,
    caution: float,
    tile_rows: int,
) -> DataFrame:
    """Return the top ``k`` ``(query_id, vec_id, score)`` rows per query and tile."""
    rotation = index.tree.rotation

    def scan_tile(query_batch: pa.RecordBatch, entry_batches: Batches) -> Batches:
        sides = query_batch, pa.concat_batches(list(entry_batches))
        n_dims = max(pc.max(batch["vector"].value_lengths()).as_py() for batch in sides)
        queries, entries = (
            Vectors(
                ids.to_numpy(),
                to_padded_matrix(vectors, n_dims),
                rotation.apply(vectors),
            )
            for ids, vectors in ((batch["vec_id"], batch["vector"]) for batch in sides)
        )
        neighbours, _ = scan_nearest(
            queries, entries, query_batch["bound"].to_numpy(), k, caution
        )
        columns = [
            queries.ids[neighbours.queries],
            neighbours.ids,
            neighbours.distances,
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    sides = TileInput(query_vectors, tile_rows), TileInput(index.entries, tile_rows)
    return compare_in_tiles(
        *sides, on, scan_tile, "query_id bigint, vec_id bigint, score double"
    )
