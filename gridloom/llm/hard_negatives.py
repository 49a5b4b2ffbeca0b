"""Hard negative mining for contrastive training: other-label rows scoring just below a positive.

Vectors are quantized to integers, and every score is their exact dot product, computed with the
``four_russians`` lookup tables. Candidates are packed into bit planes once, and only the packed
form is shuffled. A first tiled pass, grouped by label, finds the anchors' positives. Each positive
defines a score range, or *band*, and a second pass over all rows finds the top-k in every band.
Each tile keeps only its local top-k, so only the scoring grows with anchors times candidates.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from gridloom.functions.numeric import coalesce_zero
from gridloom.llm import four_russians
from gridloom.llm.buffers import (
    Batches,
    flat_bytes,
    pack_binary,
    to_padded_matrix,
    positions_in_runs,
)
from gridloom.llm.four_russians import GROUP_SIZE
from gridloom.llm.tables import store, store_with_metrics
from gridloom.llm.tiling import TileInput, compare_in_tiles
from gridloom.plans.ranking import top_per_group
from gridloom.plans.workspace import FrameWithMetrics, tidy

_INT64_INFO = np.iinfo(np.int64)
# Batch sizes chosen so that the score matrix fits in a core's cache.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 64, 1024


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining. Each component ``x`` is quantized to ``floor(scale * x)``.

    An anchor has up to ``n_positives`` positives. Each has up to ``n_negatives`` negatives, which
    score between ``floor_percent`` and 100 percent of the positive's score. A tile holds the lookup
    tables of about ``tile_values`` anchor components, at up to 256 bytes each, and scores about
    ``tile_rows`` candidates; neither setting affects the results.
    """

    n_positives: int = 5
    n_negatives: int = 5
    floor_percent: int = 80
    scale: int = 256
    tile_values: int = 2**18
    tile_rows: int = 2**14

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.tile_values, self.tile_rows)
            < 1
        ):
            raise ValueError("the numbers of rows and values must be at least 1")
        if self.scale < 1 or not 0 <= self.floor_percent <= 100:
            raise ValueError(
                "scale must be at least 1, and floor_percent from 0 to 100"
            )


class _BitPlaneLayout(NamedTuple):
    """The padded vector width, the bits per component, and a dtype wide enough for any score."""

    width: int
    n_planes: int
    score_type: type


@tidy
def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, rule: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows.

    Both inputs have ``(vec_id, embedding, label)``. An anchor's positives are the top candidates
    with the same label and a different id. Higher scores rank first, and ties go to the smaller id.
    A positive that scores below 0 has an empty band, and one without negatives produces no rows.

    A row is dropped if its id, label or vector is null, or a component is null or not finite.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping
    the smallest vector and label. Other columns are ignored. Raises ``ValueError`` if the vector
    norms are so large that a score might overflow 64 bits.
    """
    (anchors, anchor_stats), (candidates, candidate_stats) = (
        _quantize_vectors(df, rule) for df in (anchors, candidates)
    )
    layout = _infer_layout(anchor_stats, candidate_stats)
    packed = store(_pack_bit_planes(candidates, layout))

    def find_top_k(
        banded_anchors: DataFrame, same_label: bool, count: int
    ) -> DataFrame:
        matches = _search_bands(banded_anchors, packed, layout, rule, same_label, count)
        return top_per_group(
            matches, ["anchor_id", "band"], [desc("score"), asc("id")], count
        )

    unbounded_band = {
        "lows": array(lit(_INT64_INFO.min)),
        "highs": array(lit(_INT64_INFO.max)),
    }
    positives = find_top_k(anchors.withColumns(unbounded_band), True, rule.n_positives)
    positives = store(
        positives.selectExpr(
            "anchor_id",
            "place - 1L AS band",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    upper_bounds = sort_array(collect_list(struct("band", "positive_score")))[
        "positive_score"
    ]
    bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        upper_bounds.alias("highs")
    )
    bands = bands.withColumn(
        "lows", transform("highs", lambda high: _min_score_threshold(high, rule))
    )
    negatives = find_top_k(
        store(anchors.join(bands, "vec_id")), False, rule.n_negatives
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(df: DataFrame, rule: MiningConfig) -> FrameWithMetrics:
    """Return valid rows as ``(vec_id, label, numbers)``, with their max width, value and norm."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    quantized = transform(vector, lambda x: floor(x * rule.scale)).alias("numbers")
    min_record = F.min(
        struct(quantized, col("label").cast("string").alias("label"))
    ).alias("first")
    valid_df = df.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
    deduplicated_df = valid_df.groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    ).agg(min_record)
    sq_norm = aggregate("numbers", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return store_with_metrics(
        deduplicated_df.select(
            "vec_id", xxhash64("first.label").alias("label"), "first.numbers"
        ),
        width=coalesce_zero(F.max(size("numbers"))),
        value=coalesce_zero(
            F.max(expr("greatest(array_max(numbers), ~array_min(numbers))"))
        ),
        norm=coalesce_zero(sqrt(F.max(sq_norm))),
    )


def _infer_layout(anchors: dict, candidates: dict) -> _BitPlaneLayout:
    # A dot product is bounded by the product of the norms. The spare bit covers rounding error.
    score_bound = anchors["norm"] * candidates["norm"]
    if score_bound >= 2**62:
        raise ValueError(
            f"scores of up to {score_bound:.3g} do not fit 64 bits; rescale the vectors"
        )
    n_groups = max(
        1, math.ceil(max(anchors["width"], candidates["width"]) / GROUP_SIZE)
    )
    n_planes = candidates["value"].bit_length() + 1
    return _BitPlaneLayout(
        n_groups * GROUP_SIZE, n_planes, np.int32 if score_bound < 2**30 else np.int64
    )


def _pack_bit_planes(candidates: DataFrame, layout: _BitPlaneLayout) -> DataFrame:
    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_padded_matrix(batch["numbers"], layout.width)
            planes = four_russians.to_bit_planes(vectors, layout.n_planes)
            column = pack_binary(
                planes.ravel(), np.arange(len(batch) + 1) * planes[0].size
            )
            yield batch.select(["vec_id", "label"]).append_column("planes", column)

    return candidates.mapInArrow(
        pack_batches, "vec_id bigint, label bigint, planes binary"
    )


def _min_score_threshold(score: Column, rule: MiningConfig) -> Column:
    """Return ``floor_percent`` percent of a score, rounded up to an integer."""
    return ceil(score.cast("decimal(19, 0)") * rule.floor_percent / 100).cast("bigint")


def _search_bands(
    anchors: DataFrame,
    packed: DataFrame,
    layout: _BitPlaneLayout,
    rule: MiningConfig,
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` same-label or different-label candidates per tile and band."""

    def search_tile(
        anchor_batch: pa.RecordBatch, candidate_batches: Batches
    ) -> Batches:
        offsets = range(0, len(anchor_batch), _ANCHORS_AT_ONCE)
        collectors = [
            _TopKCandidates(
                anchor_batch[offset : offset + _ANCHORS_AT_ONCE], layout, count
            )
            for offset in offsets
        ]
        for batch in candidate_batches:
            for start in range(0, len(batch), _CANDIDATES_AT_ONCE):
                for collector in collectors:
                    collector.offer(
                        batch[start : start + _CANDIDATES_AT_ONCE], same_label
                    )
        yield pa.concat_batches([collector.rows() for collector in collectors])

    tile_inputs = TileInput(
        anchors, max(1, rule.tile_values // layout.width)
    ), TileInput(packed, rule.tile_rows)
    schema = "anchor_id bigint, band bigint, id bigint, score bigint"
    return compare_in_tiles(
        *tile_inputs, ["label"] if same_label else [], search_tile, schema
    )


class _TopKCandidates:
    """Running top-k candidates per anchor and band. Candidates must arrive in ascending id order."""

    def __init__(self, anchors: pa.RecordBatch, layout: _BitPlaneLayout, count: int):
        self._ids, self._labels = (
            anchors[name].to_numpy() for name in ("vec_id", "label")
        )
        vectors = to_padded_matrix(anchors["numbers"], layout.width).astype(
            layout.score_type
        )
        self._tables = four_russians.build_subset_sum_tables(vectors)
        self._count = count
        self._lows = to_padded_matrix(anchors["lows"], fill=1)
        self._highs = to_padded_matrix(anchors["highs"], fill=0)
        self._found = np.empty((4, 0), np.int64)

    def offer(self, candidates: pa.RecordBatch, same_label: bool) -> None:
        ids, labels = (candidates[name].to_numpy() for name in ("vec_id", "label"))
        planes = flat_bytes(candidates["planes"])[0].reshape(
            len(ids), -1, len(self._tables)
        )
        scores = four_russians.lookup_dot_products(self._tables, planes)
        rows, anchors = np.nonzero(scores >= self._lows.min(axis=1))
        ids, scores = ids[rows], scores[rows, anchors]
        is_eligible = ((labels[rows] == self._labels[anchors]) == same_label) & (
            ids != self._ids[anchors]
        )
        in_band = (
            is_eligible
            & (self._lows[anchors].T <= scores)
            & (scores <= self._highs[anchors].T)
        )
        bands, pairs = np.nonzero(in_band)

        merged = np.hstack(
            [self._found, [anchors[pairs], bands, ids[pairs], scores[pairs]]]
        )
        anchors, bands, ids, scores = merged
        order = np.lexsort((ids, -scores, bands, anchors))
        ranks = positions_in_runs((anchors * self._lows.shape[1] + bands)[order])
        self._found = merged[:, order[ranks < self._count]]
        # Later ids lose ties, so once a band is full they must exceed its k-th score.
        kth_indices = order[ranks == self._count - 1]
        self._lows[anchors[kth_indices], bands[kth_indices]] = scores[kth_indices] + 1

    def rows(self) -> pa.RecordBatch:
        columns = [self._ids[self._found[0]], *self._found[1:]]
        return pa.record_batch(columns, ["anchor_id", "band", "id", "score"])
