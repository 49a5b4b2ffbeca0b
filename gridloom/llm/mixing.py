"""Mix sources to target weights, apportioning equal-sized blocks by the Sainte-Lague method.

Each source's documents are put in a seeded order and repeated up to the epoch limit, forming a
stream of words that is split into blocks. Blocks are allocated to sources by the highest quotients
``target / 1, target / 3, target / 5, ...`` and fill the shards in that order, so every shard has
integer quotas close to the weights. Only DataFrame functions are used. There may be as many sources
as documents, so no step collects all sources into a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    nullif,
    regexp_count,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from gridloom.functions.draws import random_bits
from gridloom.functions.numeric import coalesce_zero
from gridloom.llm.tables import (
    attach,
    nest_row,
    hash_range_bucket,
    coalesce_empty,
    store,
    store_with_count,
    store_with_metrics,
    with_prefix_sum,
    unnest_row,
)
from gridloom.plans.joins import lookup_join
from gridloom.plans.ranking import with_global_row_number
from gridloom.plans.workspace import tidy

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_SORT_KEYS = ("is_unnamed", "source")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps source names to weights; unlisted sources get zero. A plain sequence is instead
    assigned round-robin to the sources in code point order, nulls last. The mix has ``share`` times
    the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any
    shortfall is redistributed to the other sources by weight. Blocks have ``block_words`` words, or
    fewer if the smallest target would otherwise span fewer than ``min_blocks`` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    min_blocks: int = 32
    n_shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0:
            raise ValueError(
                "weights must be given, and neither they nor share may be negative"
            )
        if min(self.max_epochs, self.block_words, self.min_blocks, self.n_shards) < 1:
            raise ValueError(
                "max_epochs, block_words, min_blocks and n_shards must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Sources are identified by ``source_key``, a hash of their name.

    ``quotas`` has columns ``(source_key, source, shard, n_blocks, end_block)``. ``documents`` has
    one row per input row, with ``doc_id``, its ``size`` in words, the source's ``source_size`` and
    ``target``, its ``offset`` in the source's stream, and the number of words ``taken`` from it
    across all epochs.
    """

    block_words: int
    quotas: DataFrame
    documents: DataFrame

    def pieces(self) -> DataFrame:
        """Return each shard's contents as word ranges ``start`` to ``stop`` by document and epoch.

        The columns are ``(shard, source_key, position, doc_id, epoch, start, stop)``. ``position``
        is the offset of the first word in the source's stream. Ranges are split at shard
        boundaries, not at block boundaries.
        """
        size = col("size")
        epochs = explode(sequence(lit(0), expr("(taken - 1) div size")))
        doc_epochs = self.documents.filter(col("taken") > 0).withColumn("epoch", epochs)
        doc_epochs = doc_epochs.withColumns(
            {
                "low": col("epoch") * col("source_size") + col("offset"),
                "length": least(size, col("taken") - col("epoch") * size),
            }
        )
        ends = sort_array(collect_list(col("end_block") * self.block_words)).alias(
            "ends"
        )
        shard_bounds = store(self.quotas.groupBy("source_key").agg(ends))

        def get_shard(position: Column) -> Column:
            return F.size(F.filter("ends", lambda end: end <= position))

        doc_start, shard = col("low"), col("shard")
        shards = explode(
            sequence(get_shard(doc_start), get_shard(doc_start + col("length") - 1))
        )
        position = greatest(get("ends", shard - 1), doc_start)
        segments = lookup_join(doc_epochs, shard_bounds, ["source_key"]).withColumn(
            "shard", shards
        )
        return segments.select(
            shard,
            "source_key",
            position.alias("position"),
            "doc_id",
            "epoch",
            (position - doc_start).alias("start"),
            least(get("ends", shard) - doc_start, "length").alias("stop"),
        ).filter("start < stop")


def plan_mix(documents: DataFrame, recipe: MixConfig) -> MixPlan:
    """Compute how many words to sample from each ``(doc_id, text, source)`` row.

    Words are delimited by ASCII whitespace. A null or empty text has size 0 and contributes
    nothing. A null source is treated as a regular source. Duplicate rows and rows with a null id
    count as separate documents. Tied quotients are broken by source name, and other columns are
    ignored. At most one document per source is partially sampled. The plan is deterministic given
    the rows and ``recipe``.
    """
    doc_sizes = store(
        documents.select(
            "doc_id",
            col("source").cast("string"),
            _source_key().alias("source_key"),
            _sampling_key(recipe).alias("draw"),
            regexp_count(coalesce_empty("text"), lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources, metrics = store_with_metrics(
        _with_targets(sources, recipe),
        n_sources=count("*"),
        words=coalesce_zero(F.sum("target")),
        least=coalesce_zero(F.min(nullif("target", lit(0.0)))),
    )
    block_words = min(
        recipe.block_words, int(metrics["least"] / recipe.min_blocks) or 1
    )
    n_blocks = round(metrics["words"] / block_words)
    quotas = _apportion_quotas(
        sources, metrics["n_sources"], metrics["words"], n_blocks, recipe
    )

    block_counts = quotas.groupBy("source_key").agg(
        F.max("end_block").alias("n_blocks")
    )
    source_totals = store_with_count(
        sources.drop(*_SOURCE_SORT_KEYS).join(block_counts, "source_key")
    )
    bucket = hash_range_bucket(documents.sparkSession, col("draw"))
    doc_offsets = with_prefix_sum(
        doc_sizes.drop("source"),
        col("size"),
        "offset",
        ["source_key"],
        bucket,
        ["draw", "doc_id"],
    )
    stream_words = least(
        col("n_blocks") * block_words, col("source_size") * recipe.max_epochs
    )
    full_epochs = expr("stream div source_size")
    remainder = col("stream") % col("source_size")
    last_epoch_words = least(greatest(remainder - col("offset"), lit(0)), "size")
    sampled_words = when(
        col("size") > 0, full_epochs * col("size") + last_epoch_words
    ).otherwise(0)
    plan = attach(doc_offsets, source_totals, ["source_key"]).withColumn(
        "stream", stream_words
    )
    return MixPlan(
        block_words,
        quotas,
        plan.withColumn("taken", sampled_words).drop("stream", "n_blocks"),
    )


@tidy
def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row unmodified, repeated as many times as the mix samples it (possibly zero).

    Texts are never truncated: a partially sampled document has its copy count rounded.
    """
    plan = plan_mix(documents, recipe).documents.filter(col("taken") > 0)
    # Duplicate rows share a sampling key, so they all get the mean of their planned copy counts.
    n_copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    counts = plan.groupBy(xxhash64("doc_id").alias("doc"), "draw").agg(n_copies)
    rows = nest_row(documents, doc=xxhash64("doc_id"), draw=_sampling_key(recipe))
    sampled = attach(
        rows, store_with_count(counts.filter(col("times") > 0)), ["doc", "draw"]
    )
    return unnest_row(sampled.withColumn("copy", explode(sequence(lit(1), "times"))))


def _source_key() -> Column:
    return xxhash64(isnull("source"), col("source").cast("string"))


def _sampling_key(recipe: MixConfig) -> Column:
    return random_bits(
        recipe.seed, "mix", "doc_id", _source_key(), coalesce_empty("text")
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Materialize the sources with their name sort keys and add a ``weight`` column."""
    sources = store(sources.withColumn("is_unnamed", isnull("source")))
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    cyclic_weight = get(
        lit([float(weight) for weight in weights]), col("turn") % len(weights)
    )
    return (
        with_global_row_number(sources, _SOURCE_SORT_KEYS, "turn")[0]
        .withColumn("weight", cyclic_weight)
        .drop("turn")
    )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, limited to its cap.

    Each iteration caps the sources that exceed their limit and redistributes the remainder to the
    others. This is Newton's method, so it converges in few iterations. Each iteration collects
    integer totals per distinct weight, which makes the scale factor reproducible across runs.
    """
    sources = _with_source_weights(sources, recipe.weights)
    cap = col("source_size") * recipe.max_epochs
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > cap
        totals = sources.groupBy("weight").agg(
            F.sum("source_size").alias("words"),
            coalesce_zero(F.sum(when(is_capped, cap))).alias("capped"),
            count_if(~is_capped).alias("n_free"),
        )
        rows = totals.collect()
        remaining_words = recipe.share * sum(row.words for row in rows) - sum(
            row.capped for row in rows
        )
        uncapped_weight = math.fsum(row.weight * row.n_free for row in rows)
        if not uncapped_weight or remaining_words / uncapped_weight <= scale:
            target = least(cap.cast("double"), col("weight") * scale)
            return sources.withColumn("target", target).drop("weight")
        scale = remaining_words / uncapped_weight


@tidy
def _apportion_quotas(
    sources: DataFrame, n_sources: int, words: float, n_blocks: int, recipe: MixConfig
) -> DataFrame:
    """Compute and materialize the block quota for each source and shard.

    In apportionment terms, a block is a *seat* and ``house`` is the cumulative block count up to
    and including a shard. The method is house-monotone: no source loses a seat as the house grows.
    A source's seat count is within half a seat of its share of ``house +/- n_sources / 2``, so only
    the few quotients in that range are ranked, regardless of the number of blocks.
    """
    share = col("target") / (words or 1.0)
    house_size = col("house")
    candidates = (
        sources.withColumn("shard", explode(sequence(lit(0), lit(recipe.n_shards - 1))))
        .withColumn("house", expr(f"(shard + 1) * {n_blocks}L div {recipe.n_shards}"))
        .withColumn(
            "sure", greatest(floor(share * (house_size - n_sources / 2)), lit(0))
        )
        .withColumn(
            "seat",
            explode(sequence("sure", ceil(share * (house_size + n_sources / 2)))),
        )
        .withColumn("priority", -col("target") / (2 * col("seat") + 1))
    )
    ranked, _ = with_global_row_number(
        candidates, ["shard", "priority", *_SOURCE_SORT_KEYS, "seat"], "place"
    )
    n_unallocated = F.min(house_size) - F.sum(
        when(col("seat") == col("sure"), col("sure"))
    )
    cutoffs = ranked.groupBy("shard").agg(
        (F.min("place") + n_unallocated).alias("cutoff")
    )
    allocations = (
        attach(ranked, store_with_count(cutoffs), ["shard"])
        .groupBy("source_key", "source", "shard")
        .agg(
            (F.min("sure") + count_if(col("place") < col("cutoff"))).alias("end_block")
        )
    )
    prev_end_block = lag("end_block", 1, 0).over(
        Window.partitionBy("source_key").orderBy("shard")
    )
    return store(allocations.withColumn("n_blocks", col("end_block") - prev_end_block))
