"""Filter documents by their perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    ln,
    sqrt,
    when,
    xxhash64,
)

from gridloom.llm.kneser_ney import NgramModel, compute_perplexities
from gridloom.llm.tables import attach, store, store_with_count, with_prefix_sum
from gridloom.plans.workspace import tidy

# Perplexities are ranked within log-scale buckets with a relative width of 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


@tidy
def rate_quality(
    documents: DataFrame, model: NgramModel, quantile: float = 0.9
) -> DataFrame:
    """Compute ``perplexity, repetition, threshold, floor, keep`` per ``(doc_id, lang, text)`` row.

    The model fits some languages better than others, so bounds are computed per language from exact
    perplexity quantiles. A document is kept if its perplexity is at or below the ``quantile`` and,
    with repetitions counted as zero loss, its log-perplexity is still at least half the median.
    This lower bound, the ``floor``, rejects highly repetitive text however typical its vocabulary.

    A null language forms its own group. A null or empty text has no perplexity and is not kept.
    Null ids and duplicate rows are scored normally, and extra columns are ignored.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"quantile must be above 0 and at most 1, got {quantile}")
    scores = store(compute_perplexities(documents, model, ["doc_id", "lang"]))
    scores = scores.withColumn("language", xxhash64(isnull("lang"), "lang"))
    bounds = store_with_count(
        _perplexity_bounds(scores.dropna(subset="perplexity"), quantile)
    )
    within_bounds = expr(
        "perplexity <= threshold AND power(perplexity, 1 - repetition) >= floor"
    )
    scores_with_bounds = attach(scores, bounds, ["language"], "left").drop("language")
    return scores_with_bounds.withColumn("keep", coalesce(within_bounds, lit(False)))


def _perplexity_bounds(scores: DataFrame, quantile: float) -> DataFrame:
    def exact_quantile(probability: float) -> Column:
        reaches_quantile = (col("n_lower") + col("count")) / col("total") >= probability
        return F.min(when(reaches_quantile, col("perplexity")))

    histogram = store(scores.groupBy("language", "perplexity").count())
    ranked = with_prefix_sum(
        histogram,
        col("count"),
        "n_lower",
        ["language"],
        _perplexity_bucket(),
        ["perplexity"],
    )
    totals = store_with_count(
        histogram.groupBy("language").agg(F.sum("count").alias("total"))
    )
    by_language = attach(ranked, totals, ["language"]).groupBy("language")
    return by_language.agg(
        exact_quantile(quantile).alias("threshold"),
        sqrt(exact_quantile(0.5)).alias("floor"),
    )


def _perplexity_bucket() -> Column:
    return floor(ln("perplexity") * _BUCKETS_PER_LOG_UNIT)
