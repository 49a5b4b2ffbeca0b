"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) stored as an n-gram table.

The symbols are UTF-8 bytes, so every script is covered without word segmentation or unknown words.
An n-gram is packed into an integer rather than hashed: a leading 1 marks its order, then its bytes.
Each text is left-padded with a start symbol and terminated by an end symbol.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, least, lit, shiftright, when

from gridloom.llm import blocks
from gridloom.llm.buffers import SLICE_BYTES, Batches, flat_bytes, slice_batches
from gridloom.llm.tables import (
    coalesce_empty,
    repartition_if_small,
    store,
    store_with_metrics,
)
from gridloom.plans.workspace import scratch

# Neither byte occurs in UTF-8. The model predicts every byte value except START.
START, END = 0xFE, 0xFF
N_SYMBOLS = 255

# Discounts for counts of 1, 2 and 3+, used when an order has too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# An n-gram that recurs within this many bytes counts as a repetition.
REPETITION_WINDOW_BYTES = 128

_MAX_ORDER = 7


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model whose ``table`` has ``(gram, log_p, log_backoff)``, in natural logarithms.

    ``log_p`` is the log probability of the last symbol given its context, or null if unobserved.
    ``log_backoff`` is the log weight given to the next lower order when the n-gram is a context.
    """

    order: int
    table: DataFrame


def train_ngram_model(corpus: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on the entire ``text`` column.

    Null and empty texts are ignored, duplicates count each time, and an empty corpus gives a
    uniform distribution. No context has more than 255 successors, so there are no skewed keys.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}, got {order}")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            batch_counts = pc.value_counts(
                pa.array(_encode_ngrams(batch["text"], order)[0])
            )
            yield pa.record_batch(batch_counts.flatten(), ["gram", "count"])

    texts = repartition_if_small(
        corpus.select("text").where(coalesce_empty("text") != ""), "text"
    )
    partial_counts = texts.mapInArrow(count_ngrams, "gram bigint, count bigint")
    counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    metric_exprs = {
        f"n{count}": count_if(col("count") == count) for count in range(1, 5)
    }
    with scratch() as temp_tables:
        levels = {}
        for n in range(order, 0, -1):
            counts, count_of_counts = store_with_metrics(counts, **metric_exprs)
            levels[n] = _apply_discounts(
                counts, discounts(*(count_of_counts[name] for name in metric_exprs))
            )
            counts = _continuation_counts(counts, n)

        entries, lower_order = [], None
        for n in range(1, order + 1):
            level = levels[n].withColumn("suffix", _suffix(col("gram"), n - 1))
            if lower_order is None:
                level = level.withColumn("lower", lit(1 / N_SYMBOLS))
            else:
                level = level.join(
                    lower_order.select("gram", "p").toDF("suffix", "lower"), "suffix"
                )
            lower_order = store(
                level.selectExpr("gram", "context", "mass", "own + mass * lower AS p")
            )
            entries.append(
                lower_order.selectExpr("gram", "ln(p) AS log_p", "0d AS log_backoff")
            )
            entries.append(lower_order.selectExpr("context", "NULL", "ln(mass)"))
        grouped = reduce(DataFrame.union, entries).groupBy("gram")
        table = store(
            grouped.agg(*(F.min(name).alias(name) for name in ("log_p", "log_backoff")))
        )
        temp_tables.keep_only(table)
    return NgramModel(order, table)


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if min(n1, n2, n3) == 0:
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimate = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return estimate if min(estimate) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    documents: DataFrame, model: NgramModel, passthrough_cols: list[str]
) -> DataFrame:
    """Return each row's ``passthrough_cols`` with its ``text``'s ``perplexity`` and ``repetition``.

    Perplexity is per byte. Repetition is the fraction of the total surprisal that comes from
    n-grams which occurred recently in the same text. Both are null for a null or empty text. Long
    texts are scored in full, using about fifty times their size in memory.

    The model stays sharded. Each block of documents joins its distinct n-grams to the model table
    and is scored with the matching rows.
    """
    order = model.order

    def collect_lookup_keys(batches: Batches) -> Batches:
        seen = [np.empty(0, np.int64)]
        for batch in batches:
            seen.append(pd.unique(_encode_ngrams(batch["text"], order)[0]))
            if sum(map(len, seen[1:])) > max(len(seen[0]), SLICE_BYTES):
                seen = [pd.unique(np.concatenate(seen))]
        ngrams = pd.unique(np.concatenate(seen))
        suffixes = np.concatenate(
            [pd.unique(_suffix(ngrams, n)) for n in range(1, order + 1)]
        )
        yield pa.record_batch({"gram": pd.unique(np.append(suffixes, suffixes >> 8))})

    def score_block(model_rows: pa.RecordBatch, batches: Batches) -> Batches:
        ngram_index = pd.Index(model_rows["gram"].to_numpy())
        # Append defaults for unseen n-grams, for which get_indexer returns -1.
        log_p = np.append(model_rows["log_p"].to_numpy(zero_copy_only=False), np.nan)
        log_backoff = np.append(model_rows["log_backoff"].to_numpy(), 0.0)
        for batch in batches:
            ngrams, offsets = _encode_ngrams(batch["text"], order)
            codes, distinct_ngrams = pd.factorize(ngrams)
            log_probs = np.full(len(distinct_ngrams), -np.log(N_SYMBOLS))
            for n in range(1, order + 1):
                suffixes = _suffix(distinct_ngrams, n)
                matched_log_p = log_p[ngram_index.get_indexer(suffixes)]
                backed_off_log_p = (
                    log_probs + log_backoff[ngram_index.get_indexer(suffixes >> 8)]
                )
                log_probs = np.where(
                    np.isnan(matched_log_p), backed_off_log_p, matched_log_p
                )
            n_symbols, surprisal = np.diff(offsets), -log_probs[codes]
            total_surprisal = np.add.reduceat(surprisal, offsets[:-1])
            repeated_surprisal = np.add.reduceat(
                surprisal * _flag_repeated_ngrams(codes, offsets), offsets[:-1]
            )
            metrics = (
                np.exp(total_surprisal / n_symbols),
                repeated_surprisal / total_surprisal,
            )
            columns = batch.select(passthrough_cols).columns
            columns += [pa.array(metric, mask=n_symbols == 1) for metric in metrics]
            yield pa.record_batch(
                columns, [*passthrough_cols, "perplexity", "repetition"]
            )

    texts = blocks.with_file_blocks(
        documents.select(*passthrough_cols, coalesce_empty("text").alias("text"))
    )
    lookup_keys = (
        blocks.map_blocks(texts, collect_lookup_keys, "gram bigint")
        .repartition("gram")
        .distinct()
    )
    model_rows = store(lookup_keys.join(model.table, "gram"))
    passthrough_ddl = texts.select(passthrough_cols).schema.toNullable().toDDL()
    return blocks.cogroup_blocks(
        texts,
        model_rows,
        score_block,
        f"{passthrough_ddl}, perplexity double, repetition double",
    )


def _encode_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each byte and end symbol, and the offsets of the texts."""
    data, offsets = flat_bytes(texts)
    symbols = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    ngrams[:, order] = 1
    for lag in range(order):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = START
    return ngrams.view("<i8").ravel(), offsets


def _flag_repeated_ngrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag n-grams already seen in the same text within the last ``REPETITION_WINDOW_BYTES``."""
    spacing = REPETITION_WINDOW_BYTES * np.arange(len(offsets) - 1).repeat(
        np.diff(offsets)
    )
    positions = np.arange(len(codes)) + spacing
    sorted_keys = np.sort(codes << 32 | positions)
    is_repeated = np.zeros(positions[-1] + 1, bool)
    is_repeated[
        sorted_keys[1:][np.diff(sorted_keys) <= REPETITION_WINDOW_BYTES] % 2**32
    ] = True
    return is_repeated[positions]


def _suffix(ngrams: np.ndarray | Column, n: int) -> np.ndarray | Column:
    """Return the encoded suffix of length ``n`` for each n-gram."""
    return ngrams % 256**n + 256**n


def _continuation_counts(counts: DataFrame, n: int) -> DataFrame:
    """Count the distinct symbols that precede each n-gram of order ``n - 1``.

    Nothing can precede the start symbol, so n-grams that begin with it keep their raw counts.
    """
    suffix = _suffix(col("gram"), n - 1)
    at_start = shiftright(suffix, 8 * max(n - 2, 0)) % 256 == START
    contribution = when(at_start, col("count")).otherwise(1)
    return counts.groupBy(suffix.alias("gram")).agg(F.sum(contribution).alias("count"))


def _apply_discounts(
    counts: DataFrame, discount_values: tuple[float, float, float]
) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's backoff ``mass``."""
    discount = get(
        lit(list(discount_values)), least(col("count") - 1, lit(2)).cast("int")
    )
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    return counts.withColumn("context", shiftright("gram", 8)).select(
        "gram",
        "context",
        ((col("count") - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("mass"),
    )
