"""Language identification using a byte-level convolutional network trained on labelled text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
)

from gridloom.functions.draws import random_bits
from gridloom.llm import byte_network
from gridloom.llm.buffers import (
    Batches,
    as_arrow_mapper,
    flat_bytes,
    iter_rows,
    slice_batches,
)
from gridloom.llm.familiarity import (
    TrigramVocabulary,
    fit_trigram_vocabulary,
    mask_non_letters,
)
from gridloom.llm.tables import (
    nest_row,
    coalesce_empty,
    repartition_if_small,
    unnest_row,
)
from gridloom.plans.ranking import top_per_group

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Pseudocount of known trigrams, so that one unusual word does not disqualify a short text.
_FIT_PRIOR_COUNT = 8
# Hash slots per requested text. Extra slots keep collisions low for rare languages.
_SLOTS_PER_TEXT = 8
_WINDOW_SCHEMA = "lang string, draw bigint, windows binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with its language labels and trigram vocabulary.

    ``usual_shares`` holds, per language, the expected fraction of a held-out text's trigrams found
    in the ``spelling`` vocabulary. All fields are empty or None if there was no training data.
    """

    languages: tuple[str, ...] = ()
    network: byte_network.ByteNetwork | None = None
    spelling: TrigramVocabulary | None = None
    usual_shares: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, score and fit, averaged over its windows.

        Windows are weighted by their count of possible letter bytes, so digits and separator lines
        carry no weight.
        """
        class_ids, (scores, fits) = np.full(len(texts), len(self.languages)), np.zeros(
            (2, len(texts))
        )
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.network is not None and len(valid_idx):
            windows, offsets = byte_network.sliding_windows(
                *_lowercase_bytes(texts.take(valid_idx))
            )
            weights = np.count_nonzero(mask_non_letters(windows), axis=1, keepdims=True)
            totals = np.add.reduceat(
                self.network.probabilities(windows) * weights, offsets[:-1]
            )
            class_ids[valid_idx], scores[valid_idx] = totals.argmax(1), totals.max(
                1
            ) / totals.sum(1)
            n_known, n_trigrams = np.add.reduceat(
                self.spelling.count(windows), offsets[:-1]
            ).T
            n_expected = self.usual_shares[class_ids[valid_idx]] * n_trigrams
            fits[valid_idx] = np.minimum(
                (n_known + _FIT_PRIOR_COUNT) / (n_expected + _FIT_PRIOR_COUNT), 1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, scores, fits], ["lang_pred", "score", "fit"]
        )


def train_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 200_000,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a bounded sample of ``(text, lang)`` rows.

    The sample has up to ``texts_per_language`` texts per language and ``max_texts`` in total. The
    executors sample enough windows for ``steps`` training steps, at random offsets in those texts.
    Sampling depends only on the texts and labels, not on row order or partitioning. Rows with a
    null label or no letters are ignored.
    """
    rows = labelled.select(
        col("lang").cast("string"), coalesce_empty("text").alias("text")
    )
    valid_rows = rows.filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    hashed = valid_rows.withColumn("draw", random_bits(seed, "sample", "text"))
    # Sample by hash to avoid shuffling the texts and to deduplicate the sample. Only the minimum
    # hash per slot is ranked, so even the most common language sends few rows to its task.
    slot = pmod("draw", lit(_SLOTS_PER_TEXT * texts_per_language)).alias("slot")
    min_hashes = (
        hashed.groupBy("lang", slot).agg(F.min("draw").alias("draw")).drop("slot")
    )
    ranked = top_per_group(min_hashes, ["lang"], [col("draw")], texts_per_language)
    n_languages = count_if(col("place") == 1).over(Window.partitionBy())
    n_texts = count("*").over(Window.partitionBy("lang"))
    n_windows = ceil(steps * byte_network.BATCH_SIZE / n_languages / n_texts).alias(
        "n_windows"
    )
    sample_keys = (
        ranked.orderBy("place", "draw")
        .limit(max_texts)
        .select("lang", "draw", n_windows)
    )

    texts = hashed.join(broadcast(sample_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    sample = texts.mapInArrow(
        as_arrow_mapper(_sample_training_windows, _WINDOW_SCHEMA), _WINDOW_SCHEMA
    ).toArrow()
    if not len(sample):
        return LanguageModel()
    sample = sample.sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    ).combine_chunks()
    labels = sample["lang"].chunk(0).dictionary_encode()
    data, offsets = flat_bytes(sample["windows"].chunk(0))
    windows = data.reshape(-1, byte_network.WINDOW_BYTES)
    text_idx = np.arange(len(sample)).repeat(
        np.diff(offsets) // byte_network.WINDOW_BYTES
    )
    class_ids = labels.indices.to_numpy().astype(np.int64)
    network = byte_network.train_network(windows, class_ids[text_idx], steps, seed)
    languages = tuple(labels.dictionary.to_pylist())
    return LanguageModel(
        languages, network, *fit_trigram_vocabulary(windows, text_idx, class_ids)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``fit``, computed from ``text`` only.

    The score is relative to the model's known languages. The fit, from 0 to 1, compares the text's
    trigram vocabulary coverage with that of held-out texts, and is low for unknown languages.

    Texts that are null or have no letters get ``und`` with a score and fit of 0, as do all texts if
    the model has no languages. Ties are broken by language name. A long text needs about twenty
    times its size in memory. Existing columns with the output names are overwritten; other columns
    and duplicate rows are preserved.
    """
    rows = repartition_if_small(
        nest_row(documents, text=coalesce_empty("text")), "text"
    )
    predicted = rows.select("row", _prediction_column(model).alias("found"))
    return unnest_row(predicted.select("row", "found.*"), "lang_pred", "score", "fit")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_fit: float = 0.6,
) -> DataFrame:
    """Return the unmodified rows whose language is in ``languages`` (default: all known languages).

    The default ``min_fit`` is low enough to keep very short texts and those mixing known languages.
    """
    rows = repartition_if_small(
        nest_row(documents, text=coalesce_empty("text")), "text"
    )
    prediction = _prediction_column(model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return unnest_row(rows.filter(is_allowed & (prediction["fit"] >= min_fit)))


def _prediction_column(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([model.predict(batch["text"]) for batch in batches])

    return predict("text")


def _sample_training_windows(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        data, offsets = _lowercase_bytes(batch["text"])
        rows = iter_rows([batch.select(["lang", "draw", "n_windows"])])
        for (lang, text_hash, n_windows), (start, stop) in zip(rows, pairwise(offsets)):
            rng = np.random.default_rng(text_hash % 2**64)
            yield lang, text_hash, byte_network.sample_windows(
                data[start:stop], n_windows, rng
            ).tobytes()


def _lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flat_bytes(pc.utf8_lower(texts))
