"""Detect benchmark passages in training text, even when individual words have been substituted.

A *spaced seed* is a hash of the words at the 1 positions of a mask; the 0 positions are wildcards.
Matching seeds give candidate alignments of a document with a benchmark item, which are then verified
word by word. The implementation uses only built-in DataFrame functions.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridloom.llm.tables import (
    attach,
    nest_row,
    coalesce_empty,
    repartition_if_small,
    store,
    store_with_count,
    unnest_row,
)
from gridloom.plans.joins import lookup_join, pair_join
from gridloom.plans.workspace import tidy

_WORD_CHARS = r"\p{L}\p{N}\p{M}"
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
# Listing a-z first skips the Unicode script lookup for the most common letters.
_WORD_PATTERN = (
    rf"[a-z[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_WORD_CHARS}]\p{{M}}*"
)
# Ids may be null or shared by different texts, so documents are keyed on both id and text.
_DOCUMENT_KEYS = ["id_hash", "text_hash"]


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    A shorter item is treated as a single window, with the substitution limit scaled proportionally
    and rounded down. Items under ``min_words`` are ignored. The ``masks`` must be lossless: for any
    placement of the substitutions, some mask must fit in the window with no 1 on a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window or self.min_words < 1:
            raise ValueError("an overlap must have at least one equal word")
        if not self._is_lossless(self.masks, self.window):
            raise ValueError(f"the masks {self.masks} miss some overlaps")

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return lossless masks for ``width`` words; for short items, the highest-weight periodic mask."""
        if width == self.window:
            return self.masks
        lengths = range(1, width + 1)
        periodic_masks = (
            ((run * "1" + "0") * width)[:span] for span in lengths for run in lengths
        )
        lossless_masks = (
            mask for mask in periodic_masks if self._is_lossless([mask], width)
        )
        return (max(lossless_masks, key=lambda mask: mask.count("1")),)

    def _is_lossless(self, masks: Sequence[str], width: int) -> bool:
        placements = [
            {shift + offset for offset in _set_bit_positions(mask)}
            for mask in masks
            for shift in range(width - len(mask) + 1)
        ]
        mismatch_sets = combinations(
            range(width), width * self.substitutions // self.window
        )
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in mismatch_sets
        )


@tidy
def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find the alignments of ``(doc_id, text)`` with ``(item_id, text)`` that contain an overlap.

    Returns ``(doc_id, item_id, start_word, end_word, matched_words)``: the document span from the
    first to the last overlapping window, and the number of words in it that match the item. Words
    are runs of letters and digits, compared case-insensitively; in scripts without spaces, such as
    Chinese, each character is a word. Null and empty texts match nothing, documents and items with
    null ids are included, duplicate rows count once, and other columns are ignored. A task holds the
    words of one text in memory at a time, which takes about six times the size of the text.
    """
    return (
        _find_raw_overlaps(documents, benchmark, rule).drop(*_DOCUMENT_KEYS).distinct()
    )


@tidy
def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the maximum ``matched_words`` for each input row.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    overlaps = _find_raw_overlaps(documents, benchmark, rule)
    best_matches = overlaps.groupBy(*_DOCUMENT_KEYS).agg(
        F.max("matched_words").alias("matched_words")
    )
    keyed_docs = (
        documents.select("doc_id", "text")
        .withColumns(_document_key_columns())
        .drop("text")
    )
    return attach(
        keyed_docs, store_with_count(best_matches), _DOCUMENT_KEYS, "left"
    ).select(
        "doc_id",
        isnotnull("matched_words").alias("contaminated"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
    )


@tidy
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark, regardless of id. Other rows are unchanged."""
    contaminated = store_with_count(
        _find_raw_overlaps(documents, benchmark, rule)
        .select(*_DOCUMENT_KEYS)
        .distinct()
    )
    return unnest_row(
        attach(
            nest_row(documents, **_document_key_columns()),
            contaminated,
            _DOCUMENT_KEYS,
            "left_anti",
        )
    )


def _find_raw_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the rows of ``find_overlaps`` before deduplication, with their document key columns."""
    texts = repartition_if_small(
        documents.select("doc_id", coalesce_empty("text").alias("text")), "doc_id"
    )
    texts = texts.withColumns(_document_key_columns())
    items = benchmark.select("item_id", coalesce_empty("text").alias("text")).distinct()
    items = items.select(
        xxhash64("item_id", "text").alias("item"), "item_id", _tokenize_words()
    )
    items = items.filter(size("words") >= rule.min_words)
    items = items.withColumn("width", least(size("words"), lit(rule.window)))

    # Generate document seeds only for the masks that some item needs.
    widths_by_mask = defaultdict(list)
    for width in sorted({rule.window, *items.agg(collect_set("width")).first()[0]}):
        for mask in rule.masks_for(width):
            widths_by_mask[mask].append(width)
    mask_filters = {
        mask: col("width").isin(widths) for mask, widths in widths_by_mask.items()
    }
    item_seeds = _generate_seeds(items, ["item", "width"], mask_filters).selectExpr(
        "item", "at AS item_at", "seed"
    )
    item_seeds = store_with_count(item_seeds)
    doc_seeds = _generate_seeds(
        texts.select(*_DOCUMENT_KEYS, _tokenize_words()),
        _DOCUMENT_KEYS,
        dict.fromkeys(mask_filters, True),
    )
    if item_seeds.is_small:
        hits = doc_seeds.join(broadcast(item_seeds.rows), "seed")
    else:
        hits = pair_join(doc_seeds, item_seeds.rows, ["seed"])
    shift = (col("at") - col("item_at")).alias("shift")
    alignments = store_with_count(
        hits.groupBy(*_DOCUMENT_KEYS, "item", shift).agg(
            F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit")
        )
    )

    candidate_keys = store_with_count(
        alignments.rows.select(*_DOCUMENT_KEYS).distinct()
    )
    tokenized = attach(texts, candidate_keys, _DOCUMENT_KEYS, "left_semi").select(
        "doc_id", *_DOCUMENT_KEYS, _tokenize_words()
    )
    excerpts = _extract_hit_context(attach(tokenized, alignments, _DOCUMENT_KEYS), rule)
    return _verify_candidates(lookup_join(store(excerpts), items, ["item"]), rule)


def _document_key_columns() -> dict[str, Column]:
    return dict(
        zip(_DOCUMENT_KEYS, [xxhash64("doc_id"), xxhash64(coalesce_empty("text"))])
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")


def _generate_seeds(
    tokenized: DataFrame, keys: Sequence[str], mask_filters: dict[str, Column | bool]
) -> DataFrame:
    """Generate a ``(*keys, at, seed)`` row for each applicable mask at each position where it fits."""
    position, hashes = col("at"), col("hashes")
    seeds = [
        when(
            (position + len(mask) <= size(hashes)) & condition,
            xxhash64(
                lit(mask_id),
                *(
                    get(hashes, position + offset)
                    for offset in _set_bit_positions(mask)
                ),
            ),
        )
        for mask_id, (mask, condition) in enumerate(mask_filters.items())
    ]
    hashed = tokenized.select(
        *keys, transform("words", lambda w: xxhash64(w)).alias("hashes")
    )
    # posexplode_outer stops the optimizer from inferring a non-empty filter that re-tokenizes each text.
    exploded = hashed.select(
        *keys, hashes, posexplode_outer(hashes).alias("at", "word")
    )
    return exploded.select(
        *keys, position, explode(array(*seeds)).alias("seed")
    ).dropna(subset="seed")


def _extract_hit_context(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Extract the words of every window that contains a hit, starting at item position ``low``."""
    low = greatest(col("first_hit") - rule.window, -col("shift"), lit(0))
    excerpt = F.slice(
        "words", low + col("shift") + 1, col("last_hit") + rule.window - low
    )
    return aligned.select(
        *_DOCUMENT_KEYS,
        "doc_id",
        "item",
        "shift",
        low.alias("low"),
        excerpt.alias("excerpt"),
    )


def _verify_candidates(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    length = least(size("excerpt"), size("words") - col("low"))
    match_flags = zip_with(
        F.slice("excerpt", 1, length),
        F.slice("words", col("low") + 1, length),
        lambda doc_word, item_word: (doc_word == item_word).cast("int"),
    )
    compared = candidates.select(
        *_DOCUMENT_KEYS,
        "doc_id",
        "item_id",
        (col("low") + col("shift")).alias("origin"),
        "width",
        expr(f"width - width * {rule.substitutions} div {rule.window}").alias("needed"),
        match_flags.alias("equal"),
    )

    def count_matches(start: Column, n_words: Column) -> Column:
        return aggregate(
            F.slice("equal", start + 1, n_words), lit(0), lambda acc, x: acc + x
        )

    width = col("width")
    min_matches = col("needed")
    window_starts = F.filter(
        sequence(lit(0), size("equal")),
        lambda start: (start + width <= size("equal"))
        & (count_matches(start, width) >= min_matches),
    )
    start = array_min("windows")
    end = array_max("windows") + width
    return (
        compared.withColumn("windows", window_starts)
        .filter(size("windows") > 0)
        .select(
            *_DOCUMENT_KEYS,
            "doc_id",
            "item_id",
            (col("origin") + start).alias("start_word"),
            (col("origin") + end).alias("end_word"),
            count_matches(start, end - start).alias("matched_words"),
        )
    )
