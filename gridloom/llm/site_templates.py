"""Extract the main text of web pages by removing each site's template.

Every block element is hashed with its subtree, the hashes are counted per host, and subtrees that
recur across many of a host's pages are removed. So are subtrees that alternate in one layout
position (a *slot*), such as rotating ads and per-section menus. Frequency counts cannot detect
boilerplate that differs on every page, such as reader comments, or the template of a host with few
pages. Those are detected afterwards from the markup.
"""

from collections import Counter
from collections.abc import Collection
from functools import partial
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from gridloom.llm.buffers import Batches, slice_batches
from gridloom.llm.html_outline import Element, Outline
from gridloom.llm.page_markup import (
    ROOT_TAGS,
    covered_block_mask,
    containing_element_mask,
    select_main_blocks,
    parse_outline,
)
from gridloom.llm.tables import (
    CountedTable,
    attach,
    coalesce_empty,
    repartition_if_small,
    store,
    store_with_count,
    store_with_metrics,
)
from gridloom.plans.workspace import tidy

_SUBTREES_TYPE = pa.list_(pa.struct({"subtree": pa.int64(), "slot": pa.int64()}))
_OUTLINE_SCHEMA = "page long, host long, content long, subtrees array<struct<subtree: long, slot: long>>"


@tidy
def extract_main_text(
    pages: DataFrame,
    min_pages: int = 5,
    min_share: float = 0.6,
    use_markup: bool = True,
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row.

    A subtree is recurring if it appears on at least ``min_pages`` of its host's pages. It counts as
    template if it appears on ``min_share`` of them, or if it recurs in a slot that recurring
    subtrees fill on that share. A slot is a position that occurs once per page and contains none of
    the article. If the markup identifies no article, the longest block is used, including ties.
    Pages with the same content count once, so duplicates of an article never make it template.

    Unless ``use_markup`` is false, ``page_markup`` selects the article from the remaining blocks.
    Blocks are joined with newlines, with character references decoded and whitespace collapsed.

    Null, empty or fully removed html gives an empty text. A page whose url is null or has no host
    belongs to no site. Each page is parsed whole, using up to tens of times its size in memory.
    Null ids and duplicate rows are preserved; other columns are ignored.
    """
    pages = repartition_if_small(
        pages.select("page_id", "url", coalesce_empty("html").alias("html")), "page_id"
    )
    pages = pages.withColumn("page", xxhash64("page_id", "url", "html"))
    pages_with_host = pages.select("page", _host_hash().alias("host"), "html").dropna(
        subset="host"
    )
    outlines = store(
        pages_with_host.mapInArrow(
            partial(_hash_subtrees, use_markup=use_markup), _OUTLINE_SCHEMA
        )
    )
    subtrees = outlines.select("page", "host", "content", inline("subtrees"))
    template = _find_template_subtrees(outlines, subtrees, min_pages, min_share)

    matches_by_page = attach(subtrees, template, ["host", "subtree"]).groupBy("page")
    removals, metrics = store_with_metrics(
        matches_by_page.agg(collect_set("subtree").alias("removed")),
        n_hashes=F.sum(size("removed")),
    )
    pages = attach(
        pages, CountedTable(removals, metrics["n_hashes"] or 0), ["page"], "left"
    )
    schema = pages.select("page_id", "url").schema.toNullable().add("text", "string")
    return pages.mapInArrow(partial(_remove_template, use_markup=use_markup), schema)


def main_text(
    html: str, removed_hashes: Collection[int] = (), use_markup: bool = True
) -> str:
    """Return one page's article text, excluding boilerplate and the ``removed_hashes`` subtrees."""
    outline = _parse_page(html, use_markup)
    candidates = outline.elements if removed_hashes else ()
    template = [
        e
        for e in candidates
        if _digest_to_int(e.digest) in removed_hashes
        or _positional_hash(e) in removed_hashes
    ]
    keep_mask = [
        not is_template
        for is_template in covered_block_mask(len(outline.blocks), template)
    ]
    return "\n".join(
        compress(
            outline.blocks,
            select_main_blocks(outline, keep_mask) if use_markup else keep_mask,
        )
    )


def _find_template_subtrees(
    outlines: DataFrame, subtrees: DataFrame, min_pages: int, min_share: float
) -> CountedTable:
    """Return the ``(host, subtree)`` pairs to remove."""
    n_pages = count_distinct("content")
    host_counts = store_with_count(
        outlines.groupBy("host").agg(n_pages.alias("host_pages"))
    )
    subtree_counts = subtrees.groupBy("host", "slot", "subtree").agg(
        n_pages.alias("n_pages")
    )
    # A subtree counted regardless of position acts as its own slot, so it must reach min_share alone.
    recurring = subtree_counts.filter(col("n_pages") >= min_pages)
    recurring = store(recurring.withColumn("slot", coalesce("slot", "subtree")))
    slot_counts = recurring.groupBy("host", "slot").agg(
        F.sum("n_pages").alias("n_pages")
    )
    meets_min_share = col("n_pages") >= min_share * col("host_pages")
    slots = store_with_count(
        attach(slot_counts, host_counts, ["host"])
        .filter(meets_min_share)
        .select("host", "slot")
    )
    return store_with_count(
        attach(recurring, slots, ["host", "slot"]).select("host", "subtree")
    )


def _parse_page(html: str, use_markup: bool) -> Outline:
    return parse_outline(html) if use_markup else Outline(html)


def _content_hash(outline: Outline) -> int:
    """Hash the article text to detect duplicates. Hints cannot be used until the template is known."""
    main_mask = select_main_blocks(
        outline, [True] * len(outline.blocks), use_hints=False
    )
    return _digest_to_int(
        xxhash.xxh3_64_digest("\n".join(compress(outline.blocks, main_mask)).encode())
    )


def _host_hash() -> Column:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    hostname = regexp_extract(lower(col("url").cast("string")), pattern, 1)
    return when(hostname != "", xxhash64(hostname))


def _hash_subtrees(batches: Batches, use_markup: bool) -> Batches:
    for batch in slice_batches(batches, "html"):
        content_hashes, subtrees = [], []
        for html in batch["html"].to_pylist():
            outline = _parse_page(html, use_markup)
            content_hashes.append(_content_hash(outline))
            subtrees.append(list(_subtree_hashes(outline)))
        yield (
            batch.select(["page", "host"])
            .append_column("content", pa.array(content_hashes, pa.int64()))
            .append_column("subtrees", pa.array(subtrees, _SUBTREES_TYPE))
        )


def _subtree_hashes(outline: Outline) -> set[tuple[int, int | None]]:
    """Return ``(hash, None)`` for each element, plus ``(positional hash, slot)`` if it is in a slot."""
    elements = outline.elements
    blocks = outline.blocks
    roots = [element for element in elements if element.tag in ROOT_TAGS]
    max_length = max(map(len, blocks), default=0)
    article_mask = (
        covered_block_mask(len(blocks), roots)
        if roots
        else [len(block) == max_length for block in blocks]
    )
    position_counts = Counter(element.place for element in elements)
    hashes = set()
    for element, contains_article in zip(
        elements, containing_element_mask(elements, article_mask)
    ):
        hashes.add((_digest_to_int(element.digest), None))
        if position_counts[element.place] == 1 and not contains_article:
            hashes.add((_positional_hash(element), element.place))
    return hashes


def _remove_template(batches: Batches, use_markup: bool) -> Batches:
    for batch in slice_batches(batches, "html"):
        pages = zip(batch["html"].to_pylist(), batch["removed"].to_pylist())
        texts = [
            main_text(html, set(removed_hashes or ()), use_markup)
            for html, removed_hashes in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _positional_hash(element: Element) -> int:
    """Combine a subtree's hash with its position in the page."""
    return _digest_to_int(element.digest) ^ element.place


def _digest_to_int(digest: bytes) -> int:
    return int.from_bytes(digest, signed=True)
