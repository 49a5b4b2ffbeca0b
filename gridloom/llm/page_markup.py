"""Select the main-content blocks of a page from its markup, after site template removal.

Semantic tags such as ``nav`` and ``article`` are trusted. Attribute names are only hints: on their
own they do not remove the element containing most of the remaining text, unless it is both short
and clearly named as boilerplate. Reader comments can be longer than the article, so they are
removed whenever other content remains.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, compress
from operator import itemgetter

from gridloom.llm.html_outline import HEADING_TAGS, Element, Outline

Mask = list[bool]

ROOT_TAGS = frozenset(["article", "main"])

# Text at least this long can be the page body even if its element has a boilerplate name.
_MIN_BODY_CHARS = 200

_ASIDE_TAGS = frozenset("aside button dialog footer menu nav select".split())
# Words in class, id and role attributes that indicate ads, reader comments and other boilerplate.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sharing sidebar social sponsor subscribe toolbar widget".split()
)
# Heading and section ids are usually generated from the title, so only these words count in them.
_ANCHOR_WORDS = _ADVERT_WORDS | {"comment", "comments", "disqus"}
# Modifiers such as has-comments or ads-enabled describe an element's state, not its type.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|no|show|tag|with|without)[-_]|[-_](?:closed|disabled|enabled|open)$"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
_WORD_PATTERN = re.compile("[a-z]+")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|(?:^|["'])\s+hidden(?![\w-])""", re.IGNORECASE
)


def parse_outline(page: str) -> Outline:
    """Parse a page into an outline, skipping hidden and definite-boilerplate inline elements."""

    def should_skip(attributes: str) -> bool:
        is_hidden = _HIDDEN_PATTERN.search(attributes) is not None
        return is_hidden or any(
            map(_is_definite_boilerplate, _attribute_word_sets(attributes))
        )

    return Outline(page, should_skip)


def select_main_blocks(outline: Outline, active: Mask, use_hints: bool = True) -> Mask:
    """Return a mask of the main-content blocks. Only ``active`` blocks are selected or counted."""
    roots = [element for element in outline.elements if element.tag in ROOT_TAGS]
    in_root = covered_block_mask(len(active), roots)
    by_category = defaultdict(list)
    for element, extends_outside in zip(
        outline.elements, containing_element_mask(outline.elements, _mask_not(in_root))
    ):
        by_category[_classify_element(element, is_inside=not extends_outside)].append(
            element
        )
    named, hinted = by_category["named"], by_category["hinted"] if use_hints else []

    active = _exclude_elements(active, by_category["aside"])
    hinted_without_comments = _disjoint_elements(
        hinted, covered_block_mask(len(active), by_category["comments"])
    )
    if any(
        _exclude_elements(
            active, by_category["comments"] + named + hinted_without_comments
        )
    ):
        active = _exclude_elements(active, by_category["comments"])
    if outline.tags & ROOT_TAGS:
        # If the page marks up its article, boilerplate candidates disjoint from it are not the body.
        candidates = (
            named
            + by_category["comments"]
            + (hinted if any(_mask_and(active, in_root)) else [])
        )
        articles = [root for root in roots if root.tag == "article"]
        titled = list(
            compress(
                articles,
                containing_element_mask(
                    articles, _restrict_to_tag(outline, active, "h1")
                ),
            )
        )
        active = _exclude_elements(
            active,
            _disjoint_elements(
                candidates, covered_block_mask(len(active), titled or roots)
            ),
        )
    if roots and not any(_exclude_elements(_mask_and(active, in_root), named + hinted)):
        # The article is inside a wrapper whose name is a false positive for boilerplate.
        _, root = max(
            zip(_count_chars_per_element(outline, active, roots), roots),
            key=itemgetter(0),
        )
        hinted = [
            element
            for element in hinted
            if element.first > root.first or element.stop < root.stop
        ]
    return _select_article_blocks(
        outline, _remove_boilerplate(outline, active, named, hinted)
    )


def covered_block_mask(n_blocks: int, elements: Iterable[Element]) -> Mask:
    """Return a mask of the blocks contained in any of the elements."""
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def containing_element_mask(elements: Iterable[Element], block_mask: Mask) -> Mask:
    """Return a mask of the elements that contain any block selected by ``block_mask``."""
    prefix_sums = [0, *accumulate(block_mask)]
    return [
        prefix_sums[element.stop] > prefix_sums[element.first] for element in elements
    ]


def _select_article_blocks(outline: Outline, active: Mask) -> Mask:
    """Select the blocks inside articles, unless the articles are teasers next to a longer body."""
    in_main, in_article, in_title = (
        _restrict_to_tag(outline, active, tag) for tag in ("main", "article", "h1")
    )
    rest = _mask_and(in_main if any(in_main) else active, _mask_not(in_article))
    article_is_titled, rest_is_titled = (
        any(_mask_and(mask, in_title)) for mask in (in_article, rest)
    )
    if any(in_main):
        may_be_body = rest_is_titled or not article_is_titled
    else:
        may_be_body = (
            rest_is_titled > article_is_titled
            and _count_chars(outline, rest) >= _MIN_BODY_CHARS
        )
    are_teasers = may_be_body and _count_chars(outline, rest) > _count_chars(
        outline, in_article
    )
    return rest if are_teasers or not any(in_article) else in_article


def _remove_boilerplate(
    outline: Outline, active: Mask, named: list[Element], hinted: list[Element]
) -> Mask:
    """Remove the boilerplate candidates that cannot be the page body."""

    def is_body(size: int, total: int, is_named: bool) -> bool:
        is_only_option = size == total or not outline.tags & ROOT_TAGS
        return 2 * size > total and (
            size >= _MIN_BODY_CHARS or (is_only_option and not is_named)
        )

    candidates = [(element, True) for element in named] + [
        (element, False) for element in hinted
    ]
    while candidates:
        total, sizes = _count_chars(outline, active), _count_chars_per_element(
            outline, active, (e for e, _ in candidates)
        )
        keep_mask = [
            is_body(size, total, is_named)
            for size, (_, is_named) in zip(sizes, candidates)
        ]
        if all(keep_mask):
            break
        # Remove smaller candidates first: the largest may then turn out to be the only content.
        max_size = max(sizes)
        smaller_mask = [
            not keep and size < max_size for keep, size in zip(keep_mask, sizes)
        ]
        drop_mask = smaller_mask if any(smaller_mask) else _mask_not(keep_mask)
        active = _exclude_elements(
            active, (element for element, _ in compress(candidates, drop_mask))
        )
        candidates = list(compress(candidates, _mask_not(drop_mask)))
    return active


def _classify_element(element: Element, is_inside: bool) -> str | None:
    """Classify an element by its markup. ``is_inside`` means within ``article`` or ``main``.

    A definite boilerplate name gives ``named``; a name that merely contains a boilerplate word
    gives ``hinted``.
    """
    tag, attributes = element.tag, element.attributes
    if tag in _ASIDE_TAGS or (attributes and _HIDDEN_PATTERN.search(attributes)):
        return "aside"
    word_sets = _attribute_word_sets(
        attributes, has_anchor=tag in HEADING_TAGS or (tag == "section" and is_inside)
    )
    words = set().union(*word_sets)
    if words & _COMMENT_WORDS:
        return "comments"
    if tag in ROOT_TAGS:
        return None
    if any(map(_is_definite_boilerplate, word_sets)):
        return "named"
    # A header inside the article contains its headline, so it is not boilerplate.
    is_header = (tag == "header" or "header" in words) and not is_inside
    return (
        "hinted" if tag == "form" or is_header or words & _BOILERPLATE_WORDS else None
    )


def _attribute_word_sets(attributes: str, has_anchor: bool = False) -> list[set[str]]:
    """Return the word set of each class, id and role name that can identify the element's type."""
    word_sets = []
    for attribute, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes.lower()):
        for name in value.strip("\"'").split():
            words = (
                set()
                if _MODIFIER_PATTERN.search(name)
                else set(_WORD_PATTERN.findall(name))
            )
            if words and not (
                has_anchor and attribute == "id" and words - _ANCHOR_WORDS
            ):
                word_sets.append(words)
    return word_sets


def _is_definite_boilerplate(words: set[str]) -> bool:
    return words <= _BOILERPLATE_WORDS or bool(words & _ADVERT_WORDS)


def _restrict_to_tag(outline: Outline, block_mask: Mask, tag: str) -> Mask:
    return _mask_and(
        block_mask,
        covered_block_mask(
            len(block_mask), (e for e in outline.elements if e.tag == tag)
        ),
    )


def _disjoint_elements(elements: list[Element], block_mask: Mask) -> list[Element]:
    return list(
        compress(elements, _mask_not(containing_element_mask(elements, block_mask)))
    )


def _count_chars(outline: Outline, block_mask: Mask) -> int:
    return sum(map(len, compress(outline.blocks, block_mask)))


def _count_chars_per_element(
    outline: Outline, block_mask: Mask, elements: Iterable[Element]
) -> list[int]:
    prefix_sums = [
        0,
        *accumulate(
            len(block) * selected for block, selected in zip(outline.blocks, block_mask)
        ),
    ]
    return [
        prefix_sums[element.stop] - prefix_sums[element.first] for element in elements
    ]


def _exclude_elements(block_mask: Mask, elements: Iterable[Element]) -> Mask:
    return _mask_and(
        block_mask, _mask_not(covered_block_mask(len(block_mask), elements))
    )


def _mask_and(left: Mask, right: Mask) -> Mask:
    return [a and b for a, b in zip(left, right)]


def _mask_not(mask: Mask) -> Mask:
    return [not flag for flag in mask]
