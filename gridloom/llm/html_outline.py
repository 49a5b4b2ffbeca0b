"""Parse an HTML page into text blocks and their enclosing elements, each with a subtree hash.

Only block elements are tracked. As in a browser, missing end tags are implied and unmatched ones
are ignored, so any input parses. The parser is iterative, so nesting may be arbitrarily deep.
"""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import xxhash

_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section select summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_CLASS_PREFIX_PATTERN = re.compile(
    r"""(?<![\w-])class\s*=\s*["']?\s*([^\s\d"']*)""", re.IGNORECASE
)
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])"
    rf"{_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)


@dataclass(slots=True)
class Element:
    """A block element spanning the page's text blocks from ``first`` to ``stop`` (exclusive).

    ``digest`` hashes its tag, text and children but not attributes, which are often page-specific.
    ``place`` hashes its DOM path: each element's tag and first class, truncated at the first digit.
    """

    tag: str
    attributes: str
    first: int
    place: int = 0
    stop: int = 0
    digest: bytes = b""
    content: list[bytes] = field(default_factory=list)


class Outline:
    """A page's non-empty text ``blocks`` in document order, and the ``elements`` containing them.

    An inline element is dropped if its attributes match ``is_excluded`` and it ends within its block.
    """

    def __init__(
        self, page: str, is_excluded: Callable[[str], bool] = lambda attributes: False
    ):
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0)]
        self._open_tags: Counter[str] = Counter()
        # Per inline tag, a stack of open elements: the starting fragment index if excluded, or None.
        self._open_inline: dict[str, list[int | None]] = {}

        fragments, position = [], 0
        for markup in _MARKUP_PATTERN.finditer(page):
            if markup.start() > position:
                fragments.append(html.unescape(page[position : markup.start()]))
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "br":
                fragments.append(" ")
            elif tag == "hr":
                self._end_block(fragments)
            elif tag in _BLOCK_TAGS:
                self._end_block(fragments)
                if markup["end"]:
                    self._close(tag)
                else:
                    self._start(tag, markup["attributes"])
            elif markup["end"]:
                self._close_inline(tag, fragments)
            elif markup["attributes"] and is_excluded(markup["attributes"]):
                self._open_inline.setdefault(tag, []).append(len(fragments))
            elif tag in self._open_inline:
                self._open_inline[tag].append(None)
        self._end_block([*fragments, html.unescape(page[position:])])
        while len(self._open) > 1:
            self._close_innermost()

    @property
    def tags(self) -> set[str]:
        """The tags of all block elements, including empty ones."""
        return set(self._open_tags)

    def _end_block(self, fragments: list[str]) -> None:
        if block := " ".join("".join(fragments).split()):
            self.blocks.append(block)
            self._open[-1].content.append(block.encode())
        fragments.clear()
        self._open_inline.clear()

    def _close_inline(self, tag: str, fragments: list[str]) -> None:
        if (
            self._open_inline.get(tag)
            and (start := self._open_inline[tag].pop()) is not None
        ):
            del fragments[start:]

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close_innermost()
        class_match = attributes and _CLASS_PREFIX_PATTERN.search(attributes)
        path_segment = f"{tag}.{class_match[1]}" if class_match else tag
        path_hash = (
            xxhash.xxh64_intdigest(path_segment.encode(), seed=self._open[-1].place)
            >> 1
        )
        self._open.append(Element(tag, attributes, len(self.blocks), path_hash))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.content:
            element.stop = len(self.blocks)
            content = b"\0".join([element.tag.encode(), *element.content])
            element.digest = xxhash.xxh3_64_digest(content)
            element.content.clear()
            self._open[-1].content.append(element.digest)
            self.elements.append(element)
