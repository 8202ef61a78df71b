"""Lenient HTML parser that builds a tree of block elements with runs of visible text as leaves."""

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

from reviewtide.llm.html_tokens import EndTag, StartTag, tokenize

TEXT, ROOT, OTHER = "#text", "#root", "#other"

# HTML elements grouped by layout role.
BLOCK_TAGS = (
    *(TEXT, ROOT, OTHER),
    *"address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure".split(),
    *"footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary".split(),
    *"table tbody td tfoot th thead tr ul".split(),
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output picture q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_NODE_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "caption"},
}

# Keyword patterns that identify page sections in class, id and role attributes.
HINTS = {
    "content": r"article|content\b|\bmain\b|\bpost\b|\bentry|\bstory|\bprose\b",
    "menu": r"\bnav|nav\b|menu|crumb|pagination|\bpager\b|toolbar|\bskip\b",
    "header": r"header|\bhead\b|masthead|\btop ?bar\b|\blogo\b",
    "footer": r"footer|\bfoot\b|copyright|\blegal\b|contentinfo|colophon|imprint",
    "sidebar": r"\ba?side|widget|\brail\b|complementary",
    "links": r"related|recommend|popular|trending|teaser|\bshar(e|ing)|social|\btags\b|byline|\bmeta\b",
    "notice": r"cookie|consent|gdpr|notice|\balert|modal|popup|dialog|overlay|disclaimer|paywall|announce",
    "form": r"subscri|newsletter|\bsign ?up\b|\blog ?in\b|\bsearch\b",
    "advert": r"\bad(s|box|slot|sense|unit)?\b|advert|sponsor|promo|banner",
    "comments": r"comment(?!ary)|\brepl(y|ies)\b|discuss|\brespon(d|ses?)\b|\bthread\b|feedback|reaction",
}
_HINT_PATTERNS = [re.compile(pattern) for pattern in HINTS.values()]
_HINT_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_NAME_DELIMITER = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(comments?|replies|responses)( \(\d+\))?", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}

Attributes = dict[str, str]


class Node(NamedTuple):
    """A block element or a run of text. `names` is a checksum of an element's classes and id, 0 if it has none."""

    parent: int
    depth: int
    tag: int
    hints: int = 0
    names: int = 0
    characters: int = 0
    linked: int = 0


class Page:
    """A parsed page with its `title`, its `nodes` in document order, and one entry in `blocks` per text node.

    Within a block, entities are decoded and whitespace is collapsed. A single `<br>` is whitespace, and two in a row
    end the block. Unknown elements are treated as inline inside a paragraph, a heading or a run of text.
    """

    def __init__(self, html: str | None):
        self.title = ""
        self.blocks = []
        self.nodes = [Node(-1, 0, _TAG_IDS[ROOT])]
        # Stack of open block elements as (tag, node index). The index is None for hidden elements.
        self._open = [(ROOT, 0)]
        self._open_counts = Counter()
        self._pieces = []
        self._linked = 0
        self._link_depth = None
        self._after_break = False
        self._has_text = False
        # The element being skipped, and open tag counts for it and its descendants.
        self._skipped_tag = None
        self._skipped_counts = Counter()
        for token in tokenize((html or "").removeprefix("\ufeff")):
            match token:
                case StartTag(tag, attrs):
                    self._start_tag(tag, attrs)
                case EndTag(tag):
                    self._end_tag(tag)
                case text:
                    self._text(text)
        self._end_block()

    def _start_tag(self, tag: str, attrs: Attributes) -> None:
        if self._skipped_tag:
            self._skipped_counts[tag] += 1
        elif tag in _NON_NODE_TAGS:
            return
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _NON_PROSE_TAGS or (self._is_inline(tag) and _is_hidden(attrs)):
            self._skipped_tag, self._skipped_counts = tag, Counter([tag])
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attrs else None
        elif not self._is_inline(tag):
            self._open_block(tag, attrs)

    def _is_inline(self, tag: str) -> bool:
        if tag in _INLINE_TAGS or tag in _TAG_IDS:
            return tag in _INLINE_TAGS
        return (
            self._has_text
            or self._open[-1][0] == "p"
            or self._open[-1][0] in _HEADING_TAGS
        )

    def _end_tag(self, tag: str) -> None:
        if self._skipped_tag and self._skipped_counts[tag]:
            self._skipped_counts[tag] -= 1
            if not self._skipped_counts[self._skipped_tag]:
                self._skipped_tag = None
        elif tag == "a":
            self._link_depth = None
        elif self._open_counts[tag]:
            self._skipped_tag = None
            self._end_block()
            while self._close_innermost() != tag:
                continue

    def _text(self, data: str) -> None:
        if self._skipped_tag == "title":
            self.title += data
        elif not self._skipped_tag:
            self._pieces.append(data)
            self._has_text = self._has_text or bool(data.strip())
            self._linked += len(data) if self._link_depth else 0
            self._after_break = self._after_break and data.isspace()

    def _open_block(self, tag: str, attrs: Attributes) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        parent, node_index = self._open[-1][1], None
        if parent is not None and not _is_hidden(attrs):
            node_index = len(self.nodes)
            node_tag = tag if tag in _TAG_IDS else OTHER
            names = [
                value
                for name, value in attrs.items()
                if value and name in _HINT_ATTRIBUTES
            ]
            name_features = _parse_element_names(
                " ".join([tag, *names] if node_tag == OTHER else names)
            )
            self.nodes.append(
                Node(parent, len(self._open), _TAG_IDS[node_tag], *name_features)
            )
        self._open.append((tag, node_index))
        self._open_counts[tag] += 1

    def _close_innermost(self) -> str:
        if self._link_depth == len(self._open):
            self._link_depth = None
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        parent = self._open[-1][1]
        if text and parent is not None:
            self.blocks.append(text)
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                Node(
                    parent,
                    len(self._open),
                    _TAG_IDS[TEXT],
                    characters=len(text),
                    linked=link_chars,
                )
            )
            if self._open[-1][0] in _HEADING_TAGS:
                self._read_heading(parent, text)
        self._pieces, self._linked, self._after_break, self._has_text = (
            [],
            0,
            False,
            False,
        )

    def _read_heading(self, heading_index: int, text: str) -> None:
        """Update the hints of a heading, and of its parent if the heading is the first child.

        A comment section heading adds the `comments` hint. Otherwise, if the class or id of the heading or its section
        is just a slug of the heading text, it is treated as a link anchor and that element's hints are cleared.
        """
        parent_indices = (
            [heading_index - 1]
            if self.nodes[heading_index].parent == heading_index - 1 > 0
            else []
        )
        slug_checksum = _parse_element_names("-".join(text.lower().split()))[1]
        for index in (heading_index, *parent_indices):
            node = self.nodes[index]
            if _COMMENTS_HEADING.fullmatch(text):
                self.nodes[index] = node._replace(
                    hints=node.hints | _parse_element_names("comments")[0]
                )
            elif node.names == slug_checksum and (
                index == heading_index or node.tag == _TAG_IDS["section"]
            ):
                self.nodes[index] = node._replace(hints=0)


@lru_cache(maxsize=4096)
def _parse_element_names(names: str) -> tuple[int, int]:
    """Return a bitmask of the `HINTS` matching an element's names, and a checksum of the names."""
    name_words = _NAME_DELIMITER.sub(" ", names).lower()
    hints = sum(
        1 << bit
        for bit, pattern in enumerate(_HINT_PATTERNS)
        if pattern.search(name_words)
    )
    return hints, crc32(names.encode())


def _is_hidden(attrs: Attributes) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
    )
