"""Linear-time HTML tokenizer. The standard library's parser takes quadratic time on unclosed tags."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# As in a browser, unclosed markup extends to the end of the page, which avoids rescanning after a failed match.
_MARKUP = re.compile(
    r"""
    <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End tag patterns for elements whose content is raw text rather than markup.
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Self-closing syntax is only recognized on these elements and their descendants.
_FOREIGN_TAGS = ("math", "svg")
# Numeric entities with thousands of digits would exceed Python's integer string conversion limit.
_OVERSIZED_NUMERIC_ENTITY = re.compile(r"&#\d{100,};?")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def tokenize(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercase names and the decoded text between them, skipping comments and declarations."""
    position = foreign_depth = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield _decode(html[position : markup.start()])
        position = markup.end()
        name = (markup["name"] or "").lower()
        if markup["end"]:
            foreign_depth -= name in _FOREIGN_TAGS and foreign_depth > 0
            yield EndTag(name)
        elif name:
            attr_matches = _ATTRIBUTE.findall(markup["attributes"])
            yield StartTag(
                name,
                {
                    key.lower(): "".join(value_groups)
                    for key, *value_groups in attr_matches
                },
            )
            if markup["attributes"].endswith("/") and (
                foreign_depth or name in _FOREIGN_TAGS
            ):
                yield EndTag(name)
            elif name in _FOREIGN_TAGS:
                foreign_depth += 1
            elif name in _RAW_TEXT_END:
                start = position
                position = _RAW_TEXT_END[name].search(html, position).start()
                yield _decode(html[start:position])
    yield _decode(html[position:])


def _decode(text: str) -> str:
    return unescape(_OVERSIZED_NUMERIC_ENTITY.sub("�", text)) if "&" in text else text
