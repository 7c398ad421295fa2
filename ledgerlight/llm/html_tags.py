"""Single-pass HTML tokenizer that tolerates malformed input.

Crawled pages are often malformed, and one bad page must not fail a job. Python's built-in HTML parser raises on
malformed declarations and takes quadratic time on unclosed tags. Here, as in a browser, unterminated markup
extends to the end of the page, so no input is scanned twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
TAG_PATTERN = rf"(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<inside>(?:[^=/>]++|{ATTRIBUTE_VALUE_PATTERN}|/(?!>))*+)(?P<empty>/?)>?"
COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\Z))"
DECLARATION_PATTERN = r"[!?/][^>]*+>?"
MARKUP_PATTERN = re.compile(
    f"<(?:{TAG_PATTERN}|{COMMENT_PATTERN}|{DECLARATION_PATTERN})", re.ASCII | re.DOTALL
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# Inside raw text elements, only the matching end tag is treated as markup.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.ASCII | re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    """A start tag. ``inside`` is the unparsed attribute text, and ``place`` is the tag's offset in the page."""

    name: str
    inside: str
    place: int

    def attributes(self) -> dict[str, str]:
        """Return values by lowercased name. Missing values are empty, and duplicate names keep the first value."""
        return {
            name.lower(): "".join(value)
            for name, *value in reversed(ATTRIBUTE_PATTERN.findall(self.inside))
        }


class EndTag(NamedTuple):
    name: str


def tokenize_html(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercased names, and the text between them with character references decoded.

    A self-closing tag yields both a start tag and an end tag. Comments, declarations and the contents of
    ``script``, ``style``, ``textarea`` and ``title`` elements are skipped.
    """
    position = 0
    while markup := MARKUP_PATTERN.search(html, position):
        if position < markup.start():
            yield _decode_entities(html[position : markup.start()])
        position = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        if not markup["end"]:
            yield StartTag(name, markup["inside"], markup.start())
        if markup["end"] or markup["empty"]:
            yield EndTag(name)
        elif name in RAW_TEXT_END_PATTERNS:
            end_match = RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_match.start() if end_match else len(html)
    if position < len(html):
        yield _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    return (
        unescape(DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
