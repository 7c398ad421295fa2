"""Extract text from HTML as one line per block element, recording layout breaks between the lines."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from ledgerlight.llm.html_tags import StartTag, tokenize_html

# Tags grouped by layout effect. Containers end the current line and add a layout break; other blocks only end it.
LANDMARK_TAGS = {"article", "main"}
CONTAINER_TAGS = LANDMARK_TAGS | {
    "aside",
    "center",
    "div",
    "footer",
    "form",
    "nav",
    "table",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | {
        "address",
        "blockquote",
        "body",
        "br",
        "caption",
        "dd",
        "details",
        "dialog",
        "dl",
        "dt",
        "fieldset",
    }
    | {
        "figcaption",
        "figure",
        "header",
        "hgroup",
        "hr",
        "li",
        "menu",
        "ol",
        "p",
        "pre",
        "section",
        "summary",
    }
    | {"td", "th", "tr", "ul"}
)
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
# A start tag implicitly closes an open element from the first set, unless one from the second set lies between them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Elements that contribute no page text, and code elements, where class names are used for syntax highlighting.
NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "dialog",
    "iframe",
    "label",
    "noscript",
    "object",
    "script",
    "select",
}
NON_TEXT_TAGS |= {"style", "svg", "template", "textarea", "title", "video"}
CODE_TAGS = {"code", "pre"}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "footer", "menu", "nav"}
BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share|sidebar|social|sponsor\w*"
    r"|subscribe|widgets?"
)
# Words that only describe position or structure, so they do not weaken a boilerplate match.
NEUTRAL_WORD_PATTERN = re.compile(
    r"(?:area|article|bar|block|body|bottom|box|button|col|container|form|global|header|icon|inline|inner|item|left"
    r"|link|list|main|page|panel|post|primary|reader|right|secondary|section|signup|site|slot|stories|text|thread|top"
    r"|unit|user|wrap|wrapper)s?"
)
# Boilerplate words that also appear in the class names and ids of article content.
AMBIGUOUS_WORDS = {"comment", "notice", "related", "social", "widget"}
LAYOUT_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}


class BoilerplateLikelihood(IntEnum):
    """How strongly the markup indicates boilerplate. ``DOUBTFUL`` elements are down-weighted rather than removed."""

    NONE, DOUBTFUL, LIKELY, CERTAIN = range(4)


@dataclass(eq=False)
class ElementSpan:
    """An element spanning the line numbers from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    suspicion: BoilerplateLikelihood
    first: int
    stop: int = 0

    def __contains__(self, line: Line) -> bool:
        return self.first <= line.number < self.stop


class Line(NamedTuple):
    """A block of extracted text and its layout context.

    ``gap`` counts the preceding layout breaks. ``box`` and ``landmark`` are the innermost enclosing container and
    landmark, if any. ``heading`` is the heading tag if the line is a heading, and ``doubt`` is an enclosing
    element that may be boilerplate.
    """

    number: int
    text: str
    linked_chars: int
    gap: int
    heading: str | None
    box: ElementSpan | None
    landmark: ElementSpan | None
    doubt: ElementSpan | None = None


class _Element(NamedTuple):
    tag: str = ""
    own: ElementSpan | None = None
    hidden: bool = False
    heading: str | None = None
    box: ElementSpan | None = None
    landmark: ElementSpan | None = None


def extract_lines(html: str) -> list[Line]:
    """Return the page's text blocks with entities decoded, whitespace collapsed and clear boilerplate removed.

    Some sites wrap the whole page in a form or in an element named like a sidebar. An element whose content
    identifies it as such a wrapper is never treated as boilerplate, regardless of its name.
    """
    extractor = _LineExtractor()
    lines = extractor.read(html)
    boilerplate = _exclude_page_wrappers(extractor.suspects, lines)
    removed_spans = _find_outermost_spans(
        (
            span
            for span in boilerplate
            if span.suspicion is not BoilerplateLikelihood.DOUBTFUL
        ),
        len(lines),
    )
    doubtful_spans = _find_outermost_spans(
        (
            span
            for span in boilerplate
            if span.suspicion is BoilerplateLikelihood.DOUBTFUL
        ),
        len(lines),
    )
    content_lines, gap = [], 0
    for line, removed_span, doubtful_span in zip(lines, removed_spans, doubtful_spans):
        if removed_span:
            gap += line.gap
        else:
            is_article_heading = (
                line.heading and doubtful_span and doubtful_span.tag == "header"
            )
            content_lines.append(
                line._replace(
                    gap=gap + line.gap,
                    doubt=None if is_article_heading else doubtful_span,
                )
            )
            gap = 0
    return content_lines


def _exclude_page_wrappers(
    candidates: list[ElementSpan], lines: list[Line]
) -> list[ElementSpan]:
    metrics = (
        (0 if line.heading else len(line.text) - line.linked_chars for line in lines),
        (line.heading == "h1" for line in lines),
        (line.landmark is not None for line in lines),
        (
            line.landmark is not None and line.landmark.first == line.number
            for line in lines
        ),
    )
    prefix_sums = [list(accumulate(metric, initial=0)) for metric in metrics]
    total_chars, total_titles, total_landmark_lines, _ = (
        sums[-1] for sums in prefix_sums
    )
    lines_after_titles = {line.number + 1 for line in lines if line.heading == "h1"}

    def is_wrapper(span: ElementSpan) -> bool:
        chars, titles, landmark_lines, landmark_starts = (
            sums[span.stop] - sums[span.first] for sums in prefix_sums
        )
        # An element at the very start of a landmark does not contain that landmark.
        contains_landmark = (
            landmark_starts
            and landmark_lines
            and (lines[span.stop - 1].landmark or span).stop <= span.stop
        )
        contains_most_text = (
            2 * chars > total_chars and landmark_lines == total_landmark_lines
        )
        if span.suspicion is BoilerplateLikelihood.CERTAIN or span.tag == "header":
            return bool(titles) and (
                contains_most_text
                or contains_landmark
                and landmark_lines == total_landmark_lines
            )
        return bool(
            titles
            or contains_landmark
            or contains_most_text
            and (not total_titles or span.first in lines_after_titles)
        )

    return [span for span in candidates if not is_wrapper(span)]


def _find_outermost_spans(
    spans: Iterable[ElementSpan], num_lines: int
) -> list[ElementSpan | None]:
    """Return the outermost enclosing span for each line, or ``None``. ``spans`` must be in start-tag order."""
    outermost: list[ElementSpan | None] = []
    for span in spans:
        if span.first >= len(outermost):
            outermost += [None] * (span.first - len(outermost)) + [span] * (
                span.stop - span.first
            )
    return outermost + [None] * (num_lines - len(outermost))


@lru_cache(4096)
def _classify_name(name: str, is_id: bool) -> BoilerplateLikelihood:
    """Return the boilerplate likelihood of a class name or id.

    A name with a boilerplate word and otherwise only neutral words is ``CERTAIN``: ``ad-slot`` qualifies, but
    ``related-work`` does not. Any other id is at most ``DOUBTFUL``, since it may just repeat a heading's text.
    """
    words = re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
    boilerplate_words = set(filter(BOILERPLATE_WORD_PATTERN.fullmatch, words))
    if not boilerplate_words or not LAYOUT_MODIFIER_WORDS.isdisjoint(words):
        return BoilerplateLikelihood.NONE
    if all(
        word in boilerplate_words or NEUTRAL_WORD_PATTERN.fullmatch(word)
        for word in words
    ):
        return BoilerplateLikelihood.CERTAIN
    return (
        BoilerplateLikelihood.DOUBTFUL
        if is_id or boilerplate_words <= AMBIGUOUS_WORDS
        else BoilerplateLikelihood.LIKELY
    )


def _classify_element(
    tag: str, attributes: dict[str, str], in_landmark: bool
) -> BoilerplateLikelihood:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return BoilerplateLikelihood.CERTAIN
    if tag == "header":
        # An article's header may contain the lead paragraph as well as a byline.
        return (
            BoilerplateLikelihood.DOUBTFUL
            if in_landmark
            else BoilerplateLikelihood.CERTAIN
        )
    likelihoods = [
        BoilerplateLikelihood.LIKELY if tag == "form" else BoilerplateLikelihood.NONE
    ]
    if attributes and tag not in ("html", "body", "main"):
        likelihoods += (
            _classify_name(name, False) for name in attributes.get("class", "").split()
        )
        # Ignore heading ids, which are generated from the heading text.
        likelihoods += (
            []
            if tag in HEADING_TAGS
            else [_classify_name(attributes.get("id", ""), True)]
        )
    return max(likelihoods)


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


class _LineExtractor:
    """Parse HTML into lines, collecting the block elements that may be boilerplate in ``suspects``."""

    def __init__(self) -> None:
        self.suspects: list[ElementSpan] = []
        self._open = [_Element()]
        # Positions of each tag in the ``_open`` stack, to avoid linear scans on deeply nested pages.
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._lines: list[Line] = []
        self._parts: list[str] = []
        self._linked_chars = self._gap = 0

    def read(self, html: str) -> list[Line]:
        for token in tokenize_html(html.removeprefix("\N{BYTE ORDER MARK}")):
            if isinstance(token, str):
                self._add_text(token)
            elif isinstance(token, StartTag):
                self._start(token)
            else:
                self._end(token.name)
        self._end_line()
        self._close_from(1)
        return self._lines

    def _start(self, start_tag: StartTag) -> None:
        tag = start_tag.name
        if tag in BLOCK_TAGS:
            self._end_line()
            self._gap += tag in CONTAINER_TAGS
            if tag != "br":
                self._close("p")
        if tag in VOID_TAGS:
            return
        if tag in IMPLIED_END_TAGS:
            self._close_sibling(*IMPLIED_END_TAGS[tag])
        element = self._element(tag, start_tag.attributes())
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        """Create an element that inherits state from the innermost open element."""
        _, _, hidden, heading, container, landmark = self._open[-1]
        likelihood = _classify_element(tag, attributes, landmark is not None)
        hidden = hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        if tag not in BLOCK_TAGS:
            hidden = hidden or (
                likelihood is BoilerplateLikelihood.CERTAIN
                and not self._innermost(CODE_TAGS)
            )
            return _Element(tag, None, hidden, heading, container, landmark)
        span = ElementSpan(tag, likelihood, len(self._lines))
        if likelihood is not BoilerplateLikelihood.NONE:
            self.suspects.append(span)
        is_landmark = tag in LANDMARK_TAGS or attributes.get("role") == "main"
        container = (
            span if is_landmark or tag in CONTAINER_TAGS or tag == "td" else container
        )
        return _Element(
            tag,
            span,
            hidden,
            tag if tag in HEADING_TAGS else None,
            container,
            span if is_landmark else landmark,
        )

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._gap += tag in CONTAINER_TAGS
        self._close(tag)

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(text)
            if self._depths["a"]:
                self._linked_chars += len(" ".join(text.split()))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        if self._depths[tag]:
            self._close_from(self._depths[tag][-1])

    def _close_sibling(self, siblings: set[str], parents: set[str]) -> None:
        if (depth := self._innermost(siblings)) > self._innermost(parents):
            self._close_from(depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if span := self._open[-1].own:
                self._end_line()
                span.stop = len(self._lines)
            self._depths[self._open.pop().tag].pop()

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                *_, heading, container, landmark = self._open[-1]
                self._lines.append(
                    Line(
                        len(self._lines),
                        text,
                        self._linked_chars,
                        self._gap,
                        heading,
                        container,
                        landmark,
                    )
                )
                self._gap = 0
            self._parts, self._linked_chars = [], 0
