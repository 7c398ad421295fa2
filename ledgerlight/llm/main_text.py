"""Main text extraction from web pages, based on text density over blocks of lines.

Stripping the markup leaves lines of text, with blank lines in place of layout elements. Line lengths are summed over
a sliding window to give block sums. Content starts where the sum rises to a threshold (a surge) and ends where it
falls at a blank line (a drop). All text from the first surge to the last drop is kept, including short regions.

Markup supplements the density signal rather than replacing it. The highest-scoring region is the core of the article.
If an element clearly contains that region, such as an ``article`` or the container of the page title, then layout
inside the container produces no blank lines and so cannot cause a drop.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlight.llm.html_lines import ElementSpan, Line, extract_lines
from ledgerlight.llm.support.batches import annotate

WINDOW = 3
SURGE_THRESHOLD = 200
# On a page with no content container, the surge threshold is capped at this fraction of the largest block sum.
SURGE_SHARE = 0.75
# The drop threshold, as a fraction of the effective surge threshold.
DIVE_SHARE = 0.5
# Weights for text in elements named like boilerplate and, when ranking regions, in landmarks or title containers.
DOUBTFUL_WEIGHT = 0.25
LANDMARK_WEIGHT = 4
TITLED_WEIGHT = 3
MIN_MENU_LINKS = 2
LINK_DENSITY_THRESHOLD = 0.7


class TextRegion(NamedTuple):
    """The ``lines`` between two drops in text density. ``height`` is their largest block sum."""

    lines: list[Line]
    height: float


def extract_main_text(
    pages: DataFrame, *, window: int = WINDOW, surge: int = SURGE_THRESHOLD
) -> DataFrame:
    """Add ``text``, the article extracted from the untruncated ``html``, with one block per line.

    A null, empty or boilerplate-only page gives an empty string. Unclosed and unmatched tags are tolerated, and
    ties for the core region go to the first one. Rows are processed independently, including duplicates. An
    existing ``text`` column is overwritten and other columns are preserved. An empty input returns no rows.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [extract_article(html, window, surge) for html in htmls.to_pylist()]
        }

    return annotate(pages, "html", extract_batch, "text string")


def extract_article(
    html: str, window: int = WINDOW, surge: int = SURGE_THRESHOLD
) -> str:
    lines = list(_blank_out_menus(extract_lines(html)))
    if not lines:
        return ""
    threshold = min(
        surge,
        SURGE_SHARE
        * max(
            block_sums(
                [
                    _effective_length(line)
                    for line in _insert_blank_lines(lines, window)
                ],
                window,
            )
        ),
    )
    title_containers = {line.box for line in lines if line.heading == "h1" and line.box}
    core_region = max(
        _find_text_regions(lines, window, DIVE_SHARE * threshold),
        key=lambda region: _region_rank_key(region, title_containers),
    )
    anchor_line = max(core_region.lines, key=_effective_length)

    if container := _find_content_container(anchor_line, lines):
        candidate_lines = [
            line
            for line in lines
            if line in container or not anchor_line.landmark or _is_in_article(line)
        ]
        regions = _find_text_regions(
            candidate_lines, window, DIVE_SHARE * threshold, container
        )
        content_lines = [
            line
            for region in regions
            if region.lines[0] in container or region.height >= surge
            for line in region.lines
        ]
    else:
        dense_regions = [
            region
            for region in _find_text_regions(lines, window, DIVE_SHARE * threshold)
            if region.height >= threshold
        ]
        content_lines = _select_content_lines(
            [line for region in (core_region, *dense_regions) for line in region.lines],
            anchor_line,
            lines,
        )
    return "\n".join(
        line.text
        for line in _drop_likely_boilerplate(
            content_lines, anchor_line, DIVE_SHARE * threshold
        )
    )


def block_sums(lengths: Sequence[float], window: int) -> list[float]:
    """Return the sum of every sliding window that contains at least one line. Block ``i`` ends at line ``i``."""
    prefix_sums = [0] * window + list(accumulate([*lengths, *[0] * (window - 1)]))
    return [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]


def between_dives(
    lengths: Sequence[float], window: int, drop_threshold: float
) -> Iterator[slice]:
    """Yield the runs of lines between drops. A drop is a blank line in a block whose sum is <= ``drop_threshold``."""
    blocks, start = block_sums(lengths, window), 0
    drop_flags = (
        not length and min(blocks[i : i + window]) <= drop_threshold
        for i, length in enumerate(lengths)
    )
    for is_drop, run in groupby(drop_flags):
        stop = start + len(list(run))
        if not is_drop and any(lengths[start:stop]):
            yield slice(start, stop)
        start = stop


def _find_text_regions(
    lines: list[Line],
    window: int,
    drop_threshold: float,
    container: ElementSpan | None = None,
) -> list[TextRegion]:
    padded_lines = _insert_blank_lines(lines, window, container)
    lengths = list(map(_effective_length, padded_lines))
    return [
        TextRegion(
            list(filter(None, padded_lines[run])), max(block_sums(lengths[run], window))
        )
        for run in between_dives(lengths, window, drop_threshold)
    ]


def _insert_blank_lines(
    lines: list[Line], window: int, container: ElementSpan | None = None
) -> list[Line | None]:
    """Insert ``None`` for blank lines, with a full window of them at the container's boundaries and none inside it."""
    padded_lines: list[Line | None] = []
    was_inside = False
    for line in lines:
        is_inside = container is not None and line in container
        gap = (
            window
            if is_inside != was_inside
            else 0 if is_inside else min(line.gap * (window - 1), window)
        )
        padded_lines += [*[None] * gap, line]
        was_inside = is_inside
    return padded_lines


def _effective_length(line: Line | None) -> float:
    """Return the length without link text, down-weighted for likely boilerplate. Only blank lines have length 0."""
    if line is None:
        return 0
    return max(len(line.text) - line.linked_chars, 1) * (
        DOUBTFUL_WEIGHT if line.doubt else 1
    )


def _region_rank_key(
    region: TextRegion, title_containers: set[ElementSpan]
) -> tuple[bool, float]:
    """Return the sort key for choosing the core region. Regions with both a landmark and a title take priority."""
    in_landmark = any(line.landmark for line in region.lines)
    has_title = any(line.box in title_containers for line in region.lines)
    score = (
        sum(map(_effective_length, region.lines))
        * LANDMARK_WEIGHT**in_landmark
        * TITLED_WEIGHT**has_title
    )
    return in_landmark and has_title, score


def _find_content_container(anchor_line: Line, lines: list[Line]) -> ElementSpan | None:
    """Return the landmark around the core region's longest line, or the container shared with its title if wider."""
    title = _find_title(anchor_line, lines)
    if (
        title
        and title.box
        and (title.landmark or not anchor_line.landmark)
        and title not in (anchor_line.landmark or ())
    ):
        return title.box
    return anchor_line.landmark


def _find_title(anchor_line: Line, lines: list[Line]) -> Line | None:
    """Return the last ``h1`` at or before ``anchor_line`` whose container, if any, also contains that line."""
    titles = (
        line
        for line in reversed(lines)
        if line.heading == "h1" and line.number <= anchor_line.number
    )
    return next(
        (title for title in titles if not title.box or anchor_line in title.box), None
    )


def _select_content_lines(
    dense_lines: list[Line], anchor_line: Line, lines: list[Line]
) -> list[Line]:
    """Return all lines from the first surge, or the title or heading that precedes it, to the last drop."""
    line_numbers = [
        line.number
        for line in (*dense_lines, _find_title(anchor_line, lines))
        if line and (line.heading or not _is_link_heavy(line))
    ]
    if not line_numbers:
        return []
    first, last = (
        bisect_left(lines, bound, key=lambda line: line.number)
        for bound in (min(line_numbers), max(line_numbers))
    )
    if first and lines[first - 1].heading and not lines[first].heading:
        first -= 1
    return lines[first : last + 1]


def _drop_likely_boilerplate(
    lines: list[Line], anchor_line: Line, min_length: float
) -> Iterator[Line]:
    """Drop elements named like boilerplate, unless they hold ``anchor_line``, start with a heading or are long enough."""
    for suspect_element, run in groupby(lines, key=lambda line: line.doubt):
        element_lines = list(run)
        if (
            suspect_element in (None, anchor_line.doubt)
            or element_lines[0].heading
            or sum(map(_effective_length, element_lines))
            >= DOUBTFUL_WEIGHT * min_length
        ):
            yield from element_lines


def _is_in_article(line: Line) -> bool:
    return line.landmark is not None and line.landmark.tag == "article"


def _is_link_heavy(line: Line) -> bool:
    return line.linked_chars > LINK_DENSITY_THRESHOLD * len(line.text)


def _blank_out_menus(lines: list[Line]) -> Iterator[Line]:
    """Replace each run of at least ``MIN_MENU_LINKS`` link-heavy lines with blank lines."""
    pending_gap = 0
    for is_link_heavy, run in groupby(lines, key=_is_link_heavy):
        first, *rest = run
        if is_link_heavy and 1 + len(rest) >= MIN_MENU_LINKS:
            pending_gap = sum(1 + line.gap for line in (first, *rest))
        else:
            yield from (first._replace(gap=first.gap + pending_gap), *rest)
            pending_gap = 0
