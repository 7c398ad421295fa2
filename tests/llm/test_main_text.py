"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlight.llm import main_text as main_text_module
from ledgerlight.llm.jobs import page_texts
from ledgerlight.llm.main_text import (
    between_dives,
    block_sums,
    extract_main_text,
    extract_article,
)
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset, column
from tests.llm.corpus import prose, with_conflicting_columns

FIRST, SECOND, OTHER = (" ".join(prose(seed, 60).split()) for seed in range(3))
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page of this site</a>" * 8 + "</ul>"
SKIP_LINK_HTML = "<a href=#content>Skip to content</a>"

LAYOUTS = {
    "landmarks": f"<header>{OTHER}</header><nav>{NAV_LINKS_HTML}</nav><article>{BODY_HTML}</article><aside>{OTHER}</aside>",
    "bare divs": f"<div><div>Welcome</div>{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><div><div>All rights reserved</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}</table><div><div><p>Printed today</div></div>",
    "class names": f"<div class='cookieNotice'>{OTHER}</div><div class='has-sidebar'>{BODY_HTML}<div id=footer>{OTHER}",
    "comments": f"<main><article>{BODY_HTML}</article><section id=comments><article><p>{OTHER * 5}</article></section>",
    "advert inside": f"<article>{BODY_HTML.replace('<p>Yes', f'<p class=ad>{OTHER}<p>Yes')}<form>{OTHER}</form></article>",
    "deep blocks": f"<article>{BODY_HTML.replace('<p>', '<div><div><div><p>').replace('</p>', '</div></div></div>')}",
    "links inside": f"<article>{BODY_HTML.replace('<p>Yes', f'{NAV_LINKS_HTML}<p>Yes')}</article>",
    "longer elsewhere": f"<div>{OTHER * 4}</div><article>{BODY_HTML}</article>",
    "page in a form": f"<form><nav>{OTHER}</nav><div>{BODY_HTML}</div><button>Send</button></form>",
    "own header": f"<article>{BODY_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1>By A. Writer</header>')}",
    "hidden": f"<title>{OTHER}</title><script>x='</p>{OTHER}'</script><!-- <p>{OTHER} -->{BODY_HTML}<p hidden>{OTHER}",
    "sidebar wrapper": f"{SKIP_LINK_HTML}<div class=content-sidebar-wrap><main>{BODY_HTML}</main><aside>{OTHER}</aside></div>",
    "unmarked wrapper": f"{SKIP_LINK_HTML}<div class=content-sidebar-wrap>{BODY_HTML}<div class=sidebar>{OTHER}</div></div>",
    "form beside a link": f"{SKIP_LINK_HTML}<form><div>{BODY_HTML}</div></form><div>All rights reserved</div>",
    "topic in a name": f"<article class='post topic-social-policy'>{BODY_HTML}</article><div>All rights reserved</div>",
    "article as a widget": f"<div>Welcome</div><div class=widget>{BODY_HTML}</div><div class=widget>{OTHER}</div>",
    "advert first": f"<article><div class=ad-leaderboard><h3>Buy</h3>{OTHER}</div>{BODY_HTML}</article>",
    "title above a wrapper": BODY_HTML.replace(
        "</h1>", "</h1><div class=content-sidebar-wrap>"
    ),
    "comments inside": f"<article>{BODY_HTML}<section class=comments-feed><h2>Replies</h2><p>{OTHER}</section></article>",
    "bare page": f"{SKIP_LINK_HTML}{BODY_HTML}<div>All rights reserved by the owner of this site</div>",
}
LONG_BODY_HTML = f"<p>{OTHER}</p>" * 20
# Articles that must be extracted in full. Each is tested with surrounding boilerplate.
IRREGULAR_LAYOUTS = {
    "lead before an advert": f"<div class=post><h1>Title</h1><p>{FIRST}</p><div><div class=ad></div></div>{LONG_BODY_HTML}</div>",
    "short conclusion": f"<div><section><h1>Title</h1>{LONG_BODY_HTML}</section><section><h2>End</h2><p>So.</p></section></div>",
    "wrapped paragraphs": f"<div><h1>Title</h1><div><p>Well.</p></div><div>{LONG_BODY_HTML}</div><div><p>So.</p></div></div>",
    "no title": f"<div><div><p>{FIRST}</p></div><div><p>Yes.</p></div><div>{LONG_BODY_HTML}</div><div>{SECOND}</div></div>",
    "lead outside": f"<main><h1>Title</h1><p>{FIRST}</p><article>{LONG_BODY_HTML}</article></main>",
    "lead in the header": f"<article><header><h1>Title</h1><p>{FIRST}</p></header>{LONG_BODY_HTML}</article>",
    "related work": f"<article>{BODY_HTML}<section id=related-work><h2>Earlier</h2><p>Little.</p></section></article>",
    "code": f"<article>{BODY_HTML}<pre><span class=hljs-comment># a</span></pre><pre><i class=comment>b</i></pre></article>",
}


def extract_text_blocks(markup):
    return "\n".join(
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]+>", markup)
        if block.strip()
    )


def measure_accuracy_without_landmarks(data_dir, title_tag):
    """Return the exact-match accuracy on the sample pages after replacing landmarks with plain ``div`` elements."""
    matches = [
        extract_article(
            re.sub(
                r"<(/?)(?:article|div|footer|nav)\b[^>]*>",
                r"<\1div>",
                page.replace("h1>", f"{title_tag}>"),
            )
        )
        == extract_text_blocks(re.search("<article>(.*)</article>", page, re.DOTALL)[1])
        for page in pq.read_table(f"{data_dir}/pages.parquet")["html"].to_pylist()
    ]
    return sum(matches) / len(matches)


def test_segments_split_at_blank_lines_in_low_density_blocks():
    lengths = [9, 0, 0, 0, 5, 60, 0, 0, 70, 30, 2, 1, 1, 0, 0, 0, 20, 0, 0, 90]
    assert [sum(lengths[segment]) for segment in between_dives(lengths, 3, 0)] == [
        9,
        169,
        110,
    ]
    assert [sum(lengths[segment]) for segment in between_dives(lengths, 3, 40)] == [
        9,
        169,
        20,
        90,
    ]
    assert not list(between_dives([0, 0], 3, 40))


@given(
    st.lists(st.sampled_from([0, 0, 1, 5, 30])), st.integers(1, 4), st.integers(0, 30)
)
def test_block_sums_and_segments_match_brute_force(lengths, window, threshold):
    windows = [
        range(max(end - window, 0), min(end, len(lengths)))
        for end in range(1, len(lengths) + window)
    ]
    sums = [sum(lengths[i] for i in indices) for indices in windows]
    assert block_sums(lengths, window) == sums
    boundaries = {
        i
        for indices, total in zip(windows, sums)
        if total <= threshold
        for i in indices
        if not lengths[i]
    }
    markers = "".join(
        "|" if i in boundaries else "x" if length else " "
        for i, length in enumerate(lengths)
    )
    expected = [
        match.span() for match in re.finditer("[^|]+", markers) if "x" in match[0]
    ]
    assert [
        (segment.start, segment.stop)
        for segment in between_dives(lengths, window, threshold)
    ] == expected


def test_line_block_density_finds_articles_without_landmarks(large_dir, monkeypatch):
    assert measure_accuracy_without_landmarks(large_dir, "h1") >= 0.99
    assert measure_accuracy_without_landmarks(large_dir, "p") >= 0.97
    monkeypatch.setattr(
        main_text_module,
        "between_dives",
        lambda lengths, window, threshold: [slice(None)],
    )
    assert measure_accuracy_without_landmarks(large_dir, "p") == 0


@pytest.mark.parametrize("layout", IRREGULAR_LAYOUTS)
def test_extracts_irregular_articles_in_full(layout):
    page = f"<div>{NAV_LINKS_HTML}</div><div>Read us daily</div>{IRREGULAR_LAYOUTS[layout]}<div>All rights reserved</div>"
    assert extract_article(page) == extract_text_blocks(IRREGULAR_LAYOUTS[layout])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE_TEXT


def test_decodes_entities_once_and_joins_text_across_inline_tags():
    page = "<p> a &amp;lt; b&#233;&#x1F600;&nbsp;\n un<b>brok</b>en <a href='x>y'>link</a> 1 < 2<br>next<pre> x\n y"
    assert (
        extract_article(page)
        == "a &lt; bé\N{GRINNING FACE} unbroken link 1 < 2\nnext\nx y"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("a<![ broken ]>b<![unknown]>c<?php 1 ?>d</>e<!-->f<!-- <p> --!>g", "abcdefg"),
        (
            f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;&#xD800;",
            "a\N{REPLACEMENT CHARACTER}bA\N{REPLACEMENT CHARACTER}",
        ),
        ("kept<a href='never closed>lost", "kept"),
        ("kept<!-- never closed <p>lost", "kept"),
        ("<svg/>a<SCRIPT>'<!--</scripts>'</Script >b<textarea><!--</textarea>c", "abc"),
        (
            "<p class=ad data-url=/x/>lost</p><p CLASS = 'story' class=ad title=it's>kept",
            "kept",
        ),
    ],
    ids=[
        "declarations",
        "huge references",
        "open quote",
        "open comment",
        "raw text",
        "attributes",
    ],
)
def test_handles_malformed_markup(page, text):
    assert extract_article(page) == text


def test_fuzzed_markup_yields_trimmed_non_empty_lines():
    fragments = "< > </ <![ ]]> <!-- --> <! <? &# &#x ; 9 a = / ' \" <p> <a <li> <td> <table> <script> <article>".split()
    rng = random.Random(0)
    for _ in range(5_000):
        text = extract_article("".join(rng.choices([*fragments, " ", "\0"], k=12)))
        assert all(line and line == line.strip() for line in text.splitlines())


@pytest.mark.parametrize(
    "page",
    [
        "<a " * 100_000,
        "<!--x" * 100_000,
        "<a b='" * 100_000,
        "<td><table>" + "<b>" * 50_000 + "<td></td>" * 50_000,
    ],
    ids=["open tags", "open comments", "open quotes", "deep cells"],
)
def test_pathological_pages_do_not_take_quadratic_time(page):
    start = time.process_time()
    assert extract_article(f"<p>kept</p>{page}") == "kept"
    assert time.process_time() - start < 5


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in TableReader(spark, medium_dir)["pages"].collect():
        text = extract_text_blocks(
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(page_texts(spark, medium_dir)) == to_multiset(expected)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{OTHER}</nav>{NAV_LINKS_HTML}", ""),
        ("plain  words", "plain words"),
        ("plain  words", "plain words"),
        ("</div></p>kept<script>never closed", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        (BODY_HTML * 3_000, "\n".join([ARTICLE_TEXT] * 3_000)),
    ]
    pages = create_literal_df(
        spark,
        [(None, page, 1) for page, _ in cases],
        "page_id long, html string, text int",
    )
    assert column(extract_main_text(with_conflicting_columns(pages)), "text") == [
        text for _, text in cases
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
