"""Tests for main text extraction with and without semantic markup. All pages are synthetic."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quietmerge.llm import queries
from quietmerge.llm.html_tree import parse_body
from quietmerge.llm.main_text import main_text, compute_element_stats
from tests.llm.corpora import make_text, words

ONE, TWO, THREE, NOISE = (make_text(60, index) for index in range(4))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>Yes.</p><p>{THREE}</p>"
)
ARTICLE_TEXT = "\n\n".join(["Title", ONE, "Part", TWO, "Yes.", THREE])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(8, 9))
    + "</ul>"
)
COMMENTS_HTML = f"<div><b>Someone</b><p>{NOISE} {NOISE}</p></div>" * 9
HTML_FRAGMENTS = "< > </ <! <![ ]]> -- & &# ; x p a href= ' / <td> <li> <h1> <main> <div> <nav> <ul>".split()

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "unlabelled": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS_HTML}</div></div>"
    '<div>Owned by <a href="/">us</a> <a href="/terms">Terms</a></div>',
    "table layout": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>2001</table>",
    "bare": ARTICLE_HTML,
    "many scraps": f"<div>{'<div>Mon 7</div>' * 40}</div><div>{ARTICLE_HTML}</div>",
    "meaningless classes": f'<div><p>{NOISE}</p></div><div class="a"><div class="b">{ARTICLE_HTML}</div>'
    f'<div class="c">{COMMENTS_HTML}</div><div class="d"><p>{NOISE}</p></div></div><p>{NOISE}</p>',
    "headline apart": '<div><div class="entry-header"><h1>Title</h1></div>'
    f"<div>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</div></div>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{COMMENTS_HTML}</div>',
    "notices": f'<div class="cookie-bar"><p>{NOISE}</p></div><div>{ARTICLE_HTML}</div>'
    f'<div role="dialog">{NOISE}</div><p style="display: none">{NOISE}</p>',
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="ad">{NOISE}</div><div>{LINKS_HTML}</div>'
    f"<form><label>{NOISE}</label></form><script>let a = '<p>x</p>'</script></article>",
    "headline in a header": "<main><article><header><h1>Title</h1></header>"
    f"<div>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</div></article></main>",
    "in a form": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div></div>{LINKS_HTML}</form>',
    "split in sections": f"{LINKS_HTML}<div><div><h1>Title</h1><p>{ONE}</p></div>"
    f"<div><h2>Part</h2><p>{TWO}</p><p>Yes.</p></div><div><p>{THREE}</p></div></div>",
    "numbered parts": f'<div><section class="part-1"><h1>Title</h1><p>{ONE}</p></section>'
    f'<section class="part-2"><h2>Part</h2><p>{TWO}</p><p>Yes.</p></section>'
    f'<section class="part-3"><div><p>{THREE}</p></div></section>'
    '<section class="date"><p>Mon 7</p></section></div>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{PAGES[layout]}</body>"

    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&amp;c&nbsp;&#233;&lt;p&gt; </p><p> </p>", "a b&c é<p>"),
        (
            "<p><b>bo</b>ld<br>next<p><i>open<p>last</div></b>",
            "bold next\n\nopen\n\nlast",
        ),
        (
            '<article>a<ul><li>b<li>c <a href="/">d</a></ul>e</article>',
            "a\n\nb\n\nc d\n\ne",
        ),
        ('<article>one<div class="ad">buy</div>two<!-- x --></article>', "one\n\ntwo"),
        (f"<nav>{LINKS_HTML}</nav><footer>small print</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["references", "unclosed", "lists", "interrupted", "no article", "deep"],
)
def test_splits_blocks_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


def test_keeps_lead_paragraph_and_drops_text_after_navigation():
    page = (
        f'<div class="lead"><p>{ONE}</p></div><div class="ad">{NOISE}</div>'
        f'<div class="body">{f"<p>{TWO}</p>" * 5}</div>'
        f'<div class="x">{LINKS_HTML}</div><div class="y"><p>{NOISE}</p></div>'
    )

    assert main_text(page) == "\n\n".join([ONE, *[TWO] * 5])


def test_text_densities_match_formula():
    body = parse_body(
        f'<div><p>{"x" * 90}<a href="/">{"y" * 10}</a></p><p>{"z" * 100}</p></div>'
    )
    (div,) = body.children()

    stats = compute_element_stats(body)

    linked_density = 100 * math.log(
        100 / 10, math.log(100 / 90 * 10 + 10 / 200 * 100 + math.e)
    )
    plain_density = 100 * math.log(100, math.log(10 / 200 * 100 + math.e))
    assert [stats[child].density for child in div.children()] == pytest.approx(
        [linked_density, plain_density]
    )
    assert stats[div].density_sum == pytest.approx(linked_density + plain_density)
    assert stats[body].best is div


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert (text := main_text("".join(fragments))) == text.strip()


def test_query_returns_article_text_for_each_page(spark, tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks
        )
        return "\n\n".join(map(" ".join, filter(None, block_words)))

    pages = sorted(queries.read_table(spark, tables, "pages").collect())

    result = sorted(queries.page_main_text(spark, tables).collect())

    assert result == [
        (*page[:2], text := extract_article_text(page.html), len(text))
        for page in pages
    ]
