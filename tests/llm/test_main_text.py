"""Tests for main text extraction. All pages and their intentionally broken markup are synthetic."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.main_text import composite_density, extract_main_text, main_text
from cabstand.operators.frames import create_local_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import random_text

RNG = random.Random(1)
BLOCKS = [
    "A headline",
    random_text(RNG, 90),
    "So.",
    random_text(RNG, 120),
    random_text(RNG, 70),
]
HEADLINE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
]
ARTICLE_HTML = HEADLINE + "".join(PARAGRAPHS)
LINKS_HTML = "<ul>" + '<li><a href="/more">Another page</a></li>' * 8 + "</ul>"
BOILERPLATE_HTML = f"<p>{random_text(RNG, 150)}</p>" * 5

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>All rights reserved</footer>",
    "telling classes": f'<div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<section class="reader-comments"><article>{BOILERPLATE_HTML}</article></section>',
    "no hints at all": f"<div>{LINKS_HTML}</div><div>We use biscuits.</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>See also</h3>{LINKS_HTML}</div></div><div>Imprint <a href=/i>here</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "headline outside": f"{LINKS_HTML}<div>{HEADLINE}<div>{''.join(PARAGRAPHS)}</div></div>",
    "split by a menu": f"{LINKS_HTML}<div><div>{HEADLINE}{''.join(PARAGRAPHS[:3])}</div></div>{LINKS_HTML}"
    f"<div><div>{PARAGRAPHS[3]}</div></div>",
    "furniture inside": f"<article><header>{HEADLINE}</header>{PARAGRAPHS[0]}"
    f'<div class="ad">Buy</div><script>w("</p>")</script><form>Your name<input></form>'
    f"<p hidden>No</p>{''.join(PARAGRAPHS[1:])}{LINKS_HTML}<!-- note --></article>",
    "wrapped in furniture": f'<form><div class="sidebar-layout"><main>{ARTICLE_HTML}</main>'
    f'<div class="sidebar">{BOILERPLATE_HTML}</div></div></form>',
    "wrapped without any tag": f'<div class="sidebar-layout"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{BOILERPLATE_HTML}</div></div>',
    "meaningless classes": f'<div class="a1">{BLOCKS[4]}</div><div class="b2">{ARTICLE_HTML}</div>'
    f'<div class="c3"><p>{BLOCKS[3]}</p><p><a href="/reader">A reader</a></p></div>{LINKS_HTML}',
    "headline in a box": f'{LINKS_HTML}<div><div class="entry-header">{HEADLINE}</div>'
    + "".join(f'<div class="text">{paragraph}</div>' for paragraph in PARAGRAPHS),
    "line breaks only": f"{LINKS_HTML}<div>{'<br> <br>'.join(BLOCKS)}</div>",
    "nothing closed": f"<title>Site</title><article>{HEADLINE}<p><b>{'<p>'.join(BLOCKS[1:])}<a hr",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt;&#233;&#x41; &am</p>", "a b &lt;éA &am"),
        (
            "<p>un<i>break</i>able, <a href=x>linked</a><br>on</p>",
            "unbreakable, linked on",
        ),
        ("<div>before<p>inside</p>after</div>", "before\n\ninside\n\nafter"),
        ("<b><p>one</b> two</p></div></span>", "one two"),
        ("<![odd[ x ]]><p>1 < 2 &#" + "9" * 5000 + ";", "1 < 2 \ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{LINKS_HTML}</nav><article></article><footer>Imprint</footer>", ""),
        (
            f"<div class=ad>{BOILERPLATE_HTML}</div><article><h1>Brief</h1></article>",
            "Brief",
        ),
        ("plain text", "plain text"),
    ],
    ids=lambda value: value[:20],
)
def test_converts_html_to_plain_text_blocks(html, text):
    assert main_text(html) == text


def test_links_reduce_text_density():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.5 * 100 + math.e))
    )
    assert composite_density(80, 20, 4, 2, 0.5) == pytest.approx(expected)
    assert (
        composite_density(100, 0, 4, 0, 0.5)
        > expected
        > composite_density(0, 100, 4, 4, 0.5)
    )


TAGS = [
    "p",
    "div",
    "li",
    "td",
    "tr",
    "article",
    "main",
    "h1",
    "nav",
    "form",
    "b",
    "br",
    "button",
]
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += ["<a href>", "</a>", "<", "&#", "<!", "<![", "word", " ", "\x00"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_produces_whitespace_normalized_blocks(html):
    assert all(
        block == " ".join(block.split()) for block in main_text(html).split("\n\n")
    )


def test_returns_one_row_per_page(spark):
    long_text = random_text(RNG, 100_000)
    pages = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<p>{long_text}", long_text),
    ]
    pages += [(3, "u", "<p>again", "again")] * 2
    columns = {"page_id": "bigint", "url": "string", "html": "string", "text": "string"}
    pages_df = create_local_df(
        spark, [(*page[:3], "clash") for page in pages], columns
    ).coalesce(2)
    assert_rows(extract_main_text(pages_df), [(*page[:2], page[3]) for page in pages])
    assert rows(extract_main_text(pages_df.limit(0))) == []
