"""Tests for main text extraction on synthetic HTML pages and the sample dataset."""

import html
import math
import re
import time

import pandas as pd
import pytest

from casalens.llm import jobs
from casalens.llm.html_tree import parse_html
from casalens.llm.main_text import DensityStats, extract_main_text, main_text
from tests.llm.texts import make_prose

PARAGRAPHS = [make_prose(i, 60) for i in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))


def test_densities_match_formula():
    stats = DensityStats(
        parse_html('<div><p>aaaaaaaaaa<a href="x">bb</a></p><p>cccccccc</p></div>')
    )
    linked_density = (
        12 / 1 * math.log(12 / 2 * 1 / 1, math.log(12 / 10 * 2 + 2 / 20 * 12 + math.e))
    )
    plain_density = 8 / 1 * math.log(8, math.log(1 + 2 / 20 * 8 + math.e))
    div_density = (
        20 / 3 * math.log(20 / 2 * 3 / 1, math.log(20 / 18 * 2 + 2 / 20 * 20 + math.e))
    )
    assert stats.density[1:] == pytest.approx(
        [div_density, linked_density, 0, plain_density]
    )
    assert stats.sums[1] == pytest.approx(linked_density + plain_density)


def test_extracts_article_by_density_without_semantic_markup():
    page = f"""<div><ul>{LINKS}</ul></div><div>We use cookies to improve your visit to this site.</div>
        <div><div><h1>Title</h1><div>{BODY}<ul>{LINKS}</ul><p>End.</p></div></div>
        <div><h3>Popular</h3><ul>{LINKS}</ul><p>Buy our almanac today.</p></div></div>
        <div>© Nobody. <a href=/>Terms</a></div>"""
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS, "End."]


def test_density_threshold_keeps_both_parts_of_split_article():
    first, second = (
        f"<div><p>{p1}</p><p>{p2}</p></div>"
        for p1, p2 in (PARAGRAPHS[:2], PARAGRAPHS[2:])
    )
    assert (
        main_text(
            f"<ul>{LINKS}</ul><div>{first}</div><ul>{LINKS}</ul><div>{second}</div>"
        ).split("\n")
        == PARAGRAPHS
    )


def test_excludes_unmarked_comments_and_sidebars():
    replies = "".join(
        f"<div><a href=/u>Reader</a><p>{make_prose(i, 15)}</p></div>"
        for i in range(10, 15)
    )
    page = f"""<ul>{LINKS}</ul><div><h1>Title</h1><p>{make_prose(8, 25)}</p><div class="x1">{BODY}</div></div>
        <div class="x2"><p>{make_prose(9, 120)}</p></div><div class="x3">{replies}</div>"""
    assert main_text(page).split("\n") == ["Title", make_prose(8, 25), *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><header><h1>Title</h1></header><div>{}</div></div>",
        '<div><div class="head"><h1>Title</h1></div><div class="text">{}</div></div>',
        "<div><h1>Title</h1><div><div>{}</div></div></div>",
        "<div><h2>Title</h2><div>{}</div></div>",
        "<div><header><h1>Title</h1></header>{}</div>",
        "<header><h1>Site</h1></header><div><h2>Title</h2>{}</div>",
        '<div><div><h1><a href="/">Site</a></h1></div><div><h2>Title</h2>{}</div></div>',
        "<div><header><h1>Site</h1></header><h1>Title</h1>{}</div>",
    ],
)
def test_keeps_title_and_drops_site_name_across_layouts(layout):
    assert main_text(f"<ul>{LINKS}</ul>{layout.format(BODY)}").split("\n") == [
        "Title",
        *PARAGRAPHS,
    ]


def test_keeps_short_sibling_sections():
    page = f"""<ul>{LINKS}</ul><div><h1>Title</h1><section><h2>One</h2>{BODY}</section>
        <section><h2>Two</h2><p>Brief.</p></section></div><div>© Nobody</div>"""
    assert main_text(page).split("\n") == ["Title", "One", *PARAGRAPHS, "Two", "Brief."]


def test_heading_ids_and_syntax_highlighting_classes_do_not_mark_boilerplate():
    page = f"""<article><h1>Title</h1>{BODY}<h2 id="related-work">Related work</h2>
        <pre>go() <span class="comment"># now</span></pre><h3 class="comments-title">3 replies</h3></article>"""
    assert main_text(page).split("\n") == [
        "Title",
        *PARAGRAPHS,
        "Related work",
        "go() # now",
    ]


def test_prefers_article_over_longer_unmarked_comment_thread():
    thread = "".join(
        f"<div><b>Reader</b><p>{make_prose(i, 70)}</p></div>" for i in range(10, 30)
    )
    page = f"<ul>{LINKS}</ul><div><h1>Title</h1>{BODY}</div><div>{thread}</div>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_prefers_short_titled_article_over_longer_unmarked_notice():
    page = f'<div>{PARAGRAPHS[0]}</div><article class="social"><h1>Title</h1><p class="tag-share">Brief.</article>'
    assert main_text(page) == "Title\nBrief."


def test_drops_marked_boilerplate_even_when_longer_than_article():
    page = f"""<form class="has-sidebar"><header><h1>Site</h1></header><main><article><header><h1>Title</h1></header>
        <p>Short <a href="x">linked</a> piece.<div class="adSlot">Buy!</div><p hidden>No<p class="lead shadow">More
        <form><p>Your name</p></form><footer>Filed under news</footer></article>
        <section id="reader-comments">{BODY}</section></main><aside>{BODY}</aside></form>"""
    assert main_text(page) == "Title\nShort linked piece.\nMore"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text,\n1 < 2 &amp;lt; &#x1F600; &eacute", "just text, 1 < 2 &lt; 😀 é"),
        ("<P><b>un<i>clo</i>sed<br><p>next</b></span>", "unclosed\nnext"),
        (
            '<title>t</title><script>a = "</p>"</script><!-- <p>x --><p title="a > b">shown<style>p{}',
            "shown",
        ),
        ("<table><tr><td><p>one<p>two<td><a href=x>menu</a></table>", "one\ntwo"),
        (
            f"<article><h1>T</h1><p><b>{PARAGRAPHS[0]}<br></article>",
            f"T\n{PARAGRAPHS[0]}",
        ),
        (f"<nav><ul>{LINKS}</ul></nav><footer>Bye</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_handles_edge_case_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "<a x='", "<!--", "<", "</p>", "<script", "<i></b>", '<a x="y" '],
)
def test_adversarial_pages_take_linear_time(unit):
    start = time.process_time()
    main_text(unit * 50_000 + "text")
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old", "old"),
        (None, "", None, None),
        (2, BODY * 2000, "", ""),
        *[(3, "<p>😀</p>", "", "")] * 2,
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, html string, text string, n_chars string"
    )
    long_text = "\n".join(PARAGRAPHS * 2000)
    expected = [
        (1, "", 0),
        (None, "", 0),
        (2, long_text, len(long_text)),
        (3, "😀", 1),
        (3, "😀", 1),
    ]
    assert extract_main_text(pages).drop("html").collect() == expected
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = (
        pd.read_parquet(f"{sample}/pages.parquet")
        .set_index("page_id")
        .html.map(extract_article)
        .to_dict()
    )
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, sample).collect()
    } == expected
