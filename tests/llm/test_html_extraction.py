"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daybook.llm.corpus import read_corpus_table
from daybook.llm.html_extraction import extract_main_text, main_text, page_texts
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, count_ids, make_prose

TITLE = "A plain title"
ONE = make_prose(1, 70)
TWO = make_prose(2, 50)
BODY = f"<p>{ONE}</p><h2>Part</h2><ul><li>first<li>second</ul><p>Yes.</p><blockquote>{TWO}</blockquote>"
ARTICLE_TEXT = f"{TITLE} {ONE} Part first second Yes. {TWO}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))
    + "</ul>"
)
BLURB = make_prose(3, 20)
LONG = make_prose(4, 400)
H1, H2 = f"<h1>{TITLE}</h1>", f"<h2>{TITLE}</h2>"


def make_comments_html(css_class):
    return "".join(
        f'<div class="{css_class}"><b>reader</b><p>{make_prose(n, 60)}</p></div>'
        for n in range(10, 22)
    )


LAYOUTS = {
    "semantic": f"<header>{BLURB}</header><nav>{MENU}</nav><main><article><header>{H1}</header>{BODY}"
    f"<footer>{BLURB}</footer></article><section id='comments'><article><p>{LONG}</p></article></section></main>"
    f"<aside><p>{LONG}</p></aside><form><p>{LONG}</p><button>Send</button></form>",
    "named boxes": f"<div class='page with-sidebar'><div id='cookieNotice'>{BLURB}</div><div class='post'>{H1}"
    f"<div class='text'>{BODY}<div class='ad-slot'>{BLURB}</div></div></div><div class='sidebar'>{LONG}</div></div>",
    "meaningless names": f"<div class='k1'>{MENU}</div><div class='k2'>{BLURB}</div><div class='k3'>"
    f"<div class='k4'>{H1}{BODY}</div><div class='k5'><h3>More</h3><p>{BLURB}</p></div>"
    f"<div class='k6'><h3>Talk</h3>{make_comments_html('k7')}</div></div><p>{BLURB}</p>",
    "no names": f"<div>{MENU}</div><div><div><p>{BLURB}</p></div><div>{H1}{BODY}</div></div><div>{BLURB}</div>",
    "sections": f"<section><p>{BLURB}</p></section><section>{H1}{BODY}</section><section>{make_comments_html('k')}</section>",
    "table": f"<table><tr><td colspan=2>{BLURB}<tr><td>{MENU}<td>{H1}{BODY}<td><p>{BLURB}</table>",
    "one form": f"<form><div class='menu'>{MENU}</div><div>{H1}{BODY}</div></form>",
    "remarks in the article": f"<article>{H1}{BODY}<div class='k1'>{make_comments_html('k2')}</div></article>",
    "long sidebar": f"<div class='has-sidebar'><div>{H1}{BODY}</div><div class='sidebar'>{LONG}</div></div>"
    f"<footer>{LONG} {LONG}</footer>",
    "articles as teasers": f"<div class='k1'>{H1}{BODY}</div><div class='k2'><article><p>{ONE}</p></article></div>",
    "split around an insert": f"<div class='k1'>{H1}<div class='k2'>{BODY[: BODY.index('<p>Yes')]}</div>"
    f"<div class='k3'>{BLURB}</div><div class='k4'>{BODY[BODY.index('<p>Yes') :]}</div></div>",
    "bare": f"{H1}{BODY}",
    "anchored heading": f"<article>{H1}{BODY.replace('Part', '<a href=#part>Part</a>')}</article>",
    "heading with a telling id": f"<article>{H1}{BODY.replace('<h2>', '<h2 id=legal-history>')}</article>",
    "topics as classes": f"<article class='post category-social tag-legal'>{H2}{BODY}</article><div>{BLURB}</div>",
    "columns as a class": f"<div class='content-sidebar-wrap'><article>{H2}{BODY}</article><aside>{LONG}</aside></div>",
    "one form without a top heading": f"<form><div class='menu'>{MENU}</div><div>{H2}{BODY}</div></form>",
    "numbered remarks": f"<article>{H1}{BODY}<div class='k1'>"
    + "".join(
        f"<div class='k2' id='k-{n}'><b>reader</b><p>{make_prose(n, 200)}</p></div>"
        for n in range(8)
    )
    + "</div></article>",
    "listed remarks": f"<div>{H1}{BODY}<ol class='commentlist'><li><p>{BLURB}</p></li></ol></div>",
    "inline inserts": f"<article>{H1}<ins class='ad-slot'>Buy</ins>{BODY}<span class='share-bar'>Post</span></article>",
    "roles": f"<div role='main'>{H2}{BODY}<section role='search'><p>Find.</p></section></div>"
    f"<div class='k'><p>{make_prose(9, 200)}</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var end = '</p>';</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("count", [2, 3, 40])
@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class='k1'>{}</div>"])
def test_keeps_wrapped_paragraphs_with_title_and_lead(frame, count):
    lead = make_prose(5, 150)
    paragraphs = [make_prose(100 + n, 50) for n in range(count)]
    wrapped = "".join(
        f"<div class='text'><p>{paragraph}</p></div>" for paragraph in paragraphs
    )
    page = (
        frame.format(f"{H1}<p>{lead}</p>{wrapped}{make_comments_html('k2')}")
        + f"<div class='k3'>{make_comments_html('text')}</div>"
    )
    assert main_text(page) == " ".join([TITLE, lead, *paragraphs])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;\n\t c<br>d</p><p>un<b>bro</b>ken &lt;p&gt;",
            "a & b é c d unbroken <p>",
        ),
        (
            "<p><b>open<p>next</i></p><!-- <p>no</p> --><p hidden>no</p><p style='display: none'>no",
            "open next",
        ),
        (
            f"<div class='ad'>{LONG}</div><article><p>Tiny.</p></article><footer>{LONG}</footer>",
            "Tiny.",
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{LONG}</footer>", ""),
        (
            f"<div class='k'><div>{ONE}</div><div>Short.</div></div><div>{BLURB}</div>",
            f"{ONE} Short.",
        ),
        (f"<article><p>{ONE}</p><table><tr><td>1<td>2</table></article>", f"{ONE} 1 2"),
        (
            "<p>See <a href='/x'>this</a> for all the details.</p>",
            "See this for all the details.",
        ),
        (
            "<p>Before <span class='ad'>buy</span>after.<svg/> End.</p>",
            "Before after. End.",
        ),
        (
            f"<div>{H1}" + f"<div class='k'><p>{ONE}</p></div>" * 3 + f"</div>{BLURB}",
            f"{TITLE} {ONE} {ONE} {ONE}",
        ),
        (
            f"<article><div class='lead'>Lead.</div><p>{ONE}</p></article>",
            f"Lead. {ONE}",
        ),
        (
            f"<p id='p1'>{ONE}</p><p id='p2'><a href='/x'>Source</a></p>",
            f"{ONE} Source",
        ),
        (f"<div id='col1'><p>{BLURB}</p></div><div id='col2'><p>{ONE}</p></div>", ONE),
        (
            "<div>It closed at <span class='share-price'>12</span>.</div>",
            "It closed at 12.",
        ),
        (f"<form><h2>Sign in</h2><p>{BLURB}</p></form>", ""),
        ("no markup at all", "no markup at all"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(16),
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <a href=x> <b hidden> <svg> <![ <!-- &#x110000; < > x".split(
    " "
)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<p hidden>", "<a href=x>", "<b hidden>", " "]
        ),
        max_size=25,
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_from_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"<p>{ONE}" * 5000)]
    pages_df = make_corpus(spark, rows, "page_id", "html").withColumns(
        {"url": lit(None), "text": lit("old")}
    )
    actual = extract_main_text(pages_df).collect()
    assert count_ids(actual) == count_ids(rows)
    assert {r.text for r in actual} == {
        " ".join((page or "").replace("<p>", " ").split()) for _, page in rows
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    def parse_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    expected = {
        page.page_id: parse_article(page.html)
        for page in read_corpus_table(spark, medium_dir, "pages").collect()
    }
    assert {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, medium_dir).collect()
    } == expected
