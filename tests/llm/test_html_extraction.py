"""Main texts of pages that are made up for the tests, well-formed or not."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm.html_extraction import extract_main_text, extract_page_text
from priceloom.llm.queries import page_texts
from tests.helpers import assert_same_rows, make_df

LONG_PARAGRAPH = " ".join(["Rivers carry silt down to the sea."] * 6)
OTHER_PARAGRAPH = " ".join(["Deltas grow where the current slows."] * 5)
BODY_HTML = (
    f"<p>{LONG_PARAGRAPH}</p><p>Short.</p><p>{OTHER_PARAGRAPH}</p><p>The end.</p>"
)
ARTICLE_HTML = f"<h1>Title</h1>{BODY_HTML}"
EXPECTED_TEXT = f"Title\n{LONG_PARAGRAPH}\nShort.\n{OTHER_PARAGRAPH}\nThe end."
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

PAGES = {
    "semantic markup": (
        f"<title>Site</title><header>Site</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
        f'<section id="comments"><p>{LONG_PARAGRAPH * 5}</p></section></article></main>'
        f"<aside>{OTHER_PARAGRAPH}</aside><form>Search <button>Go</button></form><footer>{LONG_PARAGRAPH}</footer>"
    ),
    "no hints at all": (
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><b>Buy</b> <i>now</i></div><div>{ARTICLE_HTML}</div>"
        "<div><span>Ann</span> <span>Nice!</span></div><div>Imprint</div>"
    ),
    "unnamed notice": f"<div><p>{OTHER_PARAGRAPH[:150]}</p></div><div>{ARTICLE_HTML}</div>",
    "article in parts": (
        f'<h1>Title</h1><div class="text"><p>{LONG_PARAGRAPH}<p>Short.</div><div class="promo">Buy</div>'
        f'<div class="text"><p>{OTHER_PARAGRAPH}<p>The end.</div><div>Imprint</div>'
    ),
    "flat body": f"<body><div>Welcome</div><ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}<div>Imprint</div></body>",
    "layout table": (
        f"<table><tr><td>Welcome<tr><td><ul>{NAV_LINKS_HTML}</ul>Weather: fine<td>{ARTICLE_HTML}<tr><td>Imprint"
    ),
    "named boxes": (
        f'<div class="cookieBanner">{LONG_PARAGRAPH * 3}</div><div class="page has-sidebar">'
        f'<div class="post">{ARTICLE_HTML}<div class="share-tools">Share this</div></div>'
        f'<div class="sidebar">{OTHER_PARAGRAPH * 4}</div></div>'
    ),
    "interruptions": (
        f"<article><header><h1>Title</h1></header><section><p>{LONG_PARAGRAPH}<script>'</p>'</script>"
        f'<div class="ad">{OTHER_PARAGRAPH}</div><p>Short.<span hidden>No</span></section>'
        f"<section><p>{OTHER_PARAGRAPH}<!-- note --><p>The end.</section></article>"
    ),
    "comments as articles": (
        f"<article>{ARTICLE_HTML}<article><p>I disagree.</p></article></article>"
        "<div><article><p>So do I.</p></article></div>"
    ),
    "page-wide form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "link before a page-wide form": (
        f'<a href="#text">Skip to content</a><form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>'
    ),
    "article named after its features": (
        f'<div>Welcome</div><article class="post comments-open">{ARTICLE_HTML}</article>'
    ),
    "layout named after its sidebar": (
        f'<nav>{NAV_LINKS_HTML}</nav><div>Welcome</div><div class="layout sidebar-left">'
        f"<article>{ARTICLE_HTML}</article><aside>{OTHER_PARAGRAPH}</aside></div>"
    ),
    "sidebar with a title": (
        f'<div>{ARTICLE_HTML}</div><div class="sidebar"><h1>About us</h1><p>{OTHER_PARAGRAPH * 9}</p></div>'
    ),
    "header in the main content": (
        f"<header>Site</header><main><header><h1>Title</h1></header>{BODY_HTML}</main>"
    ),
    "header in a post": (
        f'<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div class="post">'
        f'<header><h1>Title</h1></header><div class="body">{BODY_HTML}</div></div>'
    ),
    "named site header": f'<body><div id="header"><p>{OTHER_PARAGRAPH * 3}</p></div><div>{ARTICLE_HTML}</div>',
    "teasers as articles": (
        f'<div class="content">{ARTICLE_HTML}</div>'
        '<div><article><h3><a href="/">Lakes</a></h3><p>Another story.</p></article></div>'
    ),
    "comments known by their heading": (
        f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3>"
        f"<div><b>Ann</b><p>{OTHER_PARAGRAPH * 3}</p></div><div><b>Bo</b><p>{OTHER_PARAGRAPH}</p></div></div>"
    ),
    "links known by their heading": (
        f"<article>{ARTICLE_HTML}<div><h3>Read more:</h3><ul>{NAV_LINKS_HTML}</ul></div></article>"
    ),
    "embedded services": (
        f'<article>{ARTICLE_HTML}<div id="disqus_thread">{OTHER_PARAGRAPH}</div><ol class="commentlist"><li>{OTHER_PARAGRAPH}'
        '</ol><div id="respond">Your turn</div><ins class="adsbyexample">Buy</ins></article>'
    ),
    "dialogs": (
        f'<div role="dialog">{LONG_PARAGRAPH * 3}</div><div class="gdpr">{LONG_PARAGRAPH * 3}</div><div>{ARTICLE_HTML}</div>'
    ),
    "declared body": f'<div><p>{LONG_PARAGRAPH * 4}</p></div><div itemprop="articleBody">{ARTICLE_HTML}</div>',
    "declared main content": f"<div><p>{LONG_PARAGRAPH * 4}</p></div><main>{ARTICLE_HTML}</main>",
    "sections of the main content": (
        f'<nav>{NAV_LINKS_HTML}</nav><main><h1>Title</h1><section class="intro"><p>{LONG_PARAGRAPH}<p>Short.</section>'
        f'<section class="outlook"><p>{OTHER_PARAGRAPH}<p>The end.</section></main>'
    ),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(PAGES[layout]) == EXPECTED_TEXT


def test_decodes_entities_and_normalizes_whitespace_within_blocks():
    page = '<article><p> A&amp;B\n&#233;<b>t</b>&eacute; <a href="/">&lt;x&gt;</a><br>y<ul><li>z'
    assert extract_page_text(page) == "A&B été <x>\ny\nz"


def test_preserves_code_comments_and_in_article_headings():
    code = '<pre><code>x <span class="comment"># one</span></code></pre>'
    page = f"<article>{ARTICLE_HTML}<h2>Comments</h2>{code}</article>"
    assert extract_page_text(page) == f"{EXPECTED_TEXT}\nComments\nx # one"


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <svg> </svg> <article> <form> <table>"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), "<![x", "<", ">", "&#", "9" * 5000, " ", "a"]
        )
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_returns_text_for_every_edge_case_page(spark):
    nested_html = "<div><b>" * 20_000 + f"<p>{LONG_PARAGRAPH}" * 5000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases.append((nested_html, "\n".join([LONG_PARAGRAPH] * 5000)))
    pages_df = make_df(spark, "html string, text int", [(page, 1) for page, _ in cases])
    assert_same_rows(extract_main_text(pages_df), cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_data), expected)
