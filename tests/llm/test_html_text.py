"""Main text of pages made for the tests."""

from __future__ import annotations

import time

import pytest

from yardline.llm.html_text import main_text, main_text_of

LONG = "This paragraph is long enough to read, with commas, and it goes on for a while."
FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="home">
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Menu, one.</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as everybody does. Read on, or leave.</div>{}
<aside><p>Read this too, it is a long teaser, much like an article itself.</p></aside>
<div id="comments"><p>First comment, quite long, with commas, full stops. And opinions!</p></div>
<form><label>Your name, please</label><input></form><footer>Imprint</footer><script>var a = "<p>x</p>";</script></body></html>"""


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (f"<article><h1>Title &amp; more</h1><p>{LONG}</p><p>Short.</p></article>", f"Title & more\n{LONG}\nShort."),
        (f"<article><h1>A</h1><p><b>{LONG}<br><p>No end\n  tags <i>here</i></article>", f"A\n{LONG}\nNo end tags here"),
        (f"<div class='post'><h2>T</h2><p>{LONG}<p>S<ul><li>one<li>two</ul></div>", f"T\n{LONG}\nS\none\ntwo"),
        (f"<main><header><h1>Head</h1></header><p>{LONG}</p><div class='ad'>Buy, now!</div></main>", f"Head\n{LONG}"),
        ("<article><p>Only.</p></article>", "Only."),
        (f"<div class='ad'>{LONG}</div><article><p>Only.</p></article>", "Only."),
        ("<article></article>", ""),
    ],
)
def test_only_the_article_is_left(body, text):
    assert main_text(FRAME.format(body)) == text


@pytest.mark.parametrize(
    "body",
    [
        f"<div><section><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section><section><p>{LONG}</p><p>{LONG}</p></section></div>",
        f"<div><p>{LONG}</p><ul><li>{LONG}</li><li>{LONG}</li><li>{LONG}</li></ul><p>{LONG}</p></div>",
        f"<article><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></article><article><p>{LONG}</p><p>{LONG}</p></article>",
    ],
)
def test_all_parts_of_the_text_are_kept(body):
    assert main_text(FRAME.format(body)) == "\n".join([LONG] * 5)


@pytest.mark.parametrize(
    "wrapper",
    [
        'class="overflow-hidden"', 'style="overflow:hidden"', 'class="content has-sidebar"', 'class="tabs"',
        'class="elementor-widget-container"', 'data-state="hidden"', 'aria-hidden="false"',
    ],
)
def test_names_of_wrappers_do_not_remove_the_page(wrapper):
    inner = f"<h2>Title</h2><p>{LONG}</p><p>{LONG}</p>"
    text = f"Title\n{LONG}\n{LONG}"
    assert main_text(FRAME.format(f"<div {wrapper}>{inner}</div>")) == text
    assert main_text(f"<body {wrapper}>{inner}</body>") == text


@pytest.mark.parametrize("attributes", ["hidden", 'aria-hidden="true"', 'style="color:red; display: none"'])
def test_hidden_elements_are_left_out(attributes):
    assert main_text(f"<div><p>{LONG}</p><div {attributes}><p>{LONG} Not shown.</p></div></div>") == LONG


@pytest.mark.parametrize(
    ("html", "text"),
    [(None, ""), ("", ""), ("plain &lt;b&gt; text", "plain <b> text"), ("<p>a<!-- b --><p>c", "a\nc"), ("<", "<"), ("<p", ""), ("a <3 b", "a <3 b")],
)
def test_fragments_and_broken_markup(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 id="search-algorithms">Search</h2>', "Search"),
        (f'<section id="related-work"><h2>Related work</h2><p>{LONG}</p></section>', f"Related work\n{LONG}"),
        ('<h2><span id="Social_history">Social history</span></h2>', "Social history"),
        ('<p>You should <em class="notice">never</em> guess.</p>', "You should never guess."),
        (f'<div class="commentary"><p>{LONG}</p></div>', LONG),
        ('<p title="a"">With a stray quote.</p><p class="b">Next.</p>', "With a stray quote.\nNext."),
        ('<p>Before <svg class="i"/> and after.</p>', "Before and after."),
        ("<ul><li><a href='/1'>Source one</a></li><li><a href='/2'>Source two</a></li></ul>", "Source one\nSource two"),
        ('<p>Seen <span hidden>not seen <span>at all</span></span>again.</p>', "Seen again."),
    ],
)
def test_nothing_inside_an_article_is_lost(part, text):
    assert main_text(FRAME.format(f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>")) == f"{LONG}\n{text}\n{LONG}"


@pytest.mark.parametrize("tag", ["<div>", '<div class="ad">', '<span class="ad">', "<pre>", "<ul><li>", "</div><i><section>"])
def test_many_open_tags_take_linear_time(tag):
    start = time.process_time()
    assert LONG in main_text(tag * 50_000 + LONG) or "ad" in tag
    assert time.process_time() - start < 5


def test_very_long_and_deep_pages():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>").count("\n") == 19_999
    assert main_text("<div>" * 2000 + LONG) == LONG


def test_column(spark):
    rows = spark.createDataFrame([(1, f"<p>{LONG}</p>"), (2, None)], "page_id long, html string")
    assert [r[0] for r in rows.orderBy("page_id").select(main_text_of("html")).collect()] == [LONG, ""]
    assert rows.limit(0).select(main_text_of("html")).count() == 0
