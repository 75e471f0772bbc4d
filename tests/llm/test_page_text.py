import time

import pytest

from zapline.llm.page_text import _trained, extract_pages, main_text

# A page invented for the test.
PAGE = """<!DOCTYPE html><html><head><title>Title &amp; site</title><style>p{}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site, please accept them.</p></div>
<article><h1>The   heading</h1><!-- <p>hidden</p> --><p>First &lt;paragraph&gt;<br>with a <a href="x">link</a>, caf&eacute;.<p>Yes.</p>
<script>var t = "</p><p>no</p>";</script><p title="a > b">Last one&nbsp;here.</p>
<section class="comments"><p>I read this and liked it a lot.</p></section></article>
<aside><p>Other stories that you may like to read today.</p></aside><form>Name <input> <button>Send</button></form>
<footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE, _trained()) == "The heading\nFirst <paragraph> with a link, café.\nYes.\nLast one here."


def test_pages_without_article_element():
    prose = "words of a long paragraph that says something about the world " * 6
    page = f"<div><a href=a>Home</a></div><div><a href=b>About us</a></div><div>{prose}</div><div>{prose}</div>"
    assert main_text(page, _trained()) == "\n".join([prose.strip()] * 2)


# The texts and pages below are invented for the tests.
LONG = "A paragraph that says something about the world and takes its time to do so, as they often do. " * 2
FRAME = '<body class="{}"><div class="{}"><nav><a href=a>Home</a></nav>{}<footer><a href=b>Imprint</a></footer></div></body>'


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "content-with-ads", "page", "ad-free"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_wrappers_named_after_what_they_lack(name, element):
    article = f"<{element}><h1>Short heading</h1><p>{LONG}</p><p>{LONG}</p></{element}>"
    assert main_text(FRAME.format(name, name, article), _trained()) == "\n".join(["Short heading", LONG.strip(), LONG.strip()])


def test_form_and_sidebar_class_around_the_article():
    page = f'<form id=page><div class="sidebar"><article><p>{LONG}</p></article></div><div class="sidebar"><p>{LONG}</p></div></form>'
    assert main_text(page, _trained()) == LONG.strip()


def test_neighbours_full_of_links():
    linked = '<a href=c>The report on which this story is based can be read</a> here in full.'
    menu, footer = "<div><a href=a>Home</a></div><div><a href=b>News</a></div>", "<div><a href=d>Imprint</a></div><div><a href=e>Contact</a></div>"
    page = f"{menu}<h1>Short heading</h1><p>{LONG}</p><p>{linked}</p><p>{LONG}</p>{footer}"
    plain = linked.replace("<a href=c>", "").replace("</a>", "")
    assert main_text(page, _trained()) == "\n".join(["Short heading", LONG.strip(), plain, LONG.strip()])


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert main_text("<div class=x>" * 200_000 + LONG + "</section>" * 1000, _trained()) == LONG.strip()
    assert time.process_time() - start < 10


def test_broken_and_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 2), (3, "u", "<article><p>cut off in <b>the", 3), (4, "u", "<script>never closed", 4), (5, "u", "<" * 5000 + '<a href="', 5)]
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()}
    assert got[1] == ("u", "", 0) and got[2] == (None, "", 0) and got[4] == ("u", "", 0)
    assert got[3] == ("u", "cut off in the", 14)
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
