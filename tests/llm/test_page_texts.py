"""Main texts of ordinary pages, written for these tests."""

from __future__ import annotations

import time

import pytest

from recordflow.llm import page_wrappers

COLUMNS = "page_id long, url string, html string"


def texts(spark, *pages: str) -> list[str]:
    """The main text of each page, all of one host."""
    table = spark.createDataFrame([(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)], COLUMNS)
    return [r.text for r in page_wrappers.page_texts(table).orderBy("page_id").collect()]


@pytest.mark.parametrize("body", [
    '<body class="home no-sidebar"><nav>Menu</nav><p>Text %s</p></body>',
    '<body><div class="site-header">Menu</div><article class="post comments-open"><p>Text %s</p></article></body>',
    '<body class="sidebar"><main class="related"><div class="cookie-notice">Menu</div><p>Text %s</p></main><div id="siteFooter">x</div></body>',
])
def test_names_of_layouts_hide_no_text(spark, body):
    page = f"<html><head><title>t</title></head>{body}</html>"
    assert texts(spark, *(page.replace("%s", w) for w in ("one", "two", "three"))) == ["Text one", "Text two", "Text three"]


def test_head_without_an_end(spark):
    page = "<html><head><title>t</title><meta charset=utf-8><style>p {}</style><body><p>Text %s</p>"
    assert texts(spark, page.replace("%s", "one"), page.replace("%s", "two")) == ["Text one", "Text two"]


def test_title_and_lead_beside_the_body(spark):
    page = '<body><div class=menu>Menu</div><div class=post><h1>Title %s</h1><p>Lead %s</p><div class=text>' + "<p>long text %s</p>" * 40 + "</div></div></body>"
    for word, found in zip("abc", texts(spark, *(page.replace("%s", w) for w in "abc")), strict=True):
        assert found.split("\n\n") == [f"Title {word}", f"Lead {word}", *[f"long text {word}"] * 40]


def test_texts_that_begin_alike(spark):
    page = "<body><div class=menu>Menu</div><div class=wrap><h1>Title %s</h1><div class=text>" + "same " * 60 + "%s</div></div></body>"
    assert texts(spark, *(page.replace("%s", w) for w in "abc")) == [f"Title {w}\n\n{'same ' * 60}{w}" for w in "abc"]


@pytest.mark.parametrize("depth", [10, 148, 149, 150, 151, 3000])
def test_menus_at_any_depth(spark, depth):
    inner = "before<nav><ul><li>Menu</li></ul></nav>between<div>inside<div class=ads><p>Advert</p></div>after it</div>after %s"
    page = "<body>" + "<div>" * depth + inner + "</div>" * depth + "</body>"
    assert texts(spark, *(page.replace("%s", w) for w in "ab")) == [f"before\n\nbetween\n\ninside\n\nafter it\n\nafter {w}" for w in "ab"]


def test_names_made_for_one_page_do_not_slow_a_host_down():
    """Without the names that few pages have, the wrapper of a host stays as small as its template."""
    page = '<body><div class="page-{0}"><div class="tag-{0} text"><p id="p{0}">Text {0}</p></div></div></body>'
    took = {}
    for count in (300, 1200):
        begin, wrapper = time.process_time(), None
        for i in range(count):
            new = page_wrappers.wrapper_of(page_wrappers.parse(page.format(i), frozenset(["text"])))
            wrapper = page_wrappers.merged(wrapper, new) if wrapper else new
        took[count] = time.process_time() - begin
    assert took[1200] < 10 * took[300]


def test_host_names_are_those_of_many_pages(spark):
    pages = [("h", f'<div class="text tag-{i}"><p id=\'p{i}\' class=lead>') for i in range(30)] + [("g", None), ("g", "<p class=one>")]
    found = page_wrappers.host_names(spark.createDataFrame(pages, "host string, html string")).collect()
    assert {r.host: set(r.names) for r in found} == {"h": {"text", "lead"}, "g": {"one"}}
