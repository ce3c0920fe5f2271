"""Main text of made-up pages with comments, menus, odd columns and broken markup."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from statharmony.llm import page_text


def text(html):
    blocks = page_text.read_page(html)["blocks"]
    return [b["text"] for b in blocks if b["inside"]] or [b["text"] for b in blocks]


COMMENT = '<li class="comment"><article id="div-comment-1" class="comment-body"><p>A long reader comment, {0}</p></article></li>'


def test_reader_comments_go():
    thread = "<ol class='comment-list'>" + "".join(COMMENT.format(k) for k in range(9)) + "</ol>"
    assert text(f"<main><article><p>Post</p></article>{thread}</main>") == ["Post"]
    assert text(f"<div><p>Post</p></div><div id='comments'>{thread}</div>") == ["Post"]
    assert text(f"<article><p>Post</p><section id='comments'><article><p>Bare comment</p></article></section></article>") == ["Post"]
    assert text("<div class='comments-open'><article><p>Post</p></article></div><p>Rest</p>") == ["Post"]
    assert text("<div class='comment'>All that the page has</div>") == ["All that the page has"]


def test_parts_of_names_tell_menus_and_notices():
    page = "<div class='{0}'>Other</div><div class='x'><h1>Title</h1><p>The text of the page</p></div>"
    for name in ("site-nav", "cookie-banner", "sidebar-left", "main_menu", "ad"):
        assert text(page.format(name)) == ["Title", "The text of the page"], name
    for name in ("elementor-widget-text", "x-notice-y", "navy"):
        assert text(page.format(name))[0] == "Other", name


def test_lists_of_links_are_menus_outside_the_article():
    links = "<ul>" + "<li><a href='x'>Link</a></li>" * 5 + "</ul>"
    assert text(f"<div>{links}</div><section><p>Text that is longer than all links</p></section>") == ["Text that is longer than all links"]
    assert text(f"<article><p>See</p>{links}</article>") == ["See", *["Link"] * 5]
    assert text(links) == ["Link"] * 5


@pytest.mark.parametrize("html", ["<div>a" * 50_000, "<p>" + "<div class='ad'><li>a" * 25_000 + "</x>" * 25_000, "<table><tr><td><p>" + "<table><tr><td><i>b" * 20_000,
                                  "<ul><li>" * 25_000 + "</ul>" * 30_000, "<" * 50_000, "&#" * 50_000])
def test_deep_and_broken_pages_take_seconds(html):
    began = time.process_time()
    page_text.read_page(html)
    assert time.process_time() - began < 10


@pytest.mark.parametrize("most", [0, page_text.MAX_TEMPLATES])
def test_templates_go_however_they_reach_the_pages(spark, monkeypatch, most):
    monkeypatch.setattr(page_text, "MAX_TEMPLATES", most)
    page = "<div class='x'><div>Slogan of the site</div><div>More of it</div></div><div class='y'><p>Text {0}</p></div>"
    rows = [(k, f"http://h.example/{k}", page.format(k)) for k in range(12)] * 2 + [(50, "http://other.example/", page.format(50)), (51, None, None), (52, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({c: F.lit(c) for c in ("site", "parts", "part", "blocks", "templates", "at")})
    got = page_text.add_main_text(pages)
    assert got.columns == ["page_id", "url", "site", "parts", "part", "blocks", "templates", "at", "text"]
    found = sorted((r.page_id, r.text) for r in got.collect() if r.site == "site" and r["at"] == "at")
    assert found == sorted([(k, f"Text {k}") for k in range(12)] * 2 + [(50, "Slogan of the site\n\nMore of it\n\nText 50"), (51, ""), (52, "")])
    assert page_text.add_main_text(pages.limit(0)).collect() == []
