"""Main texts of made-up pages, and the alignment against a plain table of lengths."""

from __future__ import annotations

import random

from courtline.llm import html_text


def test_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        return row[-1]

    rng = random.Random(2)
    for _ in range(500):
        a, b = (rng.choices("abcdef", k=rng.randrange(12)) for _ in "ab")
        got = [a[i] for i in sorted(html_text.shared_lines(a, b))]
        assert len(got) == length(a, b)
        rest = iter(b)
        assert all(x in rest for x in got)


def test_labels_that_take_no_article():
    # Made-up pages, each with an article that its labels must leave.
    text = lambda html: html_text.main_text(html_text.page_blocks(html), [])
    for html in ('<body class="home has-sidebar"><article>Text</article>', '<body class="sidebar-left"><article>Text</article>',
                 '<article class="post no-comments">Text</article>', '<article class="navy">Text</article>', '<p class="promontory">Text',
                 '<div class="banner-layout"><main>Text<div class="menu">M</div></main></div>'):
        assert text(html) == "Text", html
    # What is labelled inside an article, or beside it, still goes.
    assert text('<article>Text<ul><li>One<ul class="menu"><li>A</li><li>B</li></ul></li><li>Two</ul></article>') == "Text One Two"
    assert text('<article>Text</article><div class="related"><article>Teaser</article></div><article class="comment-body">Nice</article>') == "Text"
    assert text("<ul><li>One<li>Two</ul><p>Three<p>Four") == "One Two Three Four"


def test_an_unmarked_article_survives_its_copy(spark):
    # Made-up pages: one article crawled under several addresses, beside another page of the site.
    page = "<div>Site</div><p>{}</p><div>Rights</div>".format
    urls = [f"http://a.example/x/1{query}" for query in ("", "?ref=1", "?ref=2")]
    pages = spark.createDataFrame([(i, url, page("Own")) for i, url in enumerate(urls)] + [(9, "http://a.example/x/2", page("Other"))],
                                  "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in html_text.extract_texts(pages).collect()} == {0: "Own", 1: "Own", 2: "Own", 9: "Other"}


def test_marked_articles_that_the_neighbour_has_too():
    # Made-up pages of one site: each has an article and a teaser that stands on all pages.
    page = lambda own: html_text.page_blocks(f"<article>{own}<p>Same passage</p></article><article><p>Teaser</p><p>Read on</p></article>")
    assert html_text.main_text(page("One"), page("Two")) == "One Same passage"
    # An article under a second address, where only the site's lines differ, stays whole.
    copy = lambda site: html_text.page_blocks(f"<div>{site}</div><article><h1>Head</h1><p>Text</p></article>")
    assert html_text.main_text(copy("A"), copy("B")) == "Head Text"


def test_pages(spark):
    # Made-up pages.
    page = lambda body: f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><li>Menu</nav>{body}<footer>&copy; x</footer>"
    plain = lambda own: page(f"<div>Site name</div><p>{own} &amp; more<br>second   line<p>third <b>bo</b>ld</p><div>All rights</div>")
    rows = [(1, "http://a.example/x/1", plain("one")), (2, "http://a.example/x/2?q=1", plain("two")),
            (3, "http://b.example/", page('<div class="ad">Buy</div><article><h1>Head</h1><p>Text<form>f</form></article><div>Other</div>')),
            (4, None, plain("four")), (5, "http://b.example/", None), (5, "http://b.example/", ""), (None, "no url", "<p>a" + "b" * 50000)]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): r.text for r in html_text.extract_texts(pages).collect()}
    assert got[1, rows[0][1]] == "one & more"
    assert got[2, rows[1][1]] == "two & more"
    assert got[3, rows[2][1]] == "Head Text"
    assert got[4, None] == "Site name four & more second line third bold All rights"
    assert got[5, "http://b.example/"] == "" and got[None, "no url"] == "a" + "b" * 50000
    assert html_text.extract_texts(pages).count() == len(rows)
    assert html_text.extract_texts(pages.limit(0)).count() == 0
