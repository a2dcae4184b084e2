"""Article texts of pages, on made-up pages and on the pages table."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from streamtally.llm.html_text import PageReader, article, extract_text, fold, main_region, merge, page_texts

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body><header><h1>Site name</h1></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div id="cookie-notice">We use cookies</div>
<div class="layout"><div class="story"><h2>{title}</h2><p>Some <b>bo</b>ld &amp; plain&nbsp;text<br>next<p>Last one.
<script>var t = "</p>";</script>{more}</div><div class="sidebar">Read this too</div></div>
<section class="comments"><p>First!</p></section><form><input> Search</form><footer>&copy; us</footer></body></html>"""


def test_site_without_article_element(spark):
    pages = [(i, f"https://a.example/{i}", PAGE.format(title=f"Title {i}", more="<div class=ad>Buy</div>" * (i % 3) + "<ul><li>x<li>y</ul>" * (i % 2)), "old")
             for i in range(6)]
    pages += [(7, None, None, "old"), (8, "", "", None), (9, "no url", "just text", "old"), (9, "no url", "just text", "old")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    for i in range(6):
        assert got[i] == f"Title {i} Some bold & plain text next Last one." + " x y" * (i % 2)
    assert (got[7], got[8], got[9]) == ("", "", "just text")


def test_wrapper_marks_optional_and_repeated_parts():
    trees = [PageReader(f"<body><div class=a>text</div>{more}</body>").tree for more in ("", "<p>x<section>y</section><section>z</section>")]
    body = merge(*trees)[3][0]
    assert [(n[0], n[1]) for n in body[3]] == [("div.a", ""), ("section", "*")]
    assert main_region(trees[0]) == ("/body/div.a", []) and fold(body[3]) == body[3]


def test_pages_table(spark, sf):
    pages = spark.read.parquet(f"{sf}/pages.parquet")
    rows = page_texts(spark, sf).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for r in rows:
        inner = re.search(r"<article>(.*?)(?:</article>|$)", r.html, re.S).group(1)
        inner = re.sub(r"</?(?:p|br|h1|div|ul|li)\b[^>]*>", " ", inner)
        assert r.text == " ".join(html.unescape(re.sub(r"<[/a-z!][^>]*>", "", inner)).split())
        assert r.n_chars == len(r.text)


def test_layout_names_do_not_hide_the_article():
    page = PageReader('<body class="has-sidebar"><div class="content with-sidebar"><article class="post comments comments-open">'
                      'Text<div class="ad-slot">Buy</div></article></div><div class="site-menu">Home</div></body>')
    region, left_out = main_region(page.tree)
    assert article(page, region, (), left_out) == "Text"


def test_text_of_all_pages_is_template(spark):
    pages = [(i, "//b.example/", f"<article><div>Read our news</div><div>Story {i}</div><p>End {i}</article>") for i in range(4)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} End {i}" for i in range(4)}


def test_lead_and_table_stay_with_the_article(spark):
    page = "<body><div class=top>Our site</div><div class=page><div class=lead>Lead {0}</div><div class=rest>{1}</div><table><td>{0}</table></div>"
    pages = [(i, "//c.example/", page.format(i, f"long text {i} " * 20)) for i in range(4)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Lead {i} " + f"long text {i} " * 20 + str(i) for i in range(4)}


# Page layouts made up for the test: {0} is the page's number, {1} its readers' comments or other additions.
LAYOUTS = {
    "inside_article": ("<article><p>Story {0}</p><div class=responses>{1}</div></article>", "<div class=response>I say {0}{2}</div>"),
    "beside_text": ("<div class=page><div class=text>Story {0}</div><div class=user-replies>{1}</div></div>", "<div class=r><div>by u{2}</div>No {0}</div>"),
    "nested_articles": ("<main><h1>Story {0}</h1><section>{1}</section></main>", "<article>Reply {0}{2}</article>"),
    "teasers": ("<div id=wrap><p>Story {0}</p><div class=more>{1}</div></div>", "<section>Teaser {0}{2}</section>"),
}


def _texts(spark, pages):
    rows = [(i, "//d.example/", page) for i, page in enumerate(pages)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


@pytest.mark.parametrize("name", sorted(LAYOUTS))
def test_additions_that_vary_by_page_are_left_out(spark, name):
    page, block = LAYOUTS[name]
    pages = [page.format(i, "".join(block.format(i, "", n) for n in range(i % 4))) for i in range(8)]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(8)]


def test_alignment_tells_sections_from_comments(spark):
    # Every page has its sections, so they are the article; without the marks of the alignment both lists look alike.
    page = "<div class=page><div class=parts>{0}</div><div class=replies>{1}</div></div>"
    pages = [page.format("".join(f"<section>Part {i}{n}</section>" for n in range(1 + i % 3)),
                         "".join(f"<section>Reply {i}{n}</section>" for n in range(i % 3))) for i in range(6)]
    want = [" ".join(f"Part {i}{n}" for n in range(1 + i % 3)) for i in range(6)]
    assert _texts(spark, pages) == want


def test_a_name_does_not_hide_a_whole_article(spark):
    page = "<body><section class=related><p>Long story {0} {1}</p></section><div class=ad>Buy {0}</div></body>"
    assert _texts(spark, [page.format(i, "word " * 20 + "end") for i in range(4)]) == [
        f"Long story {i} " + "word " * 20 + "end" for i in range(4)]


def test_empty_table_and_a_very_long_page(spark):
    schema = "page_id long, url string, html string"
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
    long = "<article>" + "<p>tide " * 100_000
    assert [r.text for r in extract_text(spark.createDataFrame([(1, None, long)], schema)).collect()] == [" ".join(["tide"] * 100_000)]
