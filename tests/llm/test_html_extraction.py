"""Main texts of small pages made up for the test."""

from __future__ import annotations

import pytest

from rankscope.llm import html_extraction

STORY = ("<h1>A&nbsp;title &amp; more</h1><p>First <b>bold</b>\n  words<br>and a <a href='/x?a=1&b=2'>link</a> in the text.\n"
         "<p>Second part, 1 &lt; 2 &#x20AC;.<ul><li>one point</li><li>another</ul>")
LINES = "A title & more\nFirst bold words and a link in the text.\nSecond part, 1 < 2 €.\none point\nanother"
MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>All of our other pages</a></ul></nav>"


@pytest.mark.parametrize("page, text", [
    (f"<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head><body>{MENU}<article>{STORY}</article>"
     "<footer>Imprint and terms</footer></body></html>", LINES),
    (f"<body><div class='cookie-notice'><p>We use cookies for many good reasons</p></div><div id=content>{STORY}</div>"
     "<aside>Other stories</aside><section id='comments'><p>I think that this is a very good text indeed</p></section>", LINES),
    (f"<body><header>Our paper</header><main>{STORY}<div class=\"advert\">Buy now <div>or later</div></div><form>Mail <input></form>"
     "<script>if (a < b) document.write('<p>no</p>')</script><!-- <p>neither</p> --></main><footer>Never closed", LINES),
    (f"<div class='ad'>Never closed <article>{STORY}</article>", LINES),
    ("<body><article><h1>Short</h1></article><div>A long line below that no name tells from content</div></body>", "Short"),
    ("<body><article></article><p>All text stands outside</p></body>", "All text stands outside"),
    ("just a text", "just a text"), ("a < b <", "a < b <"), ("<p>cut off <a href='", "cut off"), ("<nav>Home</nav>", ""), ("", ""), (None, ""),
], ids=["article", "classes", "inside", "unclosed", "short", "empty-label", "plain", "signs", "cut", "menu", "empty", "null"])
def test_main_text(page, text):
    assert html_extraction.main_text(page, html_extraction.TagWeights({})) == text


def test_labelled_pages_teach_what_is_never_content(spark):
    box = "<div class='teaser zone'><p>Words that stand on every page of this site</p></div>"
    rows = [(k, f"<body>{box}<article><h1>Title {k}</h1><p>Text of page {k}.</p></article></body>") for k in range(6)]
    rows += [(6, f"<body>{box}<h1>Short</h1></body>"), (7, None), (None, ""), (0, rows[0][1])]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'old' AS text", "1 AS main", "2 AS row")
    weights = html_extraction.learned_weights(pages)
    assert weights.outside == {"div teaser zone"} and weights.costs["body"] > weights.costs["p"]
    found = html_extraction.extract(pages, weights)
    assert sorted(found.columns) == sorted(pages.columns)
    texts = [(r.page_id, r.text) for r in found.collect()]
    assert sorted(texts, key=str) == sorted([(k, f"Title {k}\nText of page {k}.") for k in (0, 0, 1, 2, 3, 4, 5)]
                                            + [(6, "Short"), (7, ""), (None, "")], key=str)
    assert html_extraction.extract(pages.limit(0), html_extraction.learned_weights(pages.limit(0))).count() == 0


def test_long_broken_pages_take_little_time():
    for piece in ("<a ", '<a "', "<!", "<!--", "</", "<script>", "<div class=ad>", "<p>x", "<li>", "&", "a"):
        html_extraction.main_text(piece * 30_000, html_extraction.TagWeights({}))
