"""Main text of hand-made pages and of practice pages that the model has not seen."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.dom import page_blocks
from roadpulse.llm.main_text import extract_main_text, main_texts, train_trees
from roadpulse.llm.page_layouts import MARK, practice_page

STORY = ("<p>The council met on Tuesday to discuss the new bridge, which will open in spring. Traffic is expected to fall.</p>"
         "<p>Residents welcomed it.</p><p>Short.</p>")
LINES = ["The council met on Tuesday to discuss the new bridge, which will open in spring. Traffic is expected to fall.",
         "Residents welcomed it.", "Short."]
AROUND = """<html><head><title>Site</title><script>var t = "</p>";</script></head><body>
<div id=header><a href=/>Site</a></div><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class='cookie-banner'><p>We use cookies to improve your experience. By continuing you agree.</p><button>OK</button></div>
<div class=container><div class='post-content'><h1>Tea &amp;
 bridges</h1>{}<div class='ad-box'>Buy now! Cheap shoes for everyone.</div></div>
<div class=sidebar><h3>Popular</h3><ul><li><a href=a>Ten best pies in town</a></li><li><a href=b>Weather</a></li></ul></div>
<div id=comments><h3>1 Comment</h3><ol><li class=comment><b>Bob</b><p>I think this is a great article, thanks for writing it.</p></ol></div>
</div><div id=footer>Copyright. All rights reserved.</div></body></html>"""


@pytest.fixture(scope="module")
def trees(spark):
    return train_trees(spark)


def test_text_of_an_article_without_what_surrounds_it(trees):
    assert main_texts([AROUND.format(STORY)], trees) == ["\n".join(["Tea & bridges", *LINES])]


@pytest.mark.parametrize("page", ["", None, "   ", "<!-- x", "<script>a</script>", "<p", "<div></div></p></p>"])
def test_pages_without_text(trees, page):
    assert main_texts([page], trees) == [""]


def test_unseen_practice_pages(trees):
    pages = [practice_page(seed) for seed in range(10**6, 10**6 + 300)]
    found = main_texts([page.replace(MARK, "") for page in pages], trees)
    same = lines = 0
    for page, text in zip(pages, found):
        own = Counter(text.split("\n"))
        true = Counter(b.text.replace(MARK, "") for b in page_blocks(page) if MARK in b.text)
        same, lines = same + 2 * (own & true).total(), lines + own.total() + true.total()
    assert same / lines > 0.95


def test_pages_keep_their_other_columns_and_repeats(spark):
    rows = [(1, AROUND.format(STORY), "a"), (1, AROUND.format(STORY), "a"), (None, None, None)]
    pages = spark.createDataFrame(rows, "id long, html string, text string").withColumn("parent", F.lit(1))
    found = extract_main_text(pages)
    assert found.columns == ["id", "parent", "text"]
    assert sorted((r["id"] or 0, r["text"].count("\n")) for r in found.collect()) == [(0, 0), (1, 3), (1, 3)]
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html, texts", [
    ("<p><b>one<br><p>two &lt;b&gt; <i>a</i>b</p>tail", ["one", "two <b> ab", "tail"]),
    ("a<div>b</div>c<table><tr><td>d<td>e</table>", ["a", "b", "c", "d", "e"]),
    ("<p title='>'>x &am y &amp z</p><style>p{}</style>5 < 6", ["x &am y & z", "5 < 6"]),
    ("<ul><li>a<ul><li>b</ul><li>c</ul></div></div>d", ["a", "b", "c", "d"]),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<a '", ["deep"]),
])
def test_blocks_of_broken_markup(html, texts):
    assert [b.text for b in page_blocks(html) if b.text] == texts
