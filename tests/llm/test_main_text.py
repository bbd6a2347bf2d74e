"""Blocks of web pages, the network that labels them, and texts of known pages."""

from __future__ import annotations

import html
import os
import re

import numpy as np
import pytest

from courtside.llm.main_text import Labeller, extracted, labelled, sequence, train
from courtside.llm.page_blocks import page_blocks
from courtside.llm.sample_pages import sample_page


@pytest.fixture(scope="module")
def labeller():
    return train()


def test_blocks_follow_the_markup_rules_of_browsers():
    page = """<title>x</title><p>One &amp; <b>two</b><br>three<p>four <a href="a>b">five</a>
        <script>var a = "<p>no</p>"</script><!-- <p>no</p> --><ul id=Top-menu><li>a<li>b</ul>tail &lt;p&gt; 1 < 2 <di"""
    blocks = page_blocks(page)
    assert [b.text for b in blocks] == ["One & two three", "four five", "a", "b", "tail <p> 1 < 2"]
    assert [b.path for b in blocks[1:4]] == [(("p",),), (("ul", "top", "menu"), ("li",)), (("ul", "top", "menu"), ("li",))]
    assert [b.linked for b in blocks] == [0, 4, 0, 0, 0]
    assert page_blocks(None) == page_blocks("") == page_blocks("<!-- a > b") == page_blocks("<script>a</p>") == []


def test_deep_and_unfinished_pages_stay_fast():
    deep = page_blocks("<div class=a>" * 50_000 + "text")
    assert [b.text for b in deep] == ["text"] and len(deep[0].path) == 24
    assert page_blocks("<a " * 200_000) == [] and len(page_blocks("a < b " * 100_000)) == 1


def test_sample_pages_label_every_block():
    for seed in range(300):
        blocks, labels = sample_page(seed)
        assert len(blocks) == len(labels)


def test_slopes_equal_differences_of_the_loss():
    pages = [sample_page(seed) for seed in (3, 5, 8)]
    blocks = sequence([b for page, _ in pages for b in page])
    counts = np.array([len(page) for page, _ in pages])
    labels = np.array([x for _, marks in pages for x in marks], np.float32)
    model, rng = Labeller(1), np.random.default_rng(2)
    model.weights = {k: (w + rng.normal(size=w.shape) * 0.1).astype(np.float64) for k, w in model.weights.items()}
    _, slopes = model.slopes(blocks, counts, labels)
    for name, weight in model.weights.items():
        way = rng.normal(size=weight.shape)
        model.weights[name] = weight + 1e-3 * way
        more = model.slopes(blocks, counts, labels)[0]
        model.weights[name] = weight - 1e-3 * way
        less = model.slopes(blocks, counts, labels)[0]
        model.weights[name] = weight
        assert (more - less) / 2e-3 == pytest.approx((slopes[name] * way).sum(), rel=0.02, abs=2e-3), name


def test_unseen_pages_are_labelled_right(labeller):
    pages = [sample_page(10**6 + i) for i in range(200)]
    marks = np.concatenate(labelled([blocks for blocks, _ in pages], labeller))
    truth = np.array([x for _, labels in pages for x in labels], bool)
    assert (marks == truth).mean() > 0.995
    one_by_one = np.concatenate([labelled([blocks], labeller)[0] for blocks, _ in pages[:20]])
    assert (one_by_one == marks[:len(one_by_one)]).all()


def test_texts_equal_the_articles_of_known_pages(spark, labeller):
    """These pages keep their text in an article element, whose contents are the answer."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    rows = extracted(pages, ["page_id", "html"], labeller).join(pages, "page_id").collect()
    assert len(rows) == pages.count() > 0
    for r in rows:
        inner = re.sub("<[^>]*>", " ", re.sub("</?(p|h1)>", "\0", re.search("<article>(.*)</article>", r.html, re.S)[1]))
        lines = [" ".join(html.unescape(part).split()) for part in inner.split("\0")]
        assert r.text == "\n\n".join(line for line in lines if line)


def test_odd_rows(spark, labeller):
    # The column "text" is made up to clash with the result's.
    page = "<nav><a>Home</a></nav><article><h1>Title</h1><p>A first line.</p><p>And a second one.</p></article>"
    rows = [(1, page, "old", 1), (1, page, "old", 2), (2, None, None, 3), (3, "", None, 4), (4, "<nav>x</nav>", None, 5)]
    table = spark.createDataFrame(rows, "page_id long, html string, text string, url int")
    got = extracted(table, labeller=labeller)
    assert got.columns == ["page_id", "url", "text"]
    text = "Title\n\nA first line.\n\nAnd a second one."
    assert sorted(map(tuple, got.collect())) == [(1, 1, text), (1, 2, text), (2, 3, ""), (3, 4, ""), (4, 5, "")]
    assert extracted(table.limit(0), labeller=labeller).count() == 0
