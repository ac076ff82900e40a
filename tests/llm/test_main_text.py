"""Main text of web pages: hand-written pages, made-up layouts kept out of training, and odd markup. All pages are invented."""

from __future__ import annotations

import numpy as np
import pytest

from incidentlens.llm import boosting, main_text
from incidentlens.llm.dom import Page
from incidentlens.llm.page_layouts import Layout

BLOG = """<!DOCTYPE html><html><head><title>Bread | My kitchen</title><style>p{color:red}</style></head><body class="single-post">
<div id="cookie-consent" class="cookie-bar">We use cookies to improve this site. By staying you agree. <button>OK</button></div>
<header class="site-header"><a href="/">My kitchen</a><nav class="main-nav"><ul><li><a href="/a">Home</a><li><a href="/b">Recipes</a></ul></nav></header>
<div class="wrapper"><div class="post-content"><h1>Bread &amp; butter</h1><p>Mix flour,
 water and salt.<br>Wait for a night.</p><div class="ad-slot">Buy our new oven today, it bakes by itself!</div>
<ul><li>500 g flour<li>3 eggs</ul><p>Then bake it &mdash; slowly.</div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten soups you must try</a></li><li><a href="/2">Why salt matters</a></li></ul></aside></div>
<section id="comments"><h3>2 comments</h3><ol><li class="comment"><b>Ann</b><p>I baked this yesterday and it was great, thank you for sharing.</p></li>
<li class="comment"><b>Bob</b><p>Mine did not rise. What did I do wrong?</p></li></ol><form><label>Your name</label><input><textarea>Say something</textarea></form></section>
<footer>&copy; My kitchen. All rights reserved.</footer><script>var x = "<p>no</p>";</script></body></html>"""
BLOG_TEXT = ["Bread & butter", "Mix flour, water and salt. Wait for a night.", "500 g flour", "3 eggs", "Then bake it — slowly."]

NEWS = """<html><body><div id="page"><div class="topbar"><a href="/login">Log in</a> <a href="/sub">Subscribe</a></div>
<main><article class="news"><header><h1>Bridge opens after long delay</h1></header><div class="share-tools"><a href="/f">Share</a> <a href="/m">Mail</a></div>
<p>The new bridge over the river opened on Monday, two years later than planned.</p><h2>Costs</h2><p>It cost 12 million, said the <a href="/town">town council</a>, twice as much as expected.</p>
<blockquote>We are glad that it is over.</blockquote></article><section class="related"><h2>Read more</h2><article><h3><a href="/n1">Ferry stops running</a></h3><p>After 80 years the ferry makes its last trip.</p></article></section></main>
<div class="footer-links"><a href="/i">Imprint</a> <a href="/p">Privacy</a></div></div></body></html>"""
NEWS_TEXT = ["Bridge opens after long delay", "The new bridge over the river opened on Monday, two years later than planned.", "Costs",
             "It cost 12 million, said the town council, twice as much as expected.", "We are glad that it is over."]


@pytest.fixture(scope="module")
def extractor():
    return main_text.train()


@pytest.mark.parametrize(("html", "blocks"), [(BLOG, BLOG_TEXT), (NEWS, NEWS_TEXT), ("", []), ("just text &lt;3", ["just text <3"])])
def test_hand_written_pages(extractor, html, blocks):
    assert extractor.main_texts([Page(html)])[0].split("\n\n") == (blocks or [""])


def test_layouts_kept_out_of_training(extractor):
    pages = [Page(Layout(10**6 + i).html) for i in range(200)]
    forest = main_text.Forest(pages)
    right = main_text.true_classes(forest, pages) == main_text.TEXT
    wanted = ["\n\n".join(t for t, o in zip(p.texts, p.owners) if right[at + o]) for p, at in zip(pages, forest.first)]
    assert np.mean([a == b for a, b in zip(extractor.main_texts(pages), wanted)]) > 0.95


def test_decoding_equals_a_search_over_all_labellings():
    rng = np.random.default_rng(3)
    page = Page("<div><p>a</p><ul><li>b</li></ul></div><p>c</p>")
    forest = main_text.Forest([page])
    allowed = {(2, 0), (2, 1), (2, 2), (0, 0), (0, 1), (1, 1)}
    for _ in range(20):
        chances = np.log(rng.dirichlet(np.ones(3), len(page.tags)))
        ways = np.indices([3] * len(page.tags)).reshape(len(page.tags), -1).T
        fit = [w for w in ways if all((w[p], w[i]) in allowed for i, p in enumerate(page.parents) if i)]
        best = max(fit, key=lambda w: chances[np.arange(len(w)), w].sum())
        assert main_text.decode(forest, chances).tolist() == best.tolist()


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((2000, 3))
    classes = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(int)
    trees = boosting.fit(rows[:1500], classes[:1500], 2, rounds=20, depth=3)
    assert (trees.log_probabilities(rows[1500:]).argmax(1) == classes[1500:]).mean() > 0.95


def test_open_tags_and_controls():
    page = Page("<div>a<p>b<p>c <button>no</button> d</div>e<noscript><p>no</p></noscript> f<br/>g<hr>h<a href=x>i</a></b></p>j<!-- k --><textarea>l")
    assert page.texts == ["a", "b", "c d", "e f g", "hi", "j"]
    assert [page.tags[o] for o in page.owners] == ["div", "p", "p", "page", "page", "page"]


def test_odd_rows(spark, extractor):
    rows = [(1, "u", NEWS, "x"), (1, "u", NEWS, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<div>" * 3000 + "deep", "x"), (5, "u", f"<article>{'<p>many words here. </p>' * 40000}</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(((r["page_id"], r["text"], r["n_chars"]) for r in main_text.extract(pages, extractor).collect()), key=repr)
    assert [f for f in found if f[0] == 1] == [(1, "\n\n".join(NEWS_TEXT), len("\n\n".join(NEWS_TEXT)))] * 2
    assert [f for f in found if f[0] in (2, 3)] == [(2, "", 0), (3, "", 0)]
    assert next(f for f in found if f[0] == 5)[1].count("\n\n") == 39999
    assert main_text.extract(pages.limit(0), extractor).count() == 0
