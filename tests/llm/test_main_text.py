"""Main text of pages: blocks, held-out accuracy, and whole pages."""

from itertools import product

import pytest

from inkwell.llm.html_blocks import leaf_blocks
from inkwell.llm.main_text import block_features, extract, fit_tagger, main_text, practice, trained_tagger

# A made-up page with the parts that sites commonly have.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style></head><body>
<header><div>Daily News</div></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav>
<div class="cookie notice">We use cookies.</div><script>var t = "</p><p>no</p>";</script>
<article><h1>A  long &amp; winding\nroad</h1><p>The road began at the <b>old</b> mill, and ended nowhere.<br>Nobody minded.
<p>Travellers said &quot;it is long&quot;, &#233;ven so.</p><!-- <p>hidden</p> --></article>
<aside class="sidebar"><p>Other people also read this story.</p></aside>
<section class="comments"><p>I liked this article very much, thank you for it.</p></section>
<form><label>Your name</label></form><footer>&copy; Daily News</footer></body></html>"""
TEXT = (
    "A long & winding road\n\nThe road began at the old mill, and ended nowhere. Nobody minded."
    '\n\nTravellers said "it is long", éven so.'
)


@pytest.mark.parametrize(
    "html, texts",
    [
        (None, []), ("", []), ("plain", ["plain"]), ("a < b", ["a < b"]), ("<p>a<p>b", ["a", "b"]), ("<p>a</p", ["a"]),
        ("<p>x<b>y</b>z<br>w", ["xyz w"]), ('<p title="a>b">c', ["c"]), ("<p>a<!-- b", ["a"]), ("</p></div>a</x>", ["a"]),
        ("<script>a", []), ('<p>a<svg class="x"/>b<svg><path/>c</svg>d', ["abd"]), ("<p>a&am", ["a&am"]), ("<li>a<li>b</ul>c", ["a", "b", "c"]),
    ],
)
def test_blocks(html, texts):
    assert [b.text for b in leaf_blocks(html)] == texts


def test_viterbi_finds_the_best_labels():
    """Against all labelings of short made-up pages."""
    tagger = trained_tagger()
    for blocks, _ in practice(seed=9, count=60):
        blocks = blocks[:9]
        seen = [sum(tagger.weights.get(f, 0.0) for f in block_features(b)) for b in blocks]

        def score(labels):
            steps = sum(tagger.steps[a][b] for a, b in zip(labels, labels[1:]))
            return steps + sum(s for s, label in zip(seen, labels) if label)

        best = max(map(score, product((0, 1), repeat=len(blocks))))
        assert score(tagger.tag(blocks)) == pytest.approx(best)


LIST = "<h2>What you need</h2><ul><li>Flour</li><li>Eggs</li><li>First thing</li></ul><p>Mix it all, then wait for an hour.</p>"


@pytest.mark.parametrize("body", [
    "<body>", '<body class="single comments-open">', '<body class="home has-header footer-fixed">',
    '<body><div class="wrap has-sidebar">', '<body id="nav-open"><div class="page"><div class="row comments-off">',
])
def test_whole_article(body):
    page = PAGE.replace("<body>", body).replace("<article>", '<article><svg class="icon"/>').replace("</article>", LIST + "</article>")
    listed = "\n\n".join(["", "What you need", "Flour", "Eggs", "First thing", "Mix it all, then wait for an hour."])
    assert extract(page, trained_tagger()) == TEXT + listed


def test_deep_nesting():
    assert [b.text for b in leaf_blocks("<div>" * 3000 + "x" + "</div>" * 3000)] == ["x"]


def test_held_out_accuracy():
    tagger = fit_tagger(practice(seed=3, count=300), steps=80)
    pages = practice(seed=4, count=200)
    right = sum(a == b for blocks, labels in pages for a, b in zip(tagger.tag(blocks), labels))
    assert right / sum(len(labels) for _, labels in pages) > 0.98


def test_pages(spark):
    assert extract(PAGE, trained_tagger()) == TEXT
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, PAGE[: PAGE.index("Travellers")])], "page_id int, html string")
    got = dict(pages.select("page_id", main_text(pages.html)).collect())
    assert got == {1: TEXT, 2: "", 3: "", 4: TEXT[: TEXT.index("\n\nTravellers")]}
