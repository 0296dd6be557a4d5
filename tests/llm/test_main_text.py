"""Extraction of main text: the field against all labellings, and pages with known text."""

from itertools import product

import numpy as np
import pytest

from staylens.llm.main_text import BlockChain, _expected, extract_main_text, fit_chain
from staylens.llm.page_blocks import Block, page_blocks
from staylens.llm.page_layouts import labelled_pages

#: Made up for the test, with layouts and names that the training pages don't have.
NEWS = """<!DOCTYPE html><html><head><title>Bridge</title><style>p{color:red}</style></head><body>
<div id="wrap"><div class="topNav"><a href="/">Home</a> <a href="/n">News</a></div>
<div class="cookieBanner">We use cookies. <button>Accept</button></div>
<div class="story-text"><h1>Old bridge &amp; new&nbsp;road</h1>
<p>The bridge, built in 1874,
   was   closed <b>today</b>. Nobody&#39;s sure when it opens again.<p>Traffic goes by the <a href="/r">river road</a> for now.
<script>var s = "<p>not text</p>";</script><ul><li>Buses leave at nine.<li>Ferries don't run.</ul>
<div class="adBox ad"><p>Buy a boat today, cheap and fast.</p></div>
<p>The council meets on Monday.</p></div>
<section class="comments" id="reader-comments"><h3>2 comments</h3><div class="comment"><p>About time! It was never safe.</p></div>
<div class="comment"><p>I will miss it a lot, we met there.</p></div></section>
<form action="/s"><label>Search</label><input></form></div><footer>© The Paper. All rights reserved.</footer>"""
NEWS_TEXT = """Old bridge & new road
The bridge, built in 1874, was closed today. Nobody's sure when it opens again.
Traffic goes by the river road for now.
Buses leave at nine.
Ferries don't run.
The council meets on Monday."""


@pytest.fixture(scope="module")
def chain():
    return fit_chain(labelled_pages(1200))


def test_probabilities_and_best_labels_equal_those_of_all_labellings():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5):
        scores, steps = rng.normal(size=size), rng.normal(size=(2, 2))
        labellings = list(product((0, 1), repeat=size))
        worth = np.array([sum(s for s, y in zip(scores, ys) if y) + sum(steps[a, b] for a, b in zip(ys, ys[1:])) for ys in labellings])
        share = np.exp(worth) / np.exp(worth).sum()
        likely, expected = _expected(np.append(scores, [0.0, 0.0])[None], steps, np.array([size]))
        assert np.allclose(likely[0, :size], share @ np.array(labellings))
        pairs = sum(p * np.bincount([2 * a + b for a, b in zip(ys, ys[1:])], minlength=4) for p, ys in zip(share, labellings))
        assert np.allclose(expected.ravel(), pairs)
        found = BlockChain({str(i): s for i, s in enumerate(scores.tolist())}, steps.tolist()).main_blocks(
            [Block(str(i), [str(i)], False) for i in range(size)])
        assert [int(b.text) for b in found] == [i for i, y in enumerate(labellings[worth.argmax()]) if y]


def test_held_out_pages(chain):
    wrong = blocks = 0
    for page in labelled_pages(400, seed=77):
        found = page_blocks(page)
        kept = {id(b) for b in chain.main_blocks(found)}
        wrong += sum((id(b) in kept) != b.main for b in found)
        blocks += len(found)
    assert wrong / blocks < 0.01


def test_odd_pages(spark, chain):
    deep = "<div>" * 30_000 + "<article><p>Down here it is quiet.</p></article>" + "</div>" * 30_000
    plain = "<article><p>Line one<br>goes on.</p>" + "<p>More of it.</p>" * 5_000 + "</article>"
    pages = [(1, "u", NEWS), (1, "u", NEWS), (2, None, None), (3, "v", ""), (4, "v", "   <!-- x --> <b>"), (5, "w", deep), (6, "w", plain),
             (7, "x", "<article><p>a < b &unknown; &lt;i&gt; 🙂</article></div></p>"), (None, "y", "<nav><a href='/'>Home</a></nav>")]
    table = spark.createDataFrame([(*p, "t", 9) for p in pages], "page_id bigint, url string, html string, text string, n_chars int")
    found = sorted(map(tuple, extract_main_text(table, chain).collect()), key=str)
    texts = [NEWS_TEXT, NEWS_TEXT, "", "", "", "Down here it is quiet.", "\n".join(["Line one goes on.", *["More of it."] * 5_000]),
             "a < b &unknown; <i> 🙂", ""]
    assert found == sorted(((i, u, t, len(t)) for (i, u, _), t in zip(pages, texts, strict=True)), key=str)
    assert extract_main_text(table.limit(0), chain).count() == 0
