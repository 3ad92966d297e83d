"""Main text of web pages: message passing against enumeration, held-out pages, and odd markup."""

import itertools
import re

import numpy as np
import pytest

from tillroll.llm import html_extraction as extraction
from tillroll.llm.labelled_pages import labelled_pages

COMMENT = '<div class="comment"><p>I really liked this long article about things, thanks for writing all of it.</p></div>'
#: Made up for the test: a page and its main text.
PAGES = {
    '<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><a>Home</a></nav><!-- no -->'
    '<div class="ad">Buy now.</div><article><h1>Head</h1><p><b>One<br><p>Two &amp;  three</p></article><footer>&copy; us</footer>': "Head One Two & three",
    '<header><a href="/">Logo</a></header><main><article><header><h1>Title</h1></header><p>One.</p><aside>Related.</aside>'
    f'<p>Two.</p><section class="comments">{COMMENT * 40}</section><footer>Tags</footer></article></main>': "Title One. Two.",
    '<article><p>Text.</p><p class="notice">We use cookies.</p><form><label>Mail</label><input></form><p>End.</p></article>': "Text. End.",
    '<article><p>Body.</p></article><section id="comments"><article class="comment"><p>Nice.</p></article></section>': "Body.",
    '<div id="cookie-banner">We use cookies.</div><div class="post-content"><p>Real<br>words b<b>ol</b>d.</p></div>': "Real words bold.",
    '<article><p>A < B & C <b>bold <i>x</p><p>next</i> <a href="x>y">link</a></article>': "A < B & C bold x next link",
    "<p>Just a text.<p>And more": "Just a text. And more",
    "no markup &lt;b&gt; &am": "no markup <b> &am",
    "<nav><a>Home</a></nav>": "",
    "<p>unfinished <a href='": "unfinished",
    "<script>never closed": "",
    "": "",
}


@pytest.fixture(scope="module")
def model():
    return extraction.train(labelled_pages())


def test_messages_equal_enumeration():
    outlines = extraction.Outlines()
    root = outlines.read(extraction.read_page('<div class="menu"><p>a<ul><li>b</ul></div><article>c</article>'))[0]
    traits = {t: i for i, t in enumerate(sorted({t for s in outlines.subtrees for t in s[0]}))}
    forest = extraction.Forest(outlines, [root], traits)
    rng = np.random.default_rng(4)
    weights, edges = rng.normal(size=len(traits)), rng.normal(size=(2, 2, 2))
    state, _ = forest.marginals(weights, edges)
    own = np.bincount(forest.node, weights[forest.trait], len(forest.parent))
    total = np.zeros((len(own), 2))
    for guess in itertools.product((0, 1), repeat=len(own)):
        score = own @ np.array(guess) + extraction.CERTAIN * guess[0]
        score += sum(edges[forest.named[i], guess[p], guess[i]] for i, p in enumerate(forest.parent) if p >= 0)
        total[np.arange(len(own)), guess] += np.exp(score)
    assert np.allclose(state, total / total.sum(axis=1, keepdims=True))


def test_main_text_of_odd_pages(spark, model):
    pages = [*PAGES, None, next(iter(PAGES))]
    rows = spark.createDataFrame([(i, None, p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extraction.extract_main_text(rows, model).collect()}
    want = [*PAGES.values(), "", next(iter(PAGES.values()))]
    assert got == {i: (text, len(text)) for i, text in enumerate(want)}
    assert extraction.extract_main_text(rows.limit(0), model).count() == 0


def test_supplied_pages_give_their_article(spark, data_root, model):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    texts = {r["page_id"]: r["text"] for r in extraction.extract_main_text(pages, model).collect()}
    for page in pages.collect():
        article = re.split("</?article>", page["html"])[1]
        assert texts[page["page_id"]] == " ".join(extraction.html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_most_text_of_unseen_pages_is_judged_right(model):
    extractor, right, whole = extraction.Extractor(model), 0, 0
    for source in labelled_pages(300, seed=9):
        page, found = extraction.read_page(source), set(re.findall("w+", extractor.text(source)))
        # Words are compared by their number, since all of them are rows of one letter.
        want = " ".join("".join(t for n, t in page.texts if page.labels[n] or t == " ").split())
        whole += 1
        right += abs(len(want) - len(extractor.text(source))) <= 0.02 * len(want) and bool(found) == bool(want)
    assert right / whole > 0.8
