"""Web pages with known main text, to train the extraction model.

The pages are made up.  They combine the elements and the class names that
sites commonly use for their articles and for everything around them.  An
element's label (attribute ``data-main``, "yes" or "no") holds for all that is
inside it, until an inner element has a label of its own; a page starts with
"yes".
"""

from __future__ import annotations

import random

#: Elements that hold an article: tag, and its class, id or role as written in the page.
MAIN = """
article | main | div class="content" | div id="content" | div class="main-content" | div class="post" | div class="post-content"
div class="post-body" | div class="entry" | div class="entry-content" | div class="article" | div class="article-body"
div class="article-text" | div class="story" | div class="story-body" | div class="text" | div class="body-text"
section class="article" | section class="content" | div itemprop="articleBody" | div role="main" | div id="main"
article class="post" | article class="entry" | td class="content" | div class="blog-post" | div class="page-content"
div class="markdown" | div class="prose" | div class="recipe" | div class="news-text" | div class="chapter"
"""

#: Elements of a page that are not part of its article.
AROUND = """
nav | header | footer | aside | form | menu | nav class="navigation" | ul class="menu" | ul class="nav" | div class="menu" | div id="menu"
div class="navbar" | div class="nav" | div class="navigation" | div class="breadcrumbs" | div class="breadcrumb" | ol class="breadcrumb"
div role="navigation" | div role="banner" | div role="contentinfo" | div role="complementary" | div role="search" | div role="dialog"
div role="alert" | div class="header" | div id="header" | div class="masthead" | div class="topbar" | div class="site-header" | div class="logo"
div class="footer" | div id="footer" | div class="site-footer" | div class="copyright" | div class="legal" | div class="imprint"
div class="sidebar" | div id="sidebar" | aside class="sidebar" | div class="side" | div class="widget" | div class="widgets"
div class="ad" | div class="ads" | div id="ad" | div class="advert" | div class="advertisement" | div class="advertising" | div class="adsbygoogle"
div class="banner" | div class="sponsored" | div class="sponsor" | div class="promo" | div class="promotion" | ins class="ad" | p class="ad" | p class="advert"
div class="notice" | div class="cookie-notice" | div class="cookie-banner" | div class="cookies" | div class="consent" | div class="gdpr" | p class="notice"
div class="popup" | div class="modal" | div class="overlay" | div class="alert" | div class="warning-bar" | div class="paywall" | div class="disclaimer"
div class="newsletter" | div class="subscribe" | div class="subscription" | div class="signup" | div class="login" | div class="search" | form class="search-form"
div class="comments" | section class="comments" | div id="comments" | ol class="comment-list" | ul class="comments" | div class="comment"
section id="comments" | div class="reader-comments" | div class="comment-section" | div id="disqus_thread" | div class="discussion" | div id="respond" | div class="replies" | div class="responses"
article class="comment" | article class="teaser" | div class="related" | div class="related-posts" | aside class="related" | div class="recommended" | div class="recommendations" | div class="more-stories"
div class="trending" | div class="popular" | div class="latest" | div class="teaser" | div class="share" | div class="share-buttons" | ul class="social"
div class="social" | div class="sharing" | div class="toolbar" | div class="pagination" | div class="pager" | ul class="pagination" | div class="skip-link"
div hidden | div aria-hidden="true" | div style="display:none" | fieldset | select | button | dialog | noscript | section class="newsletter" | section class="related"
"""

#: Names that say nothing about what they hold.
NEUTRAL = """
div | div class="container" | div class="wrapper" | div class="row" | div class="col" | div id="page" | section | div class="inner" | div class="box" | div class="block" | div class="clearfix"
"""


def _options(text: str) -> list[str]:
    return [part.strip() for line in text.strip().splitlines() for part in line.split("|")]


MAIN_BOXES, AROUND_BOXES, NEUTRAL_BOXES = map(_options, (MAIN, AROUND, NEUTRAL))


def _neutral(rng: random.Random) -> str:
    """A box whose name says nothing: a common one, or one that no other page uses."""
    if rng.random() < 0.3:
        return "div"
    return rng.choice(NEUTRAL_BOXES) if rng.random() < 0.5 else f'div class="{"".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7))}"'


def _element(opening: str, inside: str, label: str = "") -> str:
    tag = opening.split()[0]
    mark = f' data-main="{label}"' if label else ""
    return f"<{opening}{mark}>{inside}</{tag}>"


def _words(rng: random.Random, short: bool) -> str:
    count = rng.randint(1, 5) if short else rng.randint(12, 60)
    text = " ".join("w" * rng.randint(2, 9) for _ in range(count))
    return text + rng.choice(["", "", "."] if short else [".", ".", "!", ""])


def _prose(rng: random.Random) -> str:
    """Paragraphs and what stands between them, as in an article or in a comment."""
    chance = rng.choice([0.1, 0.3, 1.0])
    text = lambda: _words(rng, rng.random() < chance)
    kinds = [
        lambda: "".join(f"<p>{text()}</p>" for _ in range(rng.randint(1, 4))),
        lambda: f"<p><b>{text()}</b> <a>{_words(rng, True)}</a> {text()}</p>",
        lambda: f"<{(h := rng.choice(['h1', 'h2', 'h3', 'h4']))}>{_words(rng, True)}</{h}>",
        lambda: f"<{(t := rng.choice(['ul', 'ol']))}>" + "".join(f"<li>{text()}</li>" for _ in range(3)) + f"</{t}>",
        lambda: f"<blockquote><p>{text()}</p></blockquote>",
        lambda: f"<table><tr><th>{_words(rng, True)}</th></tr><tr><td>{text()}</td></tr></table>",
        lambda: f"<figure><figcaption>{text()}</figcaption></figure>",
        lambda: f"<pre>{text()}</pre>",
        lambda: f"<dl><dt>{_words(rng, True)}</dt><dd>{text()}</dd></dl>",
        lambda: f"<ul><li><a>{_words(rng, True)}</a></li><li><a>{_words(rng, True)}</a></li></ul>",
        lambda: f"<div>{text()}</div><div>{text()}</div>",
        lambda: f"<p>{text()} <span class=\"{rng.choice(['highlight', 'name', 'first'])}\">{_words(rng, True)}</span></p>",
        lambda: f"<section><h2>{_words(rng, True)}</h2><p>{text()}</p></section>",
        lambda: text(),
    ]
    return "".join(rng.choice(kinds)() for _ in range(rng.choice([1, 1, 2, 3, 5])))


def _links(rng: random.Random) -> str:
    items = [f"<a>{_words(rng, True)}</a>" for _ in range(rng.randint(2, 6))]
    return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.6 else " | ".join(items)


def _around(rng: random.Random) -> str:
    inside = _links(rng) if rng.random() < 0.5 else _prose(rng)
    if rng.random() < 0.3:
        inside = _element(_neutral(rng), inside)
    return _element(rng.choice(AROUND_BOXES), inside, "no")


def _main(rng: random.Random, box: str = "") -> str:
    inside = f"<h1>{_words(rng, True)}</h1>" * (rng.random() < 0.6) + _prose(rng)
    if box.startswith("article") and rng.random() < 0.3:
        inside = f"<header><h1>{_words(rng, True)}</h1><p>{_words(rng, True)}</p></header>" + inside
    for _ in range(rng.choice([0, 0, 1, 2, 3])):
        inside += _around(rng) + _prose(rng) * (rng.random() < 0.6)
    if rng.random() < 0.3:
        inside = _element(rng.choice([_neutral(rng), rng.choice(MAIN_BOXES)]), inside)
    return inside


def labelled_pages(n: int = 800, seed: int = 1) -> list[str]:
    """``n`` different pages, the same ones for the same ``seed``."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        unnamed = ""
        if (kind := rng.random()) < 0.6:
            box = rng.choice(MAIN_BOXES)
            body = _element(box, _main(rng, box), "yes")
            if box.split()[0] in ("article", "main") and rng.random() < 0.5:
                unnamed = _element(_neutral(rng), rng.choice([_links, _prose])(rng), "no")
        elif kind < 0.8:
            # Nothing names the article; it is what no name marks as something else.
            body = _main(rng)
        else:
            body = f'<div data-main="no">{_links(rng)}</div><div>{_main(rng)}</div>'
        beside = [unnamed, *(_around(rng) for _ in range(rng.choice([0, 1, 1, 2])))]
        body = "".join(rng.sample([body, *beside], 1 + len(beside)))
        for _ in range(rng.choice([0, 1, 1, 2])):
            body = _element(_neutral(rng), body)
        before, after = ("".join(_around(rng) for _ in range(rng.randint(0, 3))) for _ in range(2))
        pages.append(f"<html><body>{before}{body}{after}</body></html>")
    return pages
