"""Main text of pages with unusual containers, copies and notices. All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from cohortspark.llm import pages


def texts(spark, html):
    rows = [(i, "http://h.org/a", h) for i, h in enumerate(html)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("page", [
    '<body class="home right-sidebar"><div id="x"><p>Text of the article</p></div><div class="sidebar">Also</div></body>',
    '<div class="content no-sidebar"><article><p>Text of the article</p></article></div><footer>Legal</footer>',
    '<form id="all"><div class="page"><p>Text of the article</p><div class="share">Send</div></div></form>',
])
def test_names_of_what_holds_the_article_do_not_count(page):
    assert pages.main_text(page, set()) == "Text of the article"


def test_longer_comments_are_no_article():
    page = '<div id="x"><p>Short text</p></div><div class="comments"><p>' + "So true. " * 50 + "</p></div>"
    assert pages.main_text(page, set()) == "Short text"


def test_title_and_lead_outside_the_body_stay():
    body = "Long body. " * 50
    page = f'<div><a href="/">Home</a></div><div id="content"><h1>Title</h1><p>Lead</p><div class="text"><p>{body}</p></div></div>'
    assert pages.main_text(page, set()) == f"Title\n\nLead\n\n{body.strip()}"


def test_all_articles_of_a_page_are_joined():
    page = '<div class="a"><article><p>One</p></article></div><nav>Menu</nav><div class="b"><article><p>Two</p></article></div>'
    assert pages.main_text(page, set()) == "One\n\nTwo"


def test_copies_of_an_article_are_no_template(spark):
    copy = "<article><h1>Title</h1><p>Short text</p><ul><li>point</li></ul></article>"
    assert texts(spark, [copy] * 7) == ["Title\n\nShort text\n\npoint"] * 7
    others = [f"<article><h1>Title {i}</h1><p>Other text {i}</p></article>" for i in range(7)]
    assert texts(spark, [copy] * 7 + others)[:7] == ["Title\n\nShort text\n\npoint"] * 7


def test_notices_among_the_paragraphs_are_template(spark):
    html = [f"<article><h1>Title {i}</h1><p>Text {i} of it</p><p>We may earn a commission.</p><h2>Sources</h2><p>Book {i}</p></article>"
            for i in range(8)]
    assert texts(spark, html) == [f"Title {i}\n\nText {i} of it\n\nSources\n\nBook {i}" for i in range(8)]


SECTIONS = ["discussion", "side-effects", "related-work", "social-history", "legal-basis", "copyright-law"]


def test_sections_of_an_article_stay_whatever_their_names():
    parts = "".join(f'<section id="{name}"><h2>{name}</h2><p>About {name}.</p></section>' for name in SECTIONS)
    frames = '<div class="comment-list"><p>So true</p></div><p class="ad">Buy</p><div class="share-buttons">Send</div><aside>Aside</aside>'
    assert pages.main_text(f"<article><h1>Title</h1>{parts}{frames}</article>", set()).split("\n\n") == [
        "Title", *(t for name in SECTIONS for t in (name, f"About {name}."))]


def _template_by_sets(html, least_pages=3, common=0.5):
    """The same deduction over sets of page numbers, for one host whose pages all differ."""
    found = [pages.article_blocks(pages.blocks(h)) for h in html]
    places, lengths = {}, {}
    for i, page in enumerate(found):
        for token, length in pages.tokens(page).items():
            places.setdefault(token, set()).add(i)
            lengths[token] = length
    template = set()
    for token, where in places.items():
        alike = [t for t in places if places[t] == where]
        text = sum(lengths[t] or 0 for t in alike)
        mean = sum(len(b.text) for i in where for b in found[i]) / len(where)
        marked = any(lengths[t] is None for t in alike) or len(where) >= common * len(html)
        if lengths[token] is not None and len(where) >= least_pages and marked and 3 * text < 2 * mean:
            template.add(token)
    return template


def test_template_equals_a_deduction_over_sets_of_pages(spark):
    r = random.Random(4)
    words = lambda n: " ".join(r.choice("one two six ten red blue sea sky".split()) + str(r.randint(0, 99)) for _ in range(n))
    shared = [words(9) for _ in range(4)]
    html = []
    for i in range(100):
        body = [f"<p>{words(30)}</p>" for _ in range(r.randint(2, 4))] + [f"<p>{s}</p>" for s in shared if r.random() < 0.15]
        r.shuffle(body)
        body.insert(1, '<p class="info">Prices may have changed.</p>' * (i in (5, 40, 77)))
        html.append(f"<article><h1>{words(4)}</h1>{''.join(body)}<p>Thanks for reading.</p></article>")
    found = texts(spark, html)
    template = _template_by_sets(html)
    assert found == [pages.main_text(h, template) for h in html]
    assert not any("Prices" in t or "Thanks" in t for t in found)
    assert all(sum(s in t for t in found) == sum(s in h for h in html) for s in shared)
