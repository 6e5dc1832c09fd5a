"""Main text of web pages: what is left without frames and without the host's template.

A page is cut into text blocks, each under the path of elements that leads to it.
Menus, footers, adverts and comments are known by their elements and names. A
container that holds nearly all of a page's text is no frame, whatever its name.

The template is deduced from where tokens occur. A token is an element, known by
its path, or a text block at its place. Tokens that occur on exactly the same pages
of a host have equal occurrence vectors and form a class. A class that holds
elements and text is a piece of template: wherever that markup is used, it says
the same. The class that all pages share is the outermost piece, and others nest in
it. What no piece accounts for fills the template's slots, and is the article.

A sentence that articles merely share has no markup of its own and stays. So does
what copies of one article share: there, the class holds most of the text. Vectors
are compared by sums of page digests, so the pages themselves are never shuffled
for it.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import bounded, stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|option|svg|title|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[a-z!?/][^>]*(?:>|\Z)|<\Z", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CONTAINERS = frozenset("html head body main article section div nav header footer aside form menu dialog button "
                       "ul ol dl table figure details center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre hr address summary".split())
EMPTY = frozenset("br hr img input meta link wbr source area base col embed track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that frame an article whatever they hold, and words in class, id and role of those that seem to.
FRAME_TAGS = frozenset("head nav footer aside menu dialog button".split())
FRAME_WORDS = frozenset(
    "ad ads adv advert advertisement adverts banner sponsor sponsored promo promotion sidebar side nav navbar navigation "
    "menu breadcrumb breadcrumbs footer header masthead comment comments reply replies discussion disqus respond cookie cookies "
    "consent gdpr notice notices alert popup modal overlay share sharing social follow related recommended recommendations "
    "newsletter subscribe subscription signup login search pagination pager widget toolbar copyright legal skip hidden "
    "complementary contentinfo form".split())
#: Of these, names that a part of an article can have too, unless a word of PLACES follows or precedes.
SECTION_WORDS = frozenset("discussion side social legal copyright related notice notices form search follow alert subscription comment".split())
PLACES = frozenset("area bar block bottom box button buttons container foot inner item items left link links list panel post posts "
                   "right section slot top unit wrap wrapper".split())
#: Of these, what can be longer than the article itself.
REPLY_WORDS = frozenset("comment comments reply replies discussion disqus respond cookie cookies consent gdpr".split())
HOLDER_WORDS = frozenset("article body container content entry main page post site story text wrap wrapper".split())
ARTICLE = frozenset(["article", "main"])
PAGE = frozenset(["html", "body", ""])
#: Characters from which on a block tells one article from another.
LONG = 60
SEPARATOR = ">"


class Block(NamedTuple):
    path: str
    text: str
    linked: int
    heading: bool


def _label(tag: str, attributes: str) -> str:
    """An element's name with those in its class, id and role; words of one name are joined by a hyphen, numbers left out."""
    found = " ".join(filter(None, (x for groups in NAMES.findall(attributes) for x in groups))) if "=" in attributes else ""
    names = (re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for name in found.split())
    return ".".join([tag, *("-".join(words) for words in names if words)])


def _names_frame(name: str, in_article: bool) -> bool:
    """Whether a class, id or role is that of a frame. Within an article all its words must say so."""
    words = name.split("-")
    if not in_article:
        return not FRAME_WORDS.isdisjoint(words)
    marks = [w for w in words if w in FRAME_WORDS and w != "header"]
    return bool(marks) and all(w in FRAME_WORDS or w in PLACES for w in words) and (len(words) > 1 or words[0] not in SECTION_WORDS)


def blocks(html: str) -> list[Block]:
    """Texts of a page in order: character references decoded, white space folded, each with its path."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = in_link = 0
    heading = False
    own: list[str] = []  # the block's own element, if it has a name

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(SEPARATOR.join([*(label for _, label in path), *own]), text, min(linked, len(text)), heading))
        parts.clear()
        linked = 0

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += in_link and m.start() - at
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in BLOCKS:
            finish()
            in_link = 0
            heading = tag in HEADINGS and not m["close"]
            label = _label(tag, m["attributes"]) if tag not in CONTAINERS and not m["close"] else tag
            own[:] = [label] if label != tag else []
        if tag == "a":
            in_link = not m["close"]
        elif tag in EMPTY:
            parts.append(" ")
        if tag in CONTAINERS:
            if not m["close"]:
                path.append((tag, _label(tag, m["attributes"])))
            elif any(t == tag for t, _ in path):
                while path.pop()[0] != tag:
                    pass
    parts.append(html[at:])
    finish()
    return found


@lru_cache(1 << 14)
def _frames(path: str) -> tuple[str, ...] | None:
    """The containers of a path that seem to frame text, outermost first; None if one does so whatever it holds."""
    labels = path.split(SEPARATOR)
    found, in_article = [], False
    for depth, label in enumerate(labels, 1):
        tag, *names = label.split(".")
        if tag in FRAME_TAGS:
            return None
        # An article's own header belongs to it.
        if tag not in PAGE and (tag == "form" or tag == "header" and not in_article or any(_names_frame(n, in_article) for n in names)):
            found.append(SEPARATOR.join(labels[:depth]))
        in_article |= tag in ARTICLE
    return tuple(found)


def _can_wrap(container: str, held: int, outside: int) -> bool:
    """Whether a container with a frame's name holds so much of the page's text that it must hold the article."""
    words = set(re.split("[.-]", container.rsplit(SEPARATOR, 1)[-1])[1:])
    if words & REPLY_WORDS:
        return held > 0 == outside and bool(words & HOLDER_WORDS)
    return held > 4 * outside


def _wrappers(page: list[Block]) -> set[str]:
    """Containers that have a frame's name but hold the article."""
    running: dict[str, int] = defaultdict(int)
    for block in page:
        running[block.path] += len(block.text) - block.linked
    found: set[str] = set()
    while True:
        outside, held = 0, defaultdict(int)
        for path, length in running.items():
            marked = _frames(path)
            if marked is not None:
                frame = next((c for c in marked if c not in found), None)
                if frame is None:
                    outside += length
                else:
                    held[frame] += length
        able = [c for c, n in held.items() if _can_wrap(c, n, outside)]
        if not able:
            return found
        found.add(max(able, key=held.get))


def article_blocks(page: list[Block]) -> list[Block]:
    """The blocks of all articles of a page in order, without frames.

    Where article elements hold most of the text, these are their blocks. Else
    they are all text, with lists of links only from containers that hold text.
    """
    wrappers = _wrappers(page)
    inside = [b for b in page if (marked := _frames(b.path)) is not None and wrappers.issuperset(marked)]
    running = lambda some: sum(len(b.text) - b.linked for b in some)
    articles = [b for b in inside if any(x.split(".")[0] in ARTICLE for x in b.path.split(SEPARATOR))]
    if articles and 2 * running(articles) >= running(inside):
        return articles
    sizes: dict[str, int] = defaultdict(int)
    for block in inside:
        sizes[block.path] += len(block.text) - 2 * block.linked
    texts = [path for path, size in sizes.items() if size >= 0]
    common = SEPARATOR.join(os.path.commonprefix([path.split(SEPARATOR) for path in texts]))
    holders = tuple(p + SEPARATOR for p in {common, *texts} if p.rsplit(SEPARATOR, 1)[-1].split(".")[0] not in PAGE)
    return [b for b in inside if b.path in texts or (b.path + SEPARATOR).startswith(holders)]


def _digest(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def tokens(page: list[Block]) -> dict[int, int | None]:
    """The distinct tokens of a page: text blocks with their length, and the elements around them without one."""
    found: dict[int, int | None] = {_digest(""): None}
    for path in {b.path for b in page}:
        labels = path.split(SEPARATOR)
        found.update((_digest(SEPARATOR.join(labels[:depth])), None) for depth in range(1, len(labels) + 1))
    found.update((_digest(b.path, b.text), len(b.text)) for b in page)
    return found


def main_text(html: str, template: set[int]) -> str:
    """The page's article blocks that are not in ``template``; all of them if it has no others.

    A heading stays if the text below it does, since many articles share headings.
    """
    page = article_blocks(blocks(html))
    kept: list[str] = []
    below = False
    for block in reversed(page if template else ()):
        below = below and block.heading or _digest(block.path, block.text) not in template
        if below:
            kept.append(block.text)
    return "\n\n".join(reversed(kept) if kept else (b.text for b in page))


def _host(url) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def host_templates(pages: DataFrame, least: float = 0.01, least_pages: int = 3, common: float = 0.5) -> DataFrame:
    """Per host the digests of its template's text blocks.

    A class of tokens must occur on ``least_pages`` pages and on a share ``least`` of
    the host's, which bounds what is gathered for a host, and its text must be less
    than two thirds of those pages. Text without markup of its own counts as template
    if it is on a share ``common`` of the pages.
    """
    names = ["host", "page", "token", "length", "page_length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            rows = []
            for host, page_id, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
                page = article_blocks(blocks(html or ""))
                size, key = sum(len(b.text) for b in page), _digest(str(page_id), html or "")
                rows += [(host, key, token, length, size) for token, length in tokens(page).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "host" else pa.int64())
                                              for n, c in zip(names, zip(*rows) if rows else [()] * len(names))], names=names)

    # Two sums of half a digest each: equal for equal sets of pages, and far from the largest integer.
    half = lambda shift: F.sum(F.shiftrightunsigned("page", shift).bitwiseAND(0x7FFFFFFF))
    found = stored(pages.select(_host(F.col("url")).alias("host"), "page_id", "html")
                   .mapInArrow(run, "host string, page bigint, token bigint, length bigint, page_length bigint")
                   .groupBy("host", "token").agg(half(0).alias("v1"), half(31).alias("v2"), F.count(F.lit(1)).alias("pages"),
                                                 F.max("length").alias("length"), F.avg("page_length").alias("page_length"))
                   .where(F.col("pages") >= least_pages), "occurrences")
    all_pages = found.where(F.col("token") == _digest("")).select("host", F.col("pages").alias("host_pages"))
    # All tokens of a class are on each of its pages, so no class is larger than a page.
    classes = (found.groupBy("host", "v1", "v2", "pages")
               .agg(F.collect_list(F.when(F.col("length").isNotNull(), F.col("token"))).alias("texts"), F.sum("length").alias("length"),
                    F.count_if(F.col("length").isNull()).alias("elements"), F.max("page_length").alias("page_length"))
               .join(all_pages, "host"))
    share = F.col("pages") / F.col("host_pages")
    return (classes.where((share >= least) & ((F.col("elements") > 0) | (share >= common)) & (3 * F.col("length") < 2 * F.col("page_length")))
            .select("host", F.explode("texts").alias("text")).groupBy("host").agg(F.collect_list("text").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: the article's blocks in order, joined by an empty line.

    Null and empty pages, and pages without an article, give the empty text.
    Pages without a url share one template. Broken markup and pages that were cut
    off are read as far as they go. Repeated rows come back as often; an empty
    table gives no rows; other columns are ignored.
    """
    # Stored, so that Spark knows the size of the templates: it broadcasts few and shuffles many.
    templates = stored(host_templates(pages), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = [main_text(html, set(template or ())) if html else ""
                     for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html", _host(F.col("url")).alias("host"))
            .join(templates, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(run, "page_id bigint, url string, text string"))
