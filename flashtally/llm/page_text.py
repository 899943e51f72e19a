"""Main text of web pages by scoring the document tree.

Every block of text earns points for its length and its commas and passes them
to its ancestors, the fewer the farther away. A container's points are
discounted by the share of its text that is links. The container with the most
points is the article, or the <article> or <main> around it, with siblings that
score well beside it. On pages that mark no article, all other text belongs to it
too, but for blocks that are mostly links.
Elements that are never article text (menus, forms, notices, reader comments and
the like) are left out by their tag, role, class or id. A class or id counts if
all its words do, so ``with-sidebar`` names no sidebar.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, an element that holds no markup, a tag, or a declaration. Quotes count only after an equals sign, and what
#: is never closed ends with the page, so that no part of a page is read twice.
_VALUES = r"(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+(?:>|\Z)"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea|title)(?=[\s/>]){_VALUES}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_VALUES})|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NAME = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
BREAKS = frozenset(["br", "hr"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks whose points go to their parent; other blocks can hold an article themselves.
PARAGRAPHS = frozenset("p pre li dt dd h1 h2 h3 h4 h5 h6 figcaption tr td th caption summary address".split())
#: An open element of the key ends where one of the value begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
               "th": {"td", "th", "tr"}, "option": {"option"}}
OUTSIDE_TAGS = frozenset("nav footer aside form button fieldset dialog menu head select svg noscript template".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words of classes and ids that mark what is not article text.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice banner popup modal overlay newsletter subscribe subscription signup login share sharing social sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus replies related recommended footer "
    "pagination pager toolbar widget masthead".split())
#: Words that can stand beside them in one name.
BESIDE_NAMES = frozenset("site page main global top bottom left right header primary secondary post article section block "
                         "box bar list links item items container wrapper wrap inner area buttons form icons".split())
#: Readers can write more than the author; other named elements with most of the page's text hold the article.
READER_NAMES = frozenset("comment comments disqus replies".split())
#: Elements whose class and id say nothing: headings and paragraphs often have generated ones.
UNNAMED_TAGS = frozenset("body html article main p h1 h2 h3 h4 h5 h6".split())
SIBLING_SHARE = 0.2
MOST_LINKS = 0.5


INSIDE, NAMED, OUTSIDE = range(3)


def _place(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is left out with all it holds; ``NAMED``: unless it has most of the text."""
    if tag in OUTSIDE_TAGS or tag == "header" and not in_article:
        return OUTSIDE
    place = INSIDE
    for name, value in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), value.strip("\"'")
        if (name == "role" and value.lower() in OUTSIDE_ROLES or name == "hidden"
                or name == "aria-hidden" and value.lower() == "true"
                or name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return OUTSIDE
        if name in ("class", "id") and tag not in UNNAMED_TAGS:
            for one in value.split():
                words = set(_NAME.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", one).lower()))
                if words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | BESIDE_NAMES:
                    place = max(place, OUTSIDE if words & READER_NAMES else NAMED)
    return place


class Tree:
    """Elements in page order: tag, parent, whether left out; and the texts they hold."""

    def __init__(self, html: str):
        self.tags, self.parents, places = ["#page"], [0], [INSIDE]
        #: Per element the block around it and whether it is part of a link.
        self.blocks, self.links = [0], [False]
        self.texts: list[tuple[int, str]] = []
        self._open: Counter[str] = Counter()
        at, end, articles = 0, 0, 0
        for m in _TOKEN.finditer(html):
            if m.start() > end:
                self.texts.append((at, html[end:m.start()]))
            end = m.end()
            closing, tag = m[2], (m[3] or "").lower()
            if not tag:
                continue
            if closing:
                if self._open[tag]:
                    node = at
                    while self.tags[node] != tag:
                        node = self.parents[node]
                    at = self._closed(at, self.parents[node])
            elif tag in EMPTY or tag == "svg" and m[4].rstrip(">").endswith("/"):
                if tag in BREAKS:
                    self.texts.append((at, " "))
            else:
                if tag not in INLINE:
                    at = self._closed(at, self._place_for(at, tag))
                articles += tag in ("article", "main")
                self.tags.append(tag)
                self.parents.append(at)
                self.blocks.append(self.blocks[at] if tag in INLINE else len(self.blocks))
                self.links.append(tag in INLINE and (tag == "a" or self.links[at]))
                places.append(OUTSIDE if places[at] == OUTSIDE else _place(tag, m[4].removesuffix(">"), articles > 0))
                self._open[tag] += 1
                at = len(self.tags) - 1
        if end < len(html):
            self.texts.append((at, html[end:]))
        self.out = self._left_out(places)

    def _left_out(self, places: list[int]) -> list[bool]:
        """A named element stays if it has most of the text, with the marked article or else with paragraphs or headings."""
        plain, holds = [0] * len(places), [False] * len(places)
        if NAMED in places:
            seen = {tag for tag, place in zip(self.tags, places, strict=True) if place != OUTSIDE}
            holders = seen & {"article", "main"} or UNNAMED_TAGS
            holds = [tag in holders and place != OUTSIDE for tag, place in zip(self.tags, places, strict=True)]
            for node, text in self.texts:
                if places[node] != OUTSIDE and not self.links[node]:
                    plain[node] += len(text.strip())
            for node in range(len(places) - 1, 0, -1):
                plain[self.parents[node]] += plain[node]
                holds[self.parents[node]] |= holds[node]
        out = [False] * len(places)
        for node in range(1, len(places)):
            out[node] = (out[self.parents[node]] or places[node] == OUTSIDE
                         or places[node] == NAMED and not (holds[node] and 2 * plain[node] > plain[0]))
        return out

    def _closed(self, at: int, node: int) -> int:
        """Close the open elements from ``at`` up to ``node``, which stays open."""
        while at != node:
            self._open[self.tags[at]] -= 1
            at = self.parents[at]
        return node

    def _place_for(self, at: int, tag: str) -> int:
        """Where a new block belongs: it ends an open paragraph, and a list item or cell of its own kind."""
        at = self.blocks[at]
        while at and (self.tags[at] == "p" or tag in ENDS_BEFORE.get(self.tags[at], ())):
            at = self.blocks[self.parents[at]]
        return at


def main_text(html: str) -> str:
    """The article of a page as one line; empty if there is none."""
    tree = Tree(html)
    tags, parents, n = tree.tags, tree.parents, len(tree.tags)
    size, links, points = [0] * n, [0] * n, [0.0] * n
    for node, text in tree.texts:
        if tree.out[node] or not (length := len(text.strip())):
            continue
        linked, node = tree.links[node], tree.blocks[node]
        size[node] += length
        links[node] += length * linked
        share = 0 if linked else length / 100 + text.count(",") + text.count("，") + text.count("、")
        node, far = parents[node] if tags[node] in PARAGRAPHS else node, 1
        while share and far < 6:
            points[node] += share / far
            node, far = parents[node], far + 1 if node else 6
    for node in range(n - 1, 0, -1):
        size[parents[node]] += size[node]
        links[parents[node]] += links[node]
    score = [p * (1 - k / s) if s else 0.0 for p, k, s in zip(points, links, size, strict=True)]
    best = max(range(n), key=score.__getitem__)
    if not score[best]:
        # Nothing but links: only a marked article can be meant.
        best = next((k for k in range(1, n) if tags[k] in ("article", "main") and size[k]), 0)
        if not best:
            return ""
    node, marked = best, False
    while node:
        if tags[node] in ("article", "main"):
            best, marked = node, True
        node = parents[node]
    # A marked article has its limits; without one, all text around the best block belongs to the page's text.
    around, node = set(), best
    while node:
        node = parents[node]
        around.add(node)
        if marked:
            break
    kept = {k for k in range(1, n) if parents[k] in around and size[k] and links[k] <= MOST_LINKS * size[k]
            and (not marked or tags[k] == "article" or score[k] >= SIBLING_SHARE * score[best] or tags[k] in PARAGRAPHS and tags[k] != "li")}
    kept = kept - around | {best}
    inside = [False] * n
    for node in range(n):
        inside[node] = node in kept or node > 0 and inside[parents[node]]
    parts, last = [], -1
    for node, text in tree.texts:
        block = tree.blocks[node]
        if not tree.out[node] and (inside[block] or not marked and block in around and not tree.links[node]):
            if block != last:
                parts.append(" ")
            last = block
            parts.append(text)
    return " ".join(unescape("".join(parts)).split())


def _extract(batches: Iterator[pa.RecordBatch], html_at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "") for html in batch.column(html_at).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names, "_text"])


def page_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the markup of each page by its main text.

    Null and empty pages, and pages without text of their own, get an empty
    text. Character references are decoded, runs of white space become one space
    and blocks are joined by one. A column already called ``text_col`` is
    replaced; all others but ``html_col`` stay as they are.
    """
    schema = pages.select("*", F.lit("").alias("_text")).schema
    done = pages.mapInArrow(partial(_extract, html_at=pages.columns.index(html_col)), schema)
    return done.select(*[c for c in pages.columns if c not in (html_col, text_col)], F.col("_text").alias(text_col))
