"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into text blocks at its block-level tags.  Parts that the markup
itself sets apart (a menu, a footer, an advert, a form, comments) are left out,
unless such a part turns out to be the wrapper of the whole page.  Every other
block is described by its number of words and its link density, by those of the
blocks before and after it, and by whether it lies in an article.  A decision
tree trained on a small labelled table keeps or drops it.

Defined results: a null or empty page has empty text; markup that is never
closed ends with its parent or the page; repeated pages give repeated rows; an
empty table gives an empty result.  Only the page's own row is looked at, so
nothing is shuffled.
"""

from __future__ import annotations

import heapq
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comment or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+>|<[!?/][^>]*+>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is no page text.  Without an end tag, those of plain characters run to the end of the page.
CHARACTERS = {"script", "style", "title", "textarea", "iframe"}
HIDDEN = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in (*sorted(CHARACTERS), "noscript", "template", "svg")}
#: Controls, whose labels end with them or at the next block.
CONTROLS = {"button", "select", "option", "optgroup", "datalist"}

#: Elements that hold others, and those that end a text block.
CONTAINERS = set("html body main article section div nav header footer aside form menu dialog ul ol dl table figure".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre hr address figcaption fieldset details summary".split())
SPACES = {"br", "td", "th", "img", "input", "label"}

#: Elements and class names of page parts that are not the article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = set(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent gdpr notice alert popup modal overlay"
    " nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar widget related recommended"
    " share sharing social newsletter subscribe signup login search pagination pager copyright skip".split()
)
COMMENT_NAMES = {"comment", "comments", "commentlist", "disqus", "replies", "respond", "discussion"}
#: Elements that can wrap a whole page, whatever they are called.
WRAPPERS = {"form", "div", "section", "main", "article", "table"}

#: Labelled blocks: words, link density, the same of the block before and after,
#: 1 inside an article, and 1 for main text.
LABELLED = """
60 0 40 0 50 0 1 1 | 1 0 80 0 60 0 1 1 | 5 0 0 0 90 0 1 1 | 8 0 4 1 1 0 1 1 | 2 0 1 0 3 0 1 1 | 30 .2 50 0 20 0 1 1
12 .3 40 0 9 0 1 1 | 1 0 0 0 0 0 1 1 | 400 .05 5 0 6 1 1 1 | 20 .45 60 .1 40 0 1 1 | 3 0 3 0 2 0 1 1 | 7 0 60 0 5 1 1 1
90 .3 3 1 3 1 1 1 | 5 1 0 0 70 0 1 1 | 9 1 50 0 40 0 1 1 | 14 .9 30 .1 60 0 1 1 | 2 1 0 0 8 0 1 1 | 6 1 20 0 0 0 1 1
3 1 40 0 4 1 1 0 | 6 1 5 1 5 1 1 0 | 9 .9 50 0 8 1 1 0 | 12 .8 4 1 0 0 1 0 | 25 1 30 1 20 1 1 0 | 4 1 7 1 50 0 1 0
60 0 40 0 50 0 0 1 | 45 .1 7 0 80 0 0 1 | 25 0 60 0 30 0 0 1 | 120 .2 3 1 4 1 0 1 | 18 0 50 0 70 0 0 1 | 300 0 0 0 0 0 0 1
6 0 3 1 70 0 0 1 | 8 0 60 0 55 0 0 1 | 4 0 50 0 40 0 0 1 | 14 0 30 0 45 .1 0 1 | 35 .25 40 0 5 0 0 1 | 22 0 8 0 4 1 0 1
2 0 0 0 2 0 0 1 | 2 0 2 0 0 0 0 1 | 3 0 0 0 0 0 0 1 | 5 0 4 0 3 0 0 1 | 2 0 5 1 2 0 0 1 | 2 0 2 0 6 1 0 1
3 0 2 1 4 1 0 0 | 1 0 3 1 3 1 0 0 | 9 0 4 1 5 1 0 0 | 2 0 6 1 2 1 0 0 | 4 0 1 1 1 1 0 0 | 6 .2 3 1 8 .9 0 0
2 1 2 1 3 1 0 0 | 7 .6 50 0 4 1 0 0 | 10 .9 60 0 70 0 0 0 | 25 .8 20 .9 30 .7 0 0 | 40 .9 50 0 60 0 0 0 | 8 1 6 1 6 0 0 0
1 1 36 0 2 1 0 0 | 2 1 1 1 2 0 0 0 | 1 1 0 0 2 1 0 0 | 2 1 1 1 0 0 0 0 | 1 1 30 0 2 1 1 0 | 2 1 1 1 0 0 1 0
20 0 3 1 5 1 0 1 | 16 0 2 1 1 1 0 1 | 30 .1 4 1 3 1 0 1 | 6 0 4 1 3 1 1 1 | 2 0 4 1 3 1 1 1 | 3 0 8 1 2 1 1 1
"""


def labelled_blocks() -> list[list[float]]:
    return [[float(x) for x in row.split()] for row in LABELLED.strip().replace("\n", "|").split("|")]


def grow_tree(rows: list[list[float]], least: int = 2) -> tuple | float:
    """A decision tree by Gini impurity: (feature, limit, tree up to the limit, tree above) or a share of 1s."""
    share = sum(r[-1] for r in rows) / len(rows)
    impurity = lambda part: len(part) * (s := sum(r[-1] for r in part) / len(part)) * (1 - s)
    best = None
    for k in range(len(rows[0]) - 1):
        values = sorted({r[k] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            left, right = [r for r in rows if r[k] <= limit], [r for r in rows if r[k] > limit]
            if min(len(left), len(right)) >= least:
                cost = impurity(left) + impurity(right)
                if best is None or cost < best[0]:
                    best = (cost, k, limit, left, right)
    if best is None or best[0] >= len(rows) * share * (1 - share):
        return share
    return best[1], best[2], grow_tree(best[3], least), grow_tree(best[4], least)


def decide(tree: tuple | float, features: tuple) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def set_apart(tag: str, attrs: str, in_article: bool) -> str | None:
    """What kind of part an element is by its tag and names: ``comments``, ``aside`` or none."""
    named = {w for m in NAMES.finditer(attrs) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if attrs else set()
    if tag in ("html", "body"):
        return None
    if named & COMMENT_NAMES:
        return "comments"
    if in_article:  # an article's own header holds its title
        named.discard("header")
    if tag in ASIDE_TAGS and not (tag == "header" and in_article) or named & ASIDE_NAMES:
        return "aside"
    return None


class Part:
    """A part of the page that its markup sets apart, or the page itself."""

    def __init__(self, tag: str = "", kind: str | None = None, outer: Part | None = None):
        self.kind, self.outer, self.inner = kind, outer, []
        self.can_wrap = tag in WRAPPERS
        self.words, self.articles, self.titled = 0, 0, False
        if outer:
            outer.inner.append(self)


def page_parts(parts: list[Part]) -> set[Part]:
    """The parts that hold the page's own text: the page, and parts that only wrap it.

    A part is a wrapper if it holds more words than the page has outside all
    parts, while no article stands there.  It also needs a title, unless
    nothing at all is left outside; comments always need one.
    """
    size = {}
    for part in reversed(parts):  # inner parts come after their outer one
        size[part] = part.words + sum(size[p] for p in part.inner)
        part.titled |= any(p.titled for p in part.inner)
    page = parts[0]
    own, words, articles = {page}, page.words, page.articles
    waiting = [(-size[p], i, p) for i, p in enumerate(page.inner)]
    heapq.heapify(waiting)
    order = len(waiting)
    while waiting and not articles:
        held, _, part = heapq.heappop(waiting)
        if -held <= words:
            break
        if part.can_wrap and (part.titled or not words and part.kind != "comments"):
            own.add(part)
            words += part.words
            articles += part.articles
            for inner in part.inner:
                heapq.heappush(waiting, (-size[inner], order, inner))
                order += 1
    return own


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """Text, number of words, link density and 1 inside an article, for every block outside the parts set apart."""
    blocks: list[tuple[str, int, float, int, Part]] = []
    parts = [Part()]
    nested: list[tuple[str, Part, bool]] = [("", parts[0], False)]
    open_tags: dict[str, int] = {}
    pieces: list[str] = []
    unclosed: set[str] = set()
    part, in_article, linked, in_link, in_control, at = parts[0], False, 0, False, False, 0

    def end_block() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            part.words += max(0, len(words) - linked)
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), int(in_article), part))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not in_control:
            pieces.append(text)
            if in_link:
                linked += len(text.split())

    while m := MARKUP.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        tag, closes = (m["tag"] or "").lower(), bool(m["close"])
        if tag in HIDDEN and not closes and tag not in unclosed and not (tag == "svg" and m["attrs"].endswith("/")):
            if end := HIDDEN[tag].search(page, at):
                at = end.end()
            elif tag in CHARACTERS:
                at = len(page)
            else:
                unclosed.add(tag)
        elif tag == "a":
            in_link = not closes
        elif tag in CONTROLS:
            in_control = not closes
        elif tag in BLOCKS:
            end_block()
            in_link = in_control = False
            if closes:
                if open_tags.get(tag):
                    while True:
                        ended = nested.pop()[0]
                        open_tags[ended] -= 1
                        if ended == tag:
                            break
                _, part, in_article = nested[-1]
            else:
                _, part, in_article = nested[-1]
                kind = set_apart(tag, m["attrs"], in_article)
                if kind:
                    part = Part(tag, kind, part)
                    parts.append(part)
                if tag in ("article", "main"):
                    in_article = True
                    part.articles += 1
                if tag in ("h1", "h2", "main"):
                    part.titled = True
                if tag in CONTAINERS:
                    nested.append((tag, part, in_article))
                    open_tags[tag] = open_tags.get(tag, 0) + 1
        elif tag in SPACES:
            pieces.append(" ")
    add(page[at:])
    end_block()
    own = page_parts(parts)
    return [block[:4] for block in blocks if block[4] in own]


def main_text(page: str, tree: tuple | float) -> str:
    blocks = text_blocks(page)
    around = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    kept = [
        text for i, (text, words, density, in_article) in enumerate(blocks)
        if decide(tree, (words, density, *around[i], *around[i + 2], in_article)) >= 0.5
    ]
    return "\n\n".join(kept)


def extract_main_text(page: Column) -> Column:
    """The main text of a page of HTML, its blocks joined by an empty line."""
    tree = grow_tree(labelled_blocks())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda page: main_text(page or "", tree))

    return extract(page)
