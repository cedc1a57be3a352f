"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block has its number of words, the
share of them inside links, the same of the blocks before and after it, whether it stands in
an article, and how far it is set aside: by an element that is a menu, notice, form or the
like by its tag or names, and the more so the less of the page's text that element holds.  A
layout whose name mentions a sidebar holds most of the text, a sidebar little.  A decision
tree, trained on the small labelled table below, tells article text from the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import with_outputs

# What a head may hold is hidden by itself, so that a head without an end tag hides no more.
HIDDEN = frozenset("script style title noscript template textarea select datalist svg iframe object canvas button".split())
CONTAINERS = frozenset("div section article main nav header footer aside form ul ol table td figure body".split())
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr th thead tbody pre blockquote figcaption hr address html center fieldset".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
FURNITURE = frozenset("nav footer aside form".split())
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|login|menu|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
SPACE = re.compile(r"\s+")

# in an article (1) or not, how far set aside, words, link share, words and link share of
# the block before, the same of the block after, main text or not.
LABELLED = [
    (1, 0.0, 12, 0.0, 0, 0.0, 80, 0.0, 1), (1, 0.0, 80, 0.0, 12, 0.0, 60, 0.1, 1),
    (1, 0.0, 3, 0.0, 50, 0.0, 70, 0.0, 1), (1, 0.0, 1, 0.0, 2, 0.0, 40, 0.0, 1),
    (1, 0.0, 150, 0.2, 40, 0.0, 0, 0.0, 1), (1, 0.0, 8, 0.0, 90, 0.0, 3, 1.0, 1),
    (1, 0.0, 6, 0.5, 60, 0.0, 45, 0.0, 1), (1, 0.0, 2, 0.0, 1, 0.0, 2, 0.0, 1),
    (1, 0.0, 20, 0.3, 3, 0.0, 12, 1.0, 1), (1, 0.0, 5, 1.0, 70, 0.0, 66, 0.0, 1),
    (1, 0.0, 4, 1.0, 5, 1.0, 6, 1.0, 0), (1, 0.0, 7, 1.0, 4, 1.0, 3, 1.0, 0),
    (1, 0.0, 3, 1.0, 6, 1.0, 2, 1.0, 0), (1, 0.0, 5, 1.0, 3, 1.0, 9, 1.0, 0),
    (1, 0.0, 9, 0.0, 3, 1.0, 4, 0.0, 1), (1, 0.0, 25, 0.0, 8, 1.0, 0, 0.0, 1),
    (1, 0.0, 2, 0.0, 12, 1.0, 5, 1.0, 1), (1, 0.0, 130, 0.0, 6, 1.0, 11, 0.0, 1),
    (1, 0.0, 16, 0.1, 14, 0.0, 0, 0.0, 1), (1, 0.0, 55, 0.0, 7, 0.6, 90, 0.0, 1),
    (0, 0.0, 60, 0.0, 8, 0.0, 70, 0.0, 1), (0, 0.0, 45, 0.1, 50, 0.0, 30, 0.0, 1),
    (0, 0.0, 120, 0.05, 3, 1.0, 2, 1.0, 1), (0, 0.0, 25, 0.0, 40, 0.0, 35, 0.0, 1),
    (0, 0.0, 9, 0.0, 5, 1.0, 75, 0.0, 1), (0, 0.0, 6, 0.0, 64, 0.0, 58, 0.1, 1),
    (0, 0.0, 30, 0.15, 20, 0.0, 2, 1.0, 1), (0, 0.0, 14, 0.0, 55, 0.0, 48, 0.0, 1),
    (0, 0.0, 4, 0.0, 82, 0.0, 39, 0.0, 1), (0, 0.0, 2, 1.0, 1, 1.0, 2, 1.0, 0),
    (0, 0.0, 1, 1.0, 2, 1.0, 60, 0.0, 0), (0, 0.0, 40, 0.9, 3, 1.0, 5, 1.0, 0),
    (0, 0.0, 5, 0.0, 3, 1.0, 2, 1.0, 0), (0, 0.0, 7, 0.0, 6, 0.0, 4, 0.0, 1),
    (0, 0.0, 3, 0.0, 2, 1.0, 0, 0.0, 0), (0, 0.0, 10, 0.6, 70, 0.0, 2, 1.0, 0),
    (0, 0.0, 8, 0.0, 4, 1.0, 3, 0.5, 0), (0, 0.0, 22, 0.7, 30, 0.0, 12, 0.8, 0),
    (0, 1.0, 2, 1.0, 1, 1.0, 2, 1.0, 0), (0, 1.0, 40, 0.0, 2, 1.0, 70, 0.0, 0),
    (0, 1.0, 12, 0.0, 5, 1.0, 12, 0.0, 0), (0, 1.0, 90, 0.0, 80, 0.0, 0, 0.0, 0),
    (0, 1.0, 6, 0.0, 60, 0.0, 70, 0.0, 0), (0, 1.0, 15, 0.3, 100, 0.0, 0, 0.0, 0),
    (0, 1.0, 120, 0.1, 60, 0.0, 45, 0.0, 0), (0, 1.0, 1, 0.0, 40, 0.0, 1, 0.0, 0),
    (0, 1.0, 30, 0.0, 25, 0.0, 28, 0.0, 0), (0, 1.0, 140, 0.0, 30, 0.0, 12, 0.0, 0),
    (0, 1.0, 18, 0.0, 16, 0.0, 85, 0.0, 0), (0, 1.0, 64, 0.0, 50, 0.0, 110, 0.0, 0),
    (0, 1.0, 26, 0.0, 12, 0.2, 40, 0.0, 0), (0, 1.0, 9, 0.0, 0, 0.0, 33, 0.0, 0),
    (0, 1.0, 200, 0.0, 9, 0.0, 0, 0.0, 0), (0, 0.0, 3, 0.0, 0, 0.0, 12, 0.0, 1),
    (0, 0.0, 8, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0.0, 12, 0.0, 3, 0.0, 0, 0.0, 1),
    (0, 0.0, 2, 0.0, 0, 0.0, 5, 0.0, 1), (0, 0.2, 80, 0.0, 12, 0.0, 60, 0.1, 1),
    (0, 0.1, 6, 0.0, 0, 0.0, 90, 0.0, 1), (1, 0.2, 70, 0.0, 5, 0.0, 40, 0.0, 1),
    (1, 0.1, 9, 0.0, 40, 0.0, 0, 0.0, 1), (0, 0.3, 25, 0.0, 30, 0.0, 4, 0.0, 1),
    (1, 0.9, 30, 0.0, 60, 0.0, 70, 0.0, 0), (1, 0.7, 12, 0.0, 30, 0.0, 20, 0.0, 0),
    (1, 1.0, 4, 0.0, 80, 0.0, 60, 0.0, 0), (0, 0.6, 45, 0.0, 20, 0.0, 30, 0.0, 0),
    (0, 0.2, 3, 1.0, 2, 1.0, 4, 1.0, 0),
]


@dataclass(frozen=True)
class Node:
    """A leaf (``feature`` is None) or a split: below the cut goes left."""

    main: bool
    feature: int | None = None
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None


def grow(rows: list[tuple], depth: int = 6) -> Node:
    """Grow a tree by the largest drop in Gini impurity."""
    labels = [r[-1] for r in rows]
    main = 2 * sum(labels) >= len(labels)
    if depth == 0 or len(set(labels)) == 1:
        return Node(main)

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            left = [r for r in rows if r[feature] < cut]
            right = [r for r in rows if r[feature] >= cut]
            cost = impurity(left) + impurity(right)
            if best is None or cost < best[0] - 1e-12:
                best = (cost, feature, cut, left, right)
    if best is None or best[0] >= impurity(rows):
        return Node(main)
    _, feature, cut, left, right = best
    return Node(main, feature, cut, grow(left, depth - 1), grow(right, depth - 1))


def is_main(tree: Node, features: tuple) -> bool:
    while tree.feature is not None:
        tree = tree.left if features[tree.feature] < tree.cut else tree.right
    return tree.main


@dataclass
class _Element:
    """An open or closed container: what its tag and names say, and its unlinked words."""

    tag: str
    parent: _Element | None = None
    article: bool = False
    furniture: bool = False
    comments: bool = False
    titled: bool = False
    holds_article: bool = False
    words: int = 0


class _Blocks(HTMLParser):
    """Collects (text, words, words in links, element) for each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, _Element]] = []
        self.text: list[str] = []
        self.linked = 0
        self.link: int | None = None
        self.hidden: str | None = None
        self.open = [_Element("")]

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            n = text.count(" ") + 1
            linked = min(self.linked, n)
            self.blocks.append((text, n, linked, self.open[-1]))
            for element in self.open:
                element.words += n - linked
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            # A link may hold whole blocks; it ends with the element that it stands in.
            self.link = len(self.open)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "h1":
            for element in self.open:
                element.titled = True
        if tag in BREAKS:
            self.flush()
        if tag in ("article", "main"):
            for element in self.open:
                element.holds_article = True
        if tag in CONTAINERS:
            # The names of a body or an article describe the whole page or a layout.
            names = "" if tag == "body" else " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append(
                _Element(
                    tag,
                    self.open[-1],
                    article=tag in ("article", "main"),
                    furniture=tag in FURNITURE or tag == "header" or bool(FURNITURE_WORDS.search(names)),
                    comments=bool(COMMENT_WORDS.search(names)),
                )
            )

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag in BREAKS and not self.hidden:
            self.flush()

    def handle_endtag(self, tag):
        if self.hidden:
            # What is left open in the head ends with it.
            if tag == self.hidden or tag == "head":
                self.hidden = None
            return
        if tag == "a":
            self.link = None
        if tag in BREAKS:
            self.flush()
        if tag in CONTAINERS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    if self.link is not None and self.link > i:
                        self.link = None
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.link is not None:
                self.linked += len(data.split())


def setting(element: _Element, page: _Element) -> tuple[int, float]:
    """Whether an element stands in an article, and how far it is set aside: by the part of the
    page's unlinked words that the named elements around it lack.

    Menus, footers and asides are wholly aside by their tag, and so is what is named like them
    beside an article.  What surrounds an article does not set it aside, but for reader
    comments, which may consist of articles.
    """
    article, aside = 0, 0.0
    while element is not None:
        if element.comments and not element.titled:
            return 0, 1.0
        if element.furniture and not article and not (element.tag == "header" and _within_article(element)):
            within = element.article or element.holds_article or _within_article(element)
            beside = page.holds_article and not within
            if element.tag in ("nav", "footer", "aside") or beside:
                aside = 1.0
            elif not element.titled:
                aside = max(aside, 1 - element.words / max(page.words, 1))
        article = article or int(element.article)
        element = element.parent
    return article, aside


def _within_article(element: _Element) -> bool:
    while element.parent is not None:
        element = element.parent
        if element.article:
            return True
    return False


def page_text(html: str | None, tree: Node) -> str:
    """The main text of one page: its blocks in order, one to a line."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    near = [(n, linked / n) for _, n, linked, _ in parser.blocks]
    around = [(0, 0.0), *near, (0, 0.0)]
    page = parser.open[0]
    known: dict[int, tuple[int, float]] = {}
    for _, _, _, element in parser.blocks:
        if id(element) not in known:
            known[id(element)] = setting(element, page)
    return "\n".join(
        text
        for i, (text, _, _, element) in enumerate(parser.blocks)
        if is_main(tree, (*known[id(element)], *around[i + 1], *around[i], *around[i + 2]))
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of the page, and ``n_chars``, its length.

    Character references are decoded and white space inside a block becomes one space.
    A null or empty page, or one without main text, gives an empty text.  Input columns
    named like a result column are replaced.
    """
    tree = grow(LABELLED)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([page_text(h, tree) for h in column], dtype=object)

    found = with_outputs(pages, {"text": extract(html)})
    return with_outputs(found, {"n_chars": F.char_length("text").cast("long")})
