"""Main text of web pages by tag-path ratios.

Text nodes that share a path of tags from the root play the same part in a page. For
each path the characters and the punctuation per node are multiplied and compared
with the page's mean, or with those of a short sentence where the mean is higher.
Paths above it hold article text: sentences, unlike menus and link lists. The article and
main elements with such text are kept whole, or the innermost element around all of it
where there are none, with the headings above; adverts, forms and comments are not.
Class names and forms only hint at such parts: a page may be wrapped in one, so an
element with the article or most of the sentences in it stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import bounded_rows

TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z))", re.S)
HINTS = re.compile(r"(?:\b(?:class|id|role)\s*=\s*)(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?¿¡。，、؟]")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div html main section td".split())
#: Elements that are never part of an article.
DROPPED = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template "
                    "textarea title".split())
#: Words in class, id or role that hint at such parts.
DROPPED_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                          "disclaimer gdpr legal login menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies "
                          "reply respond responses share sharing "
                          "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
HEADER_WORDS = frozenset("banner header masthead topbar".split())
#: Classes such as no-comments or has-sidebar tell about the page, not about the element.
ABOUT_PAGE = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_][a-z]+")
CLOSES = {"p": "p", "li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dt", "option": "option"}
SENTENCE = 40.0  # characters times punctuation marks of a short sentence
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl table".split())
CAPITAL = re.compile("(?<=[a-z])(?=[A-Z])")


class Text(NamedTuple):
    """A text node, with the numbers of its tag path and of the innermost container, article and doubtful
    element around it (0: none)."""

    text: str
    path: int
    container: int
    article: int
    doubt: int


class Open(NamedTuple):
    """An open element, and what text within it is in."""

    tag: str
    path: int
    container: int
    article: int
    doubt: int
    dropped: bool


class Page:
    """The text nodes of a page outside of dropped elements, with block edges as spaces.

    Elements are numbered as they open, so those within container k are k to ``last[k]``. Articles are
    article and main elements and have their container's number. Doubtful elements look like no part of
    an article; ``certain`` has those that stay all the same, as an article is within. The work for
    a tag does not depend on how deep it lies.
    """

    def __init__(self, html: str):
        self.nodes: list[Text] = []
        self.paths: dict[tuple[int, str], int] = {}
        self.heading, self.listed = [False], [False]  # of each path
        self.last = [0]
        self.outer_article: dict[int, int] = {0: 0}
        self.outermost_article: dict[int, int] = {0: 0}
        self.outer_doubt, self.doubt_article, self.certain = [0], [0], {0}
        self.stack = [Open("", 0, 0, 0, 0, False)]
        self.places: dict[str, list[int]] = {}  # where each tag lies on the stack
        self.walls: list[int] = []  # and where containers and lists do
        self._read(html)
        self._close_from(1)

    def _read(self, html: str) -> None:
        at = 0
        while at < len(html):
            m = TAG.search(html, at)
            self._add(unescape(html[at:m.start() if m else len(html)]))
            if not m:
                break
            at = m.end()
            closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
            if not tag:
                continue
            if tag not in INLINE:
                self._add(" ")
            if closing:
                if self.places.get(tag):
                    self._close_from(self.places[tag][-1])
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in EMPTY:
                self._open(tag, attributes)

    def _add(self, text: str) -> None:
        _, path, container, article, doubt, dropped = self.stack[-1]
        if text and not dropped:
            self.nodes.append(Text(text, path, container, article, doubt))

    def _close_from(self, place: int) -> None:
        while len(self.stack) > place:
            closed = self.stack.pop()
            self.places[closed.tag].pop()
            if self.walls and self.walls[-1] == len(self.stack):
                self.walls.pop()
            if closed.tag in CONTAINERS:
                self.last[closed.container] = len(self.last) - 1

    def _open(self, tag: str, attributes: str) -> None:
        before = self.places.get(CLOSES.get(tag, ""))
        if before and (not self.walls or before[-1] >= self.walls[-1]):
            self._close_from(before[-1])
        _, path, container, article, doubt, dropped = self.stack[-1]
        hinted = _hinted(tag, attributes, bool(article))
        dropped = dropped or tag in DROPPED or (tag == "header" and not article)
        if tag not in INLINE:
            key = (path, tag)
            if key not in self.paths:
                self.paths[key] = len(self.heading)
                self.heading.append(self.heading[path] or tag in HEADINGS)
                self.listed.append(self.listed[path] or tag == "li")
            path = self.paths[key]
        if tag in CONTAINERS or tag in LISTS:
            self.walls.append(len(self.stack))
        if tag in CONTAINERS:
            container = len(self.last)
            self.last.append(container)
        if tag in ("article", "main"):
            self.outer_article[container] = article
            self.outermost_article[container] = self.outermost_article[article] or container
            article = container
            # A single comment or advert may be an article element too; it is no reason to keep those around it.
            around = doubt if not hinted and not dropped else 0
            while around not in self.certain:
                self.certain.add(around)
                around = self.outer_doubt[around]
        elif hinted:
            self.outer_doubt.append(doubt)
            self.doubt_article.append(article)
            doubt = len(self.outer_doubt) - 1
        self.places.setdefault(tag, []).append(len(self.stack))
        self.stack.append(Open(tag, path, container, article, doubt, dropped))

    def within(self, container: int, node: Text) -> bool:
        return container <= node.container <= (self.last[container] if container else node.container)


def _hinted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element looks like a part that belongs to no article."""
    if tag == "form":
        return True
    if "=" not in attributes or tag in ("body", "html"):
        return False
    values = " ".join(v for m in HINTS.finditer(attributes) for v in m.groups() if v)
    values = CAPITAL.sub("-", values).lower()  # commentList is comment-list
    words = set(re.findall("[a-z]+", ABOUT_PAGE.sub(" ", values)))
    return bool(words & DROPPED_WORDS or (not in_article and words & HEADER_WORDS))


def _path_scores(nodes: list[Text]) -> dict[int, float]:
    """Characters times punctuation marks of each path's average node."""
    sums: dict[int, list[float]] = {}
    for n in nodes:
        total = sums.setdefault(n.path, [0, 0, 0])
        total[0] += len(n.text)
        total[1] += len(PUNCTUATION.findall(n.text)) + 0.1
        total[2] += 1
    return {path: chars * marks / count**2 for path, (chars, marks, count) in sums.items()}


def _without_doubtful(page: Page) -> list[Text]:
    """Leave out the doubtful elements, but for those with an article and those with half or more of the
    sentences of the page, or of the article around them. Beside an article they would be its comments."""
    if len(page.certain) == len(page.outer_doubt):
        return page.nodes
    full = [n for n in page.nodes if n.text.strip()]
    uncertain = [d not in page.certain for d in range(len(page.outer_doubt))]  # or within such an element
    for d, outer in enumerate(page.outer_doubt):
        uncertain[d] = uncertain[d] or uncertain[outer]
    split = set()  # articles (0: the page) with another article's text inside
    for n in full:
        if not uncertain[n.doubt] and n.article and page.outer_article[n.article] not in split:
            above = n.article
            while above and page.outer_article[above] not in split:
                above = page.outer_article[above]
                split.add(above)
    scores = _path_scores(full)
    total, held = dict.fromkeys(page.outer_article, 0), [0] * len(page.outer_doubt)
    for n in full:
        if scores[n.path] >= SENTENCE:
            total[n.article] += len(n.text)
            held[n.doubt] += len(n.text)
    for a in sorted(page.outer_article, reverse=True):
        if a:
            total[page.outer_article[a]] += total[a]
    for d in range(len(held) - 1, 0, -1):
        held[page.outer_doubt[d]] += held[d]
    leave = [False] * len(held)
    for d in range(1, len(held)):
        around = page.doubt_article[d]
        stays = d in page.certain or (around not in split and 0 < total[around] <= 2 * held[d])
        leave[d] = leave[page.outer_doubt[d]] or not stays
    return [n for n in page.nodes if not leave[n.doubt]]


def _title_start(page: Page, nodes: list[Text], first: int) -> int:
    """Where the headings above node ``first`` begin; a list in between separates them from it."""
    start = first
    for k in range(first - 1, -1, -1):
        if page.listed[nodes[k].path]:
            break
        if page.heading[nodes[k].path] and nodes[k].text.strip():
            start = k
    return start


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, joined by single spaces; empty if there is none."""
    page = Page(html or "")
    nodes = _without_doubtful(page)
    full = [n for n in nodes if n.text.strip()]
    if not full:
        return ""
    scores = _path_scores(full)
    least = min(SENTENCE, sum(scores[n.path] for n in full) / len(full) * (1 - 1e-9))
    found = [n for n in full if scores[n.path] >= least]
    articles = {page.outermost_article[n.article] for n in found if n.article}
    if articles:  # what lies beside them is notices and comments, however long its sentences are
        inside = {k for a in articles for k in range(a, page.last[a] + 1)}
        keep = [n.container in inside for n in nodes]
    else:
        # Containers are numbered from the outside in: the last that holds all is the innermost.
        low, high = min(n.container for n in found), max(n.container for n in found)
        around = next((k for k in range(low, 0, -1) if page.last[k] >= high), 0)
        keep = [page.within(around, n) for n in nodes]
    first = next(k for k, n in enumerate(nodes) if keep[k] and n.text.strip())
    start = _title_start(page, nodes, first)
    return " ".join("".join(n.text if kept or start <= k < first else " " for k, (n, kept) in enumerate(zip(nodes, keep))).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars (code points).

    Character references are decoded and white space within a block becomes one space.
    A null, empty or purely navigational page has an empty text. Rows may repeat;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b, column="html")):
            texts = [main_text(h.as_py()) for h in part.column("html")]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of all pages."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
