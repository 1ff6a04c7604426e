"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A linear classifier scores each block from its length,
punctuation, links and the elements around it. The score is the capacity of the block's edge
to the content or the boilerplate terminal; blocks that follow each other, and blocks of one
parent, are joined by smoothness edges that weaken with their distance in the document tree.
The minimum cut is the labelling with the least total cost, so an undecided block goes
with its surroundings.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text is never read as prose.
SILENT = frozenset("script style noscript template title select option textarea button svg math iframe "
                   "object canvas audio video datalist dialog".split())
FRAME = frozenset("nav footer aside form menu".split())
BODY = frozenset("html body main article".split())
ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words of class and id names: those of advertisements, of readers' comments and notices, of other
# page furniture, and those that only say where or how it stands. A name counts if it has no other words.
ADVERTS = frozenset("ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsors sponsored".split())
NOTICES = frozenset("comment comments reply replies disqus respond cookie cookies consent gdpr notice notices newsletter "
                    "subscribe subscription signup".split())
FURNITURE = frozenset(
    "nav navbar navigation menu menus submenu footer foot sidebar promo promos promotion banner banners "
    "share sharing sharebar social related recommended recommendations "
    "breadcrumb breadcrumbs pagination paginator pager widget widgets popup modal "
    "masthead copyright toolbar login header aside form".split())
PLACING = frozenset(
    "site page main global top bottom left right side upper lower primary secondary mobile desktop sticky fixed my js the "
    "wrapper wrap container inner outer box bar block area section panel list item items group row column col content "
    "body text link links button buttons icon icons media post posts article articles stories form thread unit slot "
    "overlay dialog message".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
CLOSED_BY_BLOCK = frozenset(("p",))
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
         "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset("ul ol dl table menu".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())

# Weights of the classifier; a positive sum speaks for content.
FURNITURE_COST = -40
# For names inside an article: about what long prose gains there, so that its surroundings decide.
NAMED_COST = -26
ARTICLE_GAIN = 12
PROSE_GAIN = 3
LINKED_COST = -8
SENTENCE_GAIN = 2
LONGEST_GAIN = 8
SMOOTH = 6


def _named(names: str) -> int:
    """The cost of an element with these class or id names."""
    cost = 0
    for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if words <= ADVERTS | NOTICES | FURNITURE | PLACING:
            cost = min(cost, FURNITURE_COST if words & (ADVERTS | NOTICES) else NAMED_COST if words & FURNITURE else 0)
    return cost


class _Element:
    __slots__ = ("tag", "parent", "depth", "score", "inside", "silent", "link")

    def __init__(self, tag: str, parent: _Element | None, attributes: list):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.inside = bool(parent and parent.inside) or tag in ("article", "main")
        self.silent = bool(parent and parent.silent) or tag in SILENT
        self.link = bool(parent and parent.link) or tag == "a"
        self.score = parent.score if parent else 0
        named = 0
        furniture = tag in FRAME or tag == "header" and not self.inside
        for name, value in attributes:
            value = value or ""
            if name == "class" and tag not in BODY or name == "id" and tag not in BODY | HEADINGS:
                named = min(named, _named(value))
            elif name == "role":
                furniture |= value.lower() in ROLES
            elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN.search(value):
                furniture = True
        if furniture or named and not self.inside:
            named = FURNITURE_COST
        self.score = min(self.score, named)


class _Page(HTMLParser):
    """Collects (text, linked characters, element) for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, [])]
        self.blocks: list[tuple[str, int, _Element]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.holder = self.open[0]

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.holder))
        self.parts, self.linked = [], 0

    def close_open(self, tags: tuple | frozenset, until: frozenset) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in until:
                return

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            self.close_open(CLOSED_BY_BLOCK, frozenset(("td", "th", "button", "object")))
            if tag in ITEMS:
                self.close_open(ITEMS[tag], LISTS)
        if tag not in VOID:
            self.open.append(_Element(tag, self.open[-1], attributes))

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break  # a stray end tag closes nothing outside its block

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.silent:
            return
        if not self.parts or not self.linked:
            self.holder = top
            while self.holder.tag in INLINE and self.holder.parent:
                self.holder = self.holder.parent
        self.parts.append(data)
        if top.link:
            self.linked += len(data.strip())


def _score(text: str, linked: int, element: _Element) -> int:
    score = element.score + min(LONGEST_GAIN, len(text) // 25)
    if element.tag in PROSE:
        score += PROSE_GAIN
    if element.inside:
        score += ARTICLE_GAIN
    if text[-1] in ".!?…。！？\"”»":
        score += SENTENCE_GAIN
    if 2 * linked > len(text):
        score += LINKED_COST
    return score


def _distance(a: _Element, b: _Element) -> int:
    """Edges between two elements in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(scores: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Labels (True: content) with the least cost.

    Labelling a node against its score costs the score's size, and separating the ends of
    an edge costs the edge's weight. A node whose score outweighs all its edges keeps its
    side in every minimum, so it is settled first and its edges are charged to its
    neighbours; maximum flow settles the rest. An undecided tie is content.
    """
    near: list[dict[int, int]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    scores, label = list(scores), [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        x = waiting.popleft()
        if label[x] is None and abs(scores[x]) > sum(near[x].values()):
            label[x] = scores[x] > 0
            for y, weight in near[x].items():
                scores[y] += weight if label[x] else -weight
                del near[y][x]
                waiting.append(y)
            near[x] = {}
    free = [x for x in range(len(scores)) if label[x] is None]
    if free:
        content = _max_flow_sides(free, scores, near)
        for x in free:
            label[x] = x in content
    return label


def _max_flow_sides(free: list[int], scores: list[int], near: list[dict[int, int]]) -> set[int]:
    """Nodes that can't be cut off towards the boilerplate terminal: shortest augmenting
    paths from content terminal (-1) to boilerplate terminal (-2)."""
    left: dict[int, dict[int, int]] = {x: dict(near[x]) for x in free} | {-1: {}, -2: {}}
    for x in free:
        left[-1][x] = max(0, scores[x])
        left[x][-2] = max(0, -scores[x])
        left[x][-1] = left[-2][x] = 0

    def reach(start: int, forward: bool) -> dict[int, int]:
        before, queue = {start: start}, deque([start])
        while queue:
            x = queue.popleft()
            for y in left[x]:
                if y not in before and (left[x][y] if forward else left[y][x]) > 0:
                    before[y] = x
                    queue.append(y)
                    if forward and y == -2:
                        return before
        return before

    while -2 in (before := reach(-1, True)):
        path, x = [], -2
        while x != -1:
            path.append((before[x], x))
            x = before[x]
        flow = min(left[a][b] for a, b in path)
        for a, b in path:
            left[a][b] -= flow
            left[b][a] += flow
    return set(free) - set(reach(-2, False))


def main_text(html: str | None) -> str:
    """The page's content blocks in page order, one to a line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    edges: dict[tuple[int, int], int] = {}
    last_of: dict[int, int] = {}
    for i, (_, _, element) in enumerate(page.blocks):
        if i:
            edges[i - 1, i] = SMOOTH // (1 + _distance(page.blocks[i - 1][2], element))
        parent = id(element.parent)
        if parent in last_of and last_of[parent] < i - 1:
            edges[last_of[parent], i] = SMOOTH // 3
        last_of[parent] = i
    labels = minimum_cut([_score(*block) for block in page.blocks], edges)
    return "\n".join(block[0] for block, content in zip(page.blocks, labels) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A NULL or empty page, and one without content, has an empty text. NULL ids and urls and
    repeated rows are passed on as they are, an empty table gives an empty result, and other
    columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    texts = rows.mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
