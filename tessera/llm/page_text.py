"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read as blocks of text.  Each block has a cost for either label, from the elements
around it, their class names, its length and its links.  Neighbours pay for different labels,
the more so the closer they are in the page's element tree.  The cheapest labelling is a
minimum cut, found by pushing flow from blocks that lean to content to those that don't.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.session import ship_library

INLINE = frozenset("a abbr b bdi bdo br cite code del em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head iframe noscript object script select style svg template textarea title".split())
CONTENT = frozenset(("article", "main"))
#: Class names of these describe the layout of the page, not their own text.
PAGE_WIDE = frozenset(("html", "body"))
BOILERPLATE = frozenset("aside button dialog footer form header menu nav".split())
#: Words in a class, id or role that mark menus, adverts, notices and reader comments.
MARKED = re.compile(r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
                    r"nav\w*|newsletter|notice|pager|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
                    r"subscribe|toolbar|widget)(?![a-z])")

#: Costs that the labels have by: kind of element around a block, text length, links.
INSIDE_CONTENT, INSIDE_BOILERPLATE, LONG_TEXT, ALL_LINKS, NEIGHBOURS = 40, 120, 20, 30, 12
LONG_WORDS = 40


class Blocks(HTMLParser):
    """Collects ``(text, elements around it, share of it in links)`` for each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.found: list[tuple[str, tuple[tuple[str, int], ...], float]] = []
        self.text: list[str] = []
        self.linked = self.opened = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self.around, self.linked / max(1, sum(map(len, self.text)))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            closed = {"p": ("p",), "li": ("li",), "body": ("head",)}.get(tag, ("p",) if tag in ("div", "ul", "h1", "h2") else ())
            for name in closed:
                self.leave(name, tag)
        if tag not in VOID:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            main = any(k == "role" and "main" in (v or "").lower().split() for k, v in attrs)
            marked = tag not in PAGE_WIDE and MARKED.search(names)
            kind = 1 if tag in CONTENT or main else -1 if marked or tag in BOILERPLATE else 0
            self.opened += 1
            self.open.append((tag, kind * self.opened))

    def leave(self, tag: str, inside: str = "") -> None:
        """Close the innermost such element, unless a list or table lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if inside and self.open[i][0] in ("ul", "ol", "table", "td", "div", "article"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if any(tag in HIDDEN for tag, _ in self.open):
            return
        if not self.text or not "".join(self.text).strip():
            self.around = tuple(self.open)
        elif data.strip():
            # A marked inline element that has ended holds only a part of the block, and says nothing of the rest.
            self.around = tuple((tag, kind if (tag, kind) in self.open else 0) for tag, kind in self.around)
        self.text.append(data)
        if any(tag == "a" for tag, _ in self.open):
            self.linked += len(data)


def leaning(text: str, around: tuple[tuple[str, int], ...], linked: float) -> int:
    """How much dearer a block is as boilerplate than as content; negative the other way round."""
    kinds = [kind for _, kind in around if kind]
    inner = kinds[-1] if kinds else 0
    in_content = any(kind > 0 for kind in kinds)
    place = -INSIDE_BOILERPLATE if inner < 0 else INSIDE_CONTENT if in_content else 0
    length = LONG_TEXT * min(text.count(" ") + 1, LONG_WORDS) // LONG_WORDS - LONG_TEXT // 4
    return place + length - round(ALL_LINKS * linked)


def content_side(gains: list[int], links: list[dict[int, int]]) -> set[int]:
    """The nodes on the content side of the minimum cut.

    ``gains`` are the terminals' capacities left after direct flow, ``links[a][b]`` those
    between nodes.  Flow goes from each positive node to negative ones while any can be
    reached; nodes from which none can be reached any more stay on the content side.
    """
    left, kept = list(gains), set()
    for start in range(len(left)):
        while left[start] > 0 and start not in kept:
            before, waiting, end = {start: start}, deque([start]), None
            while waiting and end is None:
                a = waiting.popleft()
                for b, room in links[a].items():
                    if room > 0 and b not in before and b not in kept:
                        before[b] = a
                        waiting.append(b)
                        if left[b] < 0:
                            end = b
                            break
            if end is None:
                kept.update(before)
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(links[a][b] for a, b in steps))
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                links[a][b] -= flow
                links[b][a] += flow
    return kept


def main_text(html: str) -> str:
    """The content blocks of a page in order, two line breaks between them; empty if there are none."""
    reader = Blocks()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = reader.found
    links: list[dict[int, int]] = [{} for _ in blocks]
    for i in range(len(blocks) - 1):
        a, b = blocks[i][1], blocks[i + 1][1]
        shared = sum(x == y for x, y in zip(a, b))
        weight = NEIGHBOURS * shared // max(1, len(a), len(b))
        links[i][i + 1] = links[i + 1][i] = weight
    kept = content_side([leaning(*block) for block in blocks], links)
    return "\n\n".join(block[0] for i, block in enumerate(blocks) if i in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and its main ``text``; a null page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    ship_library(pages.sparkSession)
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, ", ".join(f"{c} {kind}" for c, kind in kinds.items()) + ", text string")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages, with its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
