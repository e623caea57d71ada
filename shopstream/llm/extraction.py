"""Main text of web pages, by text-to-tag ratio.

Parser events cut a page into lines, at the elements that browsers start on a
new line. A line's ratio is its text per tag; the ratios are smoothed with a
Gaussian so that short paragraphs rise with their neighbours, and lines above a
threshold form content clusters. The element that holds most of the clustered text
may be one long list or table of the article, so the result is all lines of the
``article`` or ``main`` around it, or else those from the first cluster to the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.tables import read

SMOOTHING = 2.0  # lines
CONTENT_SHARE = 0.6
WRAPPER_SHARE = 0.9

#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "script style noscript template svg iframe object canvas audio video head nav header footer aside form button select textarea menu dialog".split()
)
#: Elements that stay in the line of the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts of class, id and role that name what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice popup promo promoted related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Elements that an unclosed element ends with.
HOLDERS = frozenset("article body div h1 html main section table ul ol dl blockquote".split()) | SKIPPED


class Line(NamedTuple):
    """A line's text, its number of tags, the elements around it, and whether all of it
    links elsewhere."""

    text: str
    tags: int
    path: tuple[int, ...]
    links: bool


class PageLines(HTMLParser):
    """Lines of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool]] = []  # name, number, whether its text is skipped
        self.named: set[int] = set()  # elements that their names call surroundings
        self.headed: set[int] = set()  # elements around a main heading, an article or a main part
        self.path: tuple[int, ...] = ()
        self.names: dict[int, str] = {}
        self.elements = 0
        self.text: list[str] = []
        self.tags = 0
        self.in_link = False
        self.plain = False  # whether the line has text outside links

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append(Line(text, self.tags, self.path, not self.plain))
            self.tags = 0
        self.text, self.plain = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.in_link = self.in_link or tag == "a"
        named = (value.lower().replace("_", "-").replace("-", " ").split() for name, value in attrs if value and name in ("class", "id", "role"))
        surrounds = tag not in ("html", "body", "article", "main") and any(SURROUNDINGS.intersection(x) for x in named)
        if tag in INLINE and not surrounds:
            return
        self.end_line()
        if tag in VOID:
            return
        if tag in ("article", "main", "h1"):
            self.headed.update(self.path)
        if tag == "body" and self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")
        around = bool(self.open) and self.open[-1][2]
        skipped = around or tag in SKIPPED
        if tag in HOLDERS or skipped != around or surrounds:
            self.elements += 1
            if surrounds:
                self.named.add(self.elements)
            self.open.append((tag, self.elements, skipped))
            self.names[self.elements] = tag
            self.path = tuple(number for _, number, _ in self.open)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.in_link = self.in_link and tag != "a"
        if tag in INLINE and not any(name == tag for name, *_ in self.open):
            return
        self.end_line()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                self.path = tuple(number for _, number, _ in self.open)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            self.plain = self.plain or not (self.in_link or data.isspace())


def without_surroundings(page: PageLines) -> list[Line]:
    """Lines outside the elements whose names call them surroundings. An element around
    nearly all of the page, its heading or article included, is none, whatever its
    name: ``class="has-sidebar"`` tells of something within."""
    total = sum(len(line.text) for line in page.lines)
    held: dict[int, int] = {}
    for line in page.lines:
        for element in page.named.intersection(line.path):
            held[element] = held.get(element, 0) + len(line.text)
    dropped = {e for e, n in held.items() if e not in page.headed or n < WRAPPER_SHARE * total}
    return [line for line in page.lines if dropped.isdisjoint(line.path)]


def main_text(html: str) -> str:
    """Text of the article in a page, its lines joined by one space."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = without_surroundings(page)
    if not lines:
        return ""
    size = np.array([len(line.text) for line in lines], float)
    ratio = size / np.array([max(1, line.tags) for line in lines])
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    weights = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    padded = np.pad(ratio, len(reach) // 2, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), mode="valid")
    content = smooth >= min(smooth.std(), smooth.max())

    inside: dict[int, float] = {}
    for line, n, chosen in zip(lines, size, content):
        if chosen:
            for element in line.path:
                inside[element] = inside.get(element, 0) + n
    # Elements are numbered as they open, so of those that hold enough the last is the innermost.
    densest = max((e for e, n in inside.items() if n >= CONTENT_SHARE * size[content].sum()), default=None)
    around = next((line.path[: line.path.index(densest) + 1] for line in lines if densest in line.path), ())
    named = [next((e for e in around if page.names[e] == name), None) for name in ("article", "main")]
    everything = max((e for e, n in inside.items() if n == size[content].sum()), default=None)
    article = named[0] or named[1]
    if article is None:
        # Nothing marks the article, so it reaches from the main heading, or the first
        # cluster, to the last. Smoothing spreads clusters to the menus next to them.
        title = [i for i, line in enumerate(lines) if any(page.names[e] == "h1" for e in line.path)]
        inner = [i for i in np.flatnonzero(content) if not lines[i].links] or np.flatnonzero(content)
        article = everything
        lines = lines[min([*title[:1], inner[0]]) : inner[-1] + 1]
    return " ".join(line.text for line in lines if article is None or article in line.path)


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """``df`` with ``main_text``; the whole page is read.

    A null or empty page, or one without an article, gives an empty text. Broken
    and unclosed markup is read as far as it goes. A column called
    ``main_text`` is replaced.
    """
    df = df.drop("main_text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "main_text"])

    return df.mapInArrow(extract, T.StructType([*df.schema.fields, T.StructField("main_text", T.StringType())]))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each crawled page."""
    return extract_text(read(spark, base_dir, "pages")).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
