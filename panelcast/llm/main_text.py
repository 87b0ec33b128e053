"""The main text of web pages, chosen block by block with a decision tree.

A page is read as a flat list of text blocks.  A block is described by its words, the
share of them inside links, the same of its two neighbours, and whether it lies in an
article or in page furniture (menus, forms, adverts, comments and the like, by tag or by
class name).  The tree is grown from the small labelled table below.  A region that is called
furniture but holds most of the page's running text is none: layouts and widgets often
wrap a whole article.  Readers' comments and hidden parts stay out whatever their size.

Defined results: null or empty html gives an empty text; broken markup is read as far as
it goes; repeated rows give equal texts; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.words import slices

#: words, link share, words before, link share before, words after, link share after,
#: in article (.5 where the page has none with text), in furniture, main text.
#: Typical blocks, labelled by hand.
LABELLED = """
  9 0.0  12 0.0  60 0.0 1 0 1
  7 0.0   2 1.0  45 0.0 1 0 1
  3 0.0  80 0.0  70 0.0 1 0 1
  1 0.0  40 0.0  52 0.0 1 0 1
 64 0.0   9 0.0  71 0.1 1 0 1
 85 0.1  64 0.0  40 0.0 1 0 1
 12 0.4  70 0.0  33 0.0 1 0 1
  5 0.0  50 0.0   8 0.0 1 0 1
  6 1.0  50 0.0  30 0.0 1 0 1
  7 0.0   9 0.0   7 0.0 1 0 1
  7 0.0   7 0.0  12 0.0 1 0 1
  2 0.0  11 0.0   2 0.0 1 0 1
  2 0.0   2 0.0  10 0.0 1 0 1
 15 0.0  20 0.0   8 0.1 1 0 1
 12 0.1   6 0.0   0 0.0 1 0 1
 20 0.5   3 1.0  15 0.0 1 0 1
 30 0.0   1 1.0  14 0.0 1 0 1
  4 0.3  15 0.0  18 0.9 1 0 1
 70 0.0  13 0.0  11 0.0 1 0 1
 40 0.0  90 0.0   0 0.0 1 0 1
  3 0.0   2 1.0   4 1.0 1 0 1
 25 0.9   4 1.0   6 1.0 1 0 1
  2 1.0   4 1.0  70 0.0 1 0 1
  7 0.8  50 0.0   5 1.0 1 0 1
 11 0.0   1 1.0   7 0.0 1 0 1
  6 0.0   4 0.0   5 0.0 1 0 1
  5 0.2   2 1.0   8 0.6 1 0 1
 10 0.0  57 0.0   0 0.0 1 0 1
  8 0.1  14 0.0   3 0.3 1 0 1
 90 0.0   7 0.0  66 0.0 .5 0 1
 55 0.1  90 0.0  48 0.0 .5 0 1
 33 0.0  61 0.0   9 0.2 .5 0 1
 26 0.2  45 0.0  52 0.1 .5 0 1
  8 0.0   6 0.5  75 0.0 .5 0 1
  9 0.0  80 0.0  64 0.0 .5 0 1
 48 0.0   2 0.0  60 0.0 .5 0 1
 60 0.0  48 0.0   3 0.0 .5 0 1
 41 0.0   7 0.0   4 1.0 .5 0 1
120 0.1   3 1.0   9 0.0 .5 0 1
 37 0.2   0 0.0   0 0.0 .5 0 1
 29 0.0  11 0.0  31 0.0 .5 0 1
  2 0.0  61 0.0  47 0.0 .5 0 1
  4 0.0   3 1.0  58 0.0 .5 0 1
  2 1.0   1 1.0   3 1.0 0 1 0
  1 1.0   0 0.0   2 1.0 0 1 0
 14 0.0   1 1.0   9 0.0 0 1 0
 45 0.0  60 0.0  38 0.0 0 1 0
 38 0.1  45 0.0  12 0.0 0 1 0
 11 0.0  70 0.0   0 0.0 0 1 0
 20 0.0  66 0.0  81 0.0 1 1 0
 50 0.0  70 0.0  22 0.0 1 1 0
  4 1.0   3 1.0   5 1.0 1 1 0
 60 0.0  30 0.0  55 0.0 0 1 0
 72 0.0   8 0.0  90 0.0 1 1 0
  9 0.0  50 0.0  64 0.0 1 1 0
  6 0.0  12 0.0  70 0.0 0 1 0
 35 0.2  58 0.0  40 0.0 0 1 0
  3 1.0   2 1.0   4 1.0 0 0 0
  8 0.9   5 1.0   7 1.0 0 0 0
 12 0.8  10 0.9   3 1.0 0 0 0
 25 0.8  40 0.0   6 1.0 0 0 0
  6 0.0   3 1.0   4 1.0 0 0 0
  5 0.2   2 1.0   8 0.6 0 0 0
  9 0.0   9 0.9   0 0.0 0 0 0
  7 0.0  12 0.0   0 0.0 0 0 0
 10 0.0   3 0.9   8 0.0 0 0 0
 11 0.0   1 1.0   7 0.0 0 0 0
  6 0.0   4 0.0   5 0.0 0 0 0
  8 0.1  14 0.0   3 0.3 0 0 0
  4 0.0   0 0.0   6 0.2 0 0 0
 13 0.0   8 0.0  10 0.0 0 0 0
  3 1.0   2 1.0   4 1.0 .5 0 0
 25 0.9   4 1.0   6 1.0 .5 0 0
  2 1.0   4 1.0  70 0.0 .5 0 0
  7 0.8  50 0.0   5 1.0 .5 0 0
 11 0.0   1 1.0   7 0.0 .5 0 0
  6 0.0   4 0.0   5 0.0 .5 0 0
  5 0.2   2 1.0   8 0.6 .5 0 0
 10 0.0  57 0.0   0 0.0 .5 0 0
  8 0.1  14 0.0   3 0.3 .5 0 0
 42 0.0   9 0.0  50 0.0 0 0 0
 28 0.0  66 0.0   3 1.0 0 0 0
  5 0.0   3 1.0  60 0.0 0 0 0
"""
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "noscript", "template", "iframe", "svg", "object"}
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
                   "disqus", "footer", "hidden", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
                   "related", "replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Marks that hold however much text they cover.
SURE = {"nav", "footer", "aside", "noscript", "template", "hidden", "comment", "comments", "disqus", "replies", "cookie", "cookies", "consent"}
SILENT = {"script", "style", "title", "head"}


class Blocks(HTMLParser):
    """Collects a page's blocks: text, words, words in links, in article, in furniture.

    Furniture is the number of the outermost region so marked, -1 for one that is surely
    furniture, and 0 outside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, int]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.names: Counter[str] = Counter()  # open elements by tag
        self.article, self.furniture, self.regions = False, 0, 0
        self.parts: list[str] = []
        self.links: list[str] = []
        self.silent, self.link = None, False

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.link = True
        if tag == "body":
            self.silent = None
        if tag in SILENT:
            self.silent = self.silent or tag
        if tag not in INLINE and tag != "br":
            self.end_block()
        if tag in VOID or tag in SILENT:
            return
        marks = {tag} & FURNITURE_TAGS
        if tag == "header" and not self.article:
            marks.add(tag)
        named = dict(attrs)
        if named and tag not in ("html", "body"):
            names = set(re.split(r"[^a-z]+", " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()))
            marks |= names & (FURNITURE_NAMES if self.article else FURNITURE_NAMES | {"header"})
            if "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", ""):
                marks.add("hidden")
        article, furniture = self.article or tag in ("article", "main"), self.furniture
        if marks & SURE:
            furniture = -1
        elif marks and not furniture:
            self.regions += 1
            furniture = self.regions
        if tag in INLINE and furniture == self.furniture:
            return
        if furniture != self.furniture:
            self.end_block()
        self.open.append((tag, self.article, self.furniture))
        self.names[tag] += 1
        self.article, self.furniture = article, furniture

    def handle_endtag(self, tag: str) -> None:
        if tag == self.silent:
            self.silent = None
        if tag == "a":
            self.link = False
        if tag not in INLINE and tag != "br":
            self.end_block()
        while self.names[tag]:
            self.end_block()
            last, self.article, self.furniture = self.open.pop()
            self.names[last] -= 1
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.link:
                self.links.append(data)

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                self.blocks.append((" ".join(words), len(words), len(" ".join(self.links).split()), self.article, self.furniture))
            self.parts, self.links = [], []


def readable(html: str) -> str:
    """``html`` without the openings of comments and tags that never close.  The text after them
    is read, and the parser needn't look for their ends again and again."""
    end = html.rfind("-->") + 1
    html = html[:end] + html[end:].replace("<!--", "")
    end = html.rfind(">") + 1
    return html[:end] + html[end:].replace("<", "&lt;")


def page_blocks(html: str) -> list[tuple[str, int, int, float, bool]]:
    """A page's blocks: text, words, words in links, in article, in furniture."""
    reader = Blocks()
    reader.feed(readable(html))
    reader.close()
    reader.end_block()
    running = Counter()
    for _, n, links, _, region in reader.blocks:
        running[region] += max(0, n - links)
    most = sum(running.values()) - running[-1]
    real = {region for region, n in running.items() if region and not (region > 0 and 2 * n > most)}
    told = any(article and region not in real for *_, article, region in reader.blocks)
    return [(*block, float(article) if told else 0.5, region in real) for *block, article, region in reader.blocks]


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a share of main text, or (column, limit, low, high)."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for c in range(x.shape[1]):
        values = np.unique(x[:, c])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, c] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            best = min(best, (impurity, c, limit))
    impurity, c, limit = best
    if impurity == np.inf:
        return float(y.mean())
    low = x[:, c] <= limit
    return c, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def choose(tree, x: np.ndarray) -> np.ndarray:
    """Whether the tree takes each row for main text."""
    if not isinstance(tree, tuple):
        return np.full(len(x), tree >= 0.5)
    c, limit, low, high = tree
    return np.where(x[:, c] <= limit, choose(low, x), choose(high, x))


def labelled_tree(table: str = LABELLED):
    rows = np.array([line.split() for line in table.split("\n") if line.strip()], float)
    return grow(rows[:, :-1], rows[:, -1])


def features(blocks: list[tuple[str, int, int, float, bool]]) -> np.ndarray:
    own = np.array([(n, min(1.0, links / n)) for _, n, links, _, _ in blocks], float)
    around = np.concatenate([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.concatenate([own, around[:-2], around[2:], np.array([b[3:] for b in blocks], float)], axis=1)


def main_texts(pages: DataFrame, tree=None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (page_id, url, html)."""
    tree = tree or labelled_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices(whole, "html")):
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                kept = choose(tree, features(blocks)) if blocks else ()
                texts.append(" ".join(b[0] for b, keep in zip(blocks, kept) if keep))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "coalesce(html, '') html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
