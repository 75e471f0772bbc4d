"""Extracts the main text of web pages with a decision tree over flat text blocks.

A page becomes a list of text blocks.  Each block is described by its word
count, the share of its words in links, the same of its neighbours, and where
it stands.  A small decision tree, trained on the table below, tells main text
from menus, adverts and other surroundings.
"""

from __future__ import annotations

import html
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import map_columns

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SURROUNDINGS = set("aside button dialog footer form menu nav".split())
#: Words at the start or end of class, id and role names that mark surroundings, unless one of the others is in the name.
MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
UNMARKED = set("free has hide no not with without".split())

#: Blocks of typical pages: words, share in links, both of the block before and of the block after,
#: whether it stands in marked surroundings, whether in an article element, and whether it is main text.
LABELLED = """
  1 1.0    0 0.0    1 1.0   1 0   0
  2 1.0    1 1.0    9 0.0   1 0   0
  9 0.0    2 1.0    8 0.0   1 0   0
 12 0.1   40 0.0    0 0.0   1 0   0
 45 0.0   60 0.0   30 0.0   1 1   0
  6 0.0   55 0.0   70 0.1   1 1   0
 60 0.2   80 0.0    5 1.0   1 0   0
  8 0.0    9 0.0   55 0.0   0 1   1
 55 0.0    8 0.0   70 0.0   0 1   1
  1 0.0   70 0.0    2 0.0   0 1   1
  2 0.0    1 0.0    9 0.0   0 1   1
 90 0.1    2 0.0    1 0.0   0 1   1
 14 0.6   90 0.0   40 0.0   0 1   1
  3 1.0   40 0.0   30 0.0   0 1   1
  5 0.0    0 0.0    0 0.0   0 1   1
  3 0.0    1 0.0    9 0.0   0 1   1
  4 0.0    0 0.0    0 0.0   0 1   1
 25 0.0    3 1.0    2 1.0   0 1   1
  9 0.0    2 1.0    1 1.0   0 1   1
  2 0.0   30 0.8    3 1.0   0 1   1
 15 0.9    4 0.0    2 1.0   0 1   1
  4 1.0    2 1.0   40 0.0   0 1   1
 70 0.0    0 0.0   80 0.0   0 0   1
 80 0.1   70 0.0   50 0.0   0 0   1
 12 0.0   80 0.1   60 0.0   0 0   1
 30 0.0    5 0.0    4 0.0   0 0   1
  7 0.0    3 1.0   65 0.0   0 0   1
  2 0.0    1 1.0   30 0.0   0 0   1
  5 0.0   12 1.0   45 0.0   0 0   1
 50 0.0   60 0.0    2 1.0   0 0   1
 15 0.0   40 0.1    4 1.0   0 0   1
 20 0.1   35 0.0    1 1.0   0 1   1
 35 0.0   30 0.0   12 0.8   0 1   1
 35 0.0   30 0.0   14 0.7   0 0   1
 38 0.0    2 0.0   15 0.7   0 0   1
 14 0.7   35 0.0   30 0.0   0 0   1
 14 0.8   38 0.0   38 0.0   0 0   1
 20 0.9   45 0.1   60 0.0   0 0   1
 12 0.8   35 0.0   30 0.0   0 1   1
  9 0.0   70 0.0   66 0.1   0 0   1
  3 1.0    2 1.0    4 1.0   0 0   0
  2 1.0    1 1.0   70 0.0   0 0   0
  1 1.0    2 1.0    3 0.0   0 0   0
  1 1.0    0 0.0    2 1.0   0 0   0
  2 1.0   60 0.0    1 1.0   0 0   0
  2 1.0    1 1.0    0 0.0   0 0   0
  8 0.9    3 1.0    6 1.0   0 0   0
 25 0.8    4 1.0   30 0.7   0 0   0
 40 0.9   60 0.0    3 1.0   0 0   0
  4 0.0    2 1.0    3 1.0   0 0   0
  2 0.0    3 0.0    1 1.0   0 0   0
  3 0.5    4 1.0    0 0.0   0 0   0
"""


class DecisionTree:
    """Splits rows at the feature and value that leave the fewest mixed groups."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 5):
        self.label, self.split = bool(labels.mean() >= 0.5), None
        best = len(labels) * labels.mean() * (1 - labels.mean())
        for feature in range(rows.shape[1]) if depth and best else ():
            values = np.unique(rows[:, feature])
            for value in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < value
                mixed = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                if mixed < best - 1e-9:
                    best, self.split = mixed, (feature, value)
        if self.split:
            low = rows[:, self.split[0]] < self.split[1]
            self.low, self.high = (DecisionTree(rows[part], labels[part], depth - 1) for part in (low, ~low))

    def __call__(self, row: list[float]) -> bool:
        node = self
        while node.split:
            node = node.low if row[node.split[0]] < node.split[1] else node.high
        return node.label


def _trained() -> DecisionTree:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return DecisionTree(table[:, :-1], table[:, -1])


def _is_marked(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element looks like surroundings by its tag or names."""
    if tag in SURROUNDINGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split()
    parts = [re.split(r"[\W_]+", name) for name in names]
    return any((p[0] in MARKS or p[-1] in MARKS) and UNMARKED.isdisjoint(p) for p in parts)


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, words in links, in marked surroundings, in an article) of each block of text.

    Names mark nothing that holds the page's article: a wrapper may be called
    after its sidebar, and a form may span the whole page.
    """
    blocks, parts, links = [], [], 0
    # Elements as (tag, element around it, in an article), and whether each is marked itself; 0 is the page.
    elements, marks = [("", 0, False)], [False]
    open_tags, places, found_article = [0], {}, False

    def finish() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, len(text.split()), links, open_tags[-1]))
        parts.clear()
        links = 0

    def close(at: int) -> None:
        """Close the element at a place, and with it what was left open inside."""
        for element in reversed(open_tags[at:]):
            places[elements[element][0]].pop()
        del open_tags[at:]

    for token in _TOKENS.finditer(page):
        if token["text"]:
            parts.append(token["text"])
            if any(elements[e][0] == "a" for e in open_tags[-3:]):
                links += len(token["text"].split())
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        elif tag in ("br", "img"):
            parts.append(" ")
        if token["close"]:
            if places.get(tag):
                close(places[tag][-1])
        elif tag not in VOID and not token["rest"].endswith("/"):
            if tag in ("p", "li") and places.get(tag) and places[tag][-1] >= len(open_tags) - 4:
                close(places[tag][-1])
            if tag in ("article", "main") and not found_article:
                found_article = True
                for element in open_tags:
                    marks[element] = elements[element][0] in SURROUNDINGS - {"form"}
            around = open_tags[-1]
            inside = elements[around][2]
            places.setdefault(tag, []).append(len(open_tags))
            open_tags.append(len(elements))
            elements.append((tag, around, inside or tag == "article"))
            marks.append(_is_marked(tag, token["rest"], inside))
    finish()
    # An element stands after the one around it, so one pass hands the marks down.
    for element, (_, around, _) in enumerate(elements):
        marks[element] = marks[element] or marks[around]
    return [(text, words, linked, marks[e], elements[e][2]) for text, words, linked, e in blocks]


def main_text(page: str | None, tree: DecisionTree) -> str:
    """The main text blocks of a page in order, one a line."""
    blocks = text_blocks(page or "")
    shape = [(0, 0.0), *((words, links / words) for _, words, links, _, _ in blocks), (0, 0.0)]
    return "\n".join(
        text
        for k, (text, _, _, marked, article) in enumerate(blocks)
        if tree([*shape[k + 1], *shape[k], *shape[k + 2], marked, article])
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; null and empty pages give an empty text.

    Other columns are ignored; repeated rows are kept.
    """
    tree = _trained()

    def run(ids, urls, data):
        texts = [main_text(page, tree) for page in data]
        return ids, urls, texts, [len(t) for t in texts]

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_columns(pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")), f"page_id {kind}, url string, text string, n_chars long", run)


def run_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    return extract_pages(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
