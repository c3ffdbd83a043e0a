"""The main text of web pages, found as the best-scoring stretch of each page.

A page is read as a sequence of words and tags. Words score ``WORD``, tags
score below zero, and one pass over the sequence finds the contiguous stretch
with the largest sum. How much a tag costs is learned from pages that label
their own main text with an ``article`` or ``main`` element: tags that occur
only outside of it are expensive to cross, those inside nearly free. Elements
that are never content (menus, forms, adverts, reader comments) are told by
their names, or by the labelled pages, and left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import packed, read, unpacked

#: Pages that tag weights are learned from, at most.
SAMPLE = 2_000
WORD, LEAST_COST, MOST_COST = 1.0, 0.01, 8.0
#: Labelled pages that must have an element outside of their main text, and never inside, for it to be left out everywhere.
SUPPORT = 5

#: Elements that label the main text of a page.
MAIN = {"article", "main"}
#: Elements whose content is never part of the main text.
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "iframe", "object", "svg",
            "canvas", "audio", "video", "map", "template", "noscript"}
#: Words in the class, id or role of an element that is not part of the main text.
LEFT_OUT_WORDS = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "byline",
    "comment", "comments", "commentlist", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget", "widgets"}
#: Words in the class, id or role of an element that holds the main text, whatever else they say.
CONTENT_WORDS = {"article", "body", "content", "entry", "main", "page", "post", "story", "text"}
#: Elements that end a line of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end where the next one of their name begins.
UNCLOSED = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}

_ATTRS = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)(?=[\s/>]){_ATTRS}>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRS})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Part:
    """A piece of text (``name`` is empty) or a tag, with the words of its class, id and role."""

    __slots__ = ("name", "closing", "words", "text", "end", "key")

    def __init__(self, name: str = "", closing: bool = False, words: tuple[str, ...] = (), text: str = ""):
        self.name, self.closing, self.words, self.text = name, closing, words, text
        #: Index of the part that ends this element, if there is one.
        self.end: int | None = None
        self.key = " ".join((name, *words))


def parts(page: str) -> list[Part]:
    """Texts and tags of a page in order; comments, scripts and styles are left out."""
    out, at, still_open = [], 0, {}
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            out.append(Part(text=html.unescape(page[at : m.start()])))
        at = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), bool(m[2])
        named = " ".join(_NAMED.findall(m[4])) if "=" in m[4] and not closing else ""
        part = Part(name, closing, tuple(w.lower() for w in _WORDS.findall(named)))
        stack = still_open.setdefault(name, [])
        if stack and (closing or name in UNCLOSED):
            begin = out[stack.pop()]
            begin.end = len(out)
            part.key = begin.key if closing else part.key
        if not closing and name not in VOID:
            stack.append(len(out))
        out.append(part)
    if at < len(page):
        out.append(Part(text=html.unescape(page[at:])))
    return out


def _never_content(part: Part, outside: frozenset[str], in_main: bool) -> bool:
    if part.closing or part.name in VOID or part.name in MAIN or part.name in ("html", "body"):
        return False
    if part.name in LEFT_OUT:
        return not (part.name == "header" and in_main)
    words = set(part.words)
    return part.key in outside or bool(words & LEFT_OUT_WORDS) and not words & CONTENT_WORDS


def content(page: str, outside: frozenset[str] = frozenset()) -> Iterator[tuple[Part, bool]]:
    """The parts of a page that may be content, and whether they lie inside an element of ``MAIN``.

    An element left out that never ends goes as far as the next element that holds a page's main text.
    """
    found = parts(page)
    at, depth = 0, 0
    while at < len(found):
        part = found[at]
        if part.name in MAIN:
            depth = max(0, depth + (-1 if part.closing else 1))
            yield part, False
        elif part.name and _never_content(part, outside, depth > 0):
            if part.end is None:
                at += 1
                while at < len(found) and not (found[at].name in ("body", "h1") or found[at].name in MAIN):
                    at += 1
                continue
            at = part.end
            if not found[at].closing:
                continue
        else:
            yield part, depth > 0
        at += 1


def _tag_counts(pages: pa.Array) -> pa.Array:
    """Of each page that has one stretch of main text: its tags, and how many of each lie in and outside it."""
    out = []
    for page in pages.to_pylist():
        counts = {}
        if page and sum(p.name in MAIN and not p.closing for p in parts(page)) == 1:
            for part, inside in content(page):
                if part.name:
                    counts.setdefault(part.key, [0, 0])[0 if inside else 1] += 1
        out.append([{"tag": tag, "inside": a, "outside": b} for tag, (a, b) in counts.items()])
    return pa.array(out, pa.list_(pa.struct([("tag", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])))


def _arrow(work, kind: str):
    work.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(work, kind)


class TagWeights:
    """What each tag costs, and which elements never hold main text."""

    def __init__(self, costs: dict[str, float], outside: frozenset[str] = frozenset()):
        self.costs, self.outside = costs, outside

    @classmethod
    def fit(cls, pages: DataFrame) -> TagWeights:
        """Learn from the ``html`` of pages that have just one ``article`` or ``main`` element.

        The log odds of a tag's lying outside of it are its cost. ``pages``
        must be bounded, as the counts of all their tags come to the driver.
        Without labelled pages all tags cost the least.
        """
        counted = (pages.select(F.explode(_arrow(_tag_counts, "array<struct<tag:string,inside:bigint,outside:bigint>>")("html")).alias("t"))
                   .groupBy("t.tag").agg(F.sum("t.inside").alias("inside"), F.sum("t.outside").alias("outside"), F.count("*").alias("pages")))
        rows = counted.collect()
        costs = {r.tag: min(MOST_COST, max(LEAST_COST, math.log((r.outside + 1) / (r.inside + 1)))) for r in rows}
        named = (r for r in rows if " " in r.tag and r.pages >= SUPPORT and not r.inside)
        return cls(costs, frozenset(r.tag for r in named if not set(r.tag.split()[1:]) & CONTENT_WORDS))


def main_text(page: str | None, weights: TagWeights) -> str:
    """The lines of the best stretch of a page; empty for a page without words.

    Where a page labels one element with words as its main text, words outside of it score nothing.
    """
    found, inside = [], []
    for part, within in content(page or "", weights.outside):
        found.append(part)
        inside.append(within)
    words = [0 if part.name else len(part.text.split()) for part in found]
    labelled = sum(part.name in MAIN and not part.closing for part in found) == 1 and any(n and i for n, i in zip(words, inside))
    best, region, total, begin = 0.0, (0, 0), 0.0, 0
    for k, part in enumerate(found):
        total += -weights.costs.get(part.key, LEAST_COST) if part.name else WORD * words[k] * (inside[k] or not labelled)
        if total <= 0:
            total, begin = 0.0, k + 1
        elif total > best:
            best, region = total, (begin, k + 1)
    lines: list[list[str]] = [[]]
    for part in found[slice(*region)]:
        if part.name in BLOCKS:
            lines.append([])
        else:
            lines[-1].append(" " if part.name == "br" else part.text)
    return "\n".join(line for line in (" ".join("".join(pieces).split()) for pieces in lines) if line)


def extract(pages: DataFrame, weights: TagWeights) -> DataFrame:
    """Pages with ``text``, their main text: one line for each block of it.

    Character references are decoded and white space within a block is one
    space. Null and empty pages and those without words have an empty text.
    Repeated rows stay, and a column ``text`` of the input is replaced.
    """
    def work(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page, weights) for page in pages.to_pylist()), pa.string())

    return unpacked(packed(pages, main=_arrow(work, "string")(F.col("html"))), pages.columns, text=F.col("main"))


def learned_weights(pages: DataFrame, rows: int = SAMPLE) -> TagWeights:
    """Tag weights from at most ``rows`` pages, the same ones on every run."""
    chosen = pages.select("page_id").where(F.col("page_id").isNotNull()).distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    return TagWeights.fit(pages.select("page_id", "html").join(F.broadcast(chosen), "page_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, learned_weights(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
