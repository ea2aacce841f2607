"""Main text of web pages, as the contiguous region with the highest score.

A page is a row of words and tags. Words score by the kind of block they stand
in, tags cost a little, and one linear scan finds the run with the largest sum.
The weights come from pages that mark their article themselves: words of blocks
that mostly lie inside ``<article>`` or ``<main>`` score high, others below zero.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.llm.models import bounded_sample
from grainwise.llm.storage import chunked, map_arrow
from grainwise.sources.tables import table_scan

# A tag ends before the next "<" outside quotes; one that does not is text. The
# scan thus never goes over the rest of a page again and again.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>"
    r"|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that do not end the line of text around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, which are never closed.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("aside button footer form head nav select".split())
#: Words in class, id or role that name something other than the article.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies footer "
    "menu nav navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name, as in ``comment-list``, without changing it.
BESIDE = frozenset(
    "area bar block body bottom box button buttons container content feed form group header holder "
    "icons inner item items left link links list panel post posts reader readers right row section "
    "site slot stories thread top unit user users wrap wrapper".split()
)
_PARTS = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
ARTICLE = frozenset(("article", "main"))
#: Elements that are not judged by their names.
UNNAMED = ARTICLE | {"html", "body"}
TAG_COST = 0.2


@dataclass
class Run:
    """Text between two tags, or the tag before it."""

    text: str  # as written, "" for a tag
    block: str  # kind of the innermost block
    inside: bool  # of an article element
    other: bool  # within a part that is not article text
    breaks: bool  # a tag that ends a line


@dataclass
class Element:
    """An element of the page, below its parent."""

    tag: str
    kind: str = ""
    inside: bool = False  # of an article element
    outside: bool = False  # never article text, by its tag
    named: bool = False  # as something other than the article
    parent: Element | None = None
    other: bool = False  # it or one around it is not article text


@dataclass
class Weights:
    """Score of a word by kind of block; unknown kinds score as ``default``."""

    words: dict[str, float] = field(default_factory=dict)
    default: float = 1.0


@lru_cache(10_000)
def names_other_part(name: str) -> bool:
    """Whether a class, id or role names something other than the article.

    ``user-comments`` does; ``no-ads`` and ``social-effects`` have a word that
    makes them something else.
    """
    parts = {part.lower() for part in _PARTS.findall(name)}
    return not OTHER_PARTS.isdisjoint(parts) and parts <= OTHER_PARTS | BESIDE


def runs(page: str) -> list[Run]:
    """Split a page into texts and tags, each with the blocks it stands in.

    Names do not count for elements around the first article or main element,
    so a wrapper's class never hides the article.
    """
    stack = [Element("")]
    opened: Counter[str] = Counter()
    elements = stack[:]
    found: list[tuple[Element, str, bool]] = []
    seen: set[str] = set()
    last = 0
    for match in _TOKEN.finditer(page):
        if match.start() > last:
            found.append((stack[-1], page[last : match.start()], False))
        last = match.end()
        tag = (match["tag"] or "").lower()
        found.append((stack[-1], "", tag not in INLINE and bool(tag or match["raw"])))
        if match["close"]:
            while opened[tag]:
                opened[stack[-1].tag] -= 1
                if stack.pop().tag == tag:
                    break
        elif tag and tag not in INLINE and tag not in EMPTY:
            while tag == "p" and stack[-1].tag == "p":  # a paragraph ends the one before it
                stack.pop()
                opened[tag] -= 1
            if tag in ARTICLE and tag not in seen:
                seen.add(tag)
                for around in stack:
                    around.named = False
            names = " ".join(map("".join, _NAMED.findall(match["attributes"]))).split()
            # Numbers in a name tell pages apart, not kinds of blocks.
            kind = f"{tag}.{re.sub('[0-9]+', '', names[0].lower())}" if names else tag
            inside = stack[-1].inside or tag in ARTICLE
            outside = tag in OUTSIDE or (tag == "header" and not inside)
            named = tag not in UNNAMED and any(map(names_other_part, names))
            opened[tag] += 1
            stack.append(Element(tag, kind, inside, outside, named, stack[-1]))
            elements.append(stack[-1])
    if last < len(page):
        found.append((stack[-1], page[last:], False))
    for element in elements:  # parents come first
        above = element.parent is not None and element.parent.other
        element.other = above or element.outside or element.named
    return [Run(text, e.kind, e.inside, e.other, breaks) for e, text, breaks in found]


def main_text(page: str | None, weights: Weights) -> str:
    """Text of the best region; empty if no region scores above zero."""
    parts = runs(page or "")
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, part in enumerate(parts):
        if part.text:
            weight = -1.0 if part.other else weights.words.get(part.block, weights.default)
            total += weight * len(part.text.split())
        else:
            total -= TAG_COST
        if total > best:
            best, region = total, (start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    chosen = (" " if p.breaks else p.text for p in parts[slice(*region)] if p.breaks or not p.other)
    return " ".join(html.unescape("".join(chosen)).split())


def learn_weights(pages: DataFrame, max_pages: int = 2_000) -> Weights:
    """Weigh kinds of blocks by how their words divide on both sides of article elements.

    ``pages`` has ``id`` and ``html``; at most ``max_pages`` that hold such an
    element are read. Without any, all words weigh the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sides = (Counter(), Counter())
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for run in runs(page):
                    sides[run.inside and not run.other][run.block] += len(run.text.split())
        kinds = list(sides[0] | sides[1])
        yield {
            "kind": kinds,
            "outside": [sides[0][kind] for kind in kinds],
            "inside": [sides[1][kind] for kind in kinds],
        }

    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    chosen = bounded_sample(marked.select(F.col("id").alias("key")), "key", max_pages)
    sample = marked.join(F.broadcast(chosen), F.col("id") == F.col("key")).select("html")
    counts = (
        map_arrow(sample, count, "kind string, outside bigint, inside bigint")
        .groupBy("kind")
        .agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
        .collect()
    )
    odds = {row["kind"]: math.log((row["inside"] + 1) / (row["outside"] + 1)) for row in counts}
    return Weights({kind: min(max(value, -4.0), 4.0) for kind, value in odds.items()})


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, from its whole markup.

    Character references are decoded and white space becomes single spaces. NULL
    and empty pages, and those without any text that counts, give an empty text.
    Every row counts on its own, whatever its id; other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    )
    weights = learn_weights(rows.select("id", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "html"):
            texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
            yield {"page_id": batch.column("id"), "url": batch.column("url"), "text": texts}

    return map_arrow(rows, extract, "page_id bigint, url string, text string")


def pages_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = extract_text(table_scan(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
