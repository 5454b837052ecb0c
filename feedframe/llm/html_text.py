"""Main text of web pages by the maximum-scoring subsequence.

A page is a row of text blocks with the elements that enclose them. Words score positive and tags negative, with
weights per enclosing element learned from pages whose article is marked. One linear scan finds the contiguous run of
blocks with the highest total: the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import text_or_empty
from feedframe.session import read_table

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|select|svg|iframe|title"
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that mark a part of the page; only these count as enclosing a block, besides the block's own tag.
PARTS = frozenset("address article aside details dialog div dl figure footer form header main menu nav ol section table ul".split())
#: Parts that are not the article, by element and by the words of their class, id or role.
BESIDE = frozenset("aside dialog footer form header menu nav".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal "
    "nav navbar navigation newsletter notice popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that mark the article, those that lay out a page, and names of parts that may hold more words than the article.
ARTICLES = frozenset(("article", "main"))
LAYOUT = ARTICLES | {"div"}
COMMENTS = frozenset((".comment", ".comments", ".disqus", ".replies"))
TAG_COST = 0.02

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I,
)
#: Names in a class that tell of a part elsewhere on the page, such as "with-sidebar".
_ELSEWHERE = re.compile(r"(?<![a-z0-9])(?:with|without|has|have|no)[-_]+[a-z0-9]+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: An enclosing part: its number on the page, its element and the words of its class, id and role.
Part = tuple[int, tuple[str, ...]]
#: A block: its text, the tags before it, its own element, the numbers of the content parts and the names of all parts around it.
Block = tuple[str, int, str, frozenset[int], tuple[str, ...]]


def part_names(element: str, attributes: str) -> tuple[str, ...]:
    """An enclosing part's element and the words of its class, id and role."""
    if not attributes:
        return (element,)
    named = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes)).lower()
    words = re.split(r"[^a-z0-9]+", _ELSEWHERE.sub(" ", named))
    return (element, *(f".{w}" for w in words if w))


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order: references decoded, white space as single spaces, empty ones left out."""
    blocks: list[tuple[str, int, str, tuple[Part, ...]]] = []
    parts: list[Part] = []
    pieces: list[str] = []
    own, tags, at, opened = "", 0, 0, 0

    def close() -> None:
        nonlocal pieces, tags
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, tags, own, tuple(parts)))
            tags = 0
        pieces = []

    for m in _MARKUP.finditer(page):
        pieces.append(page[at : m.start()])
        at = m.end()
        element = (m[3] or "").lower()
        if not element:
            continue
        tags += 1
        if element == "br":
            pieces.append(" ")
        elif element in BLOCKS:
            close()
            own = "" if m[2] else element
            if element in PARTS and not m[4].endswith("/"):
                if not m[2]:
                    opened += 1
                    parts.append((opened, part_names(element, m[4])))
                elif any(names[0] == element for _, names in parts):
                    while parts.pop()[1][0] != element:
                        pass
    pieces.append(page[at:])
    close()
    around = wrappers([(text.count(" ") + 1, parts) for text, _, _, parts in blocks])
    named = [tuple(n for number, names in parts for n in names if number not in around or not is_beside((n,))) for *_, parts in blocks]
    content = content_parts([(text.count(" ") + 1, parts) for (text, _, _, parts), names in zip(blocks, named, strict=True) if not is_beside(names)])
    return [
        (text, tags, own, content & {0, *(number for number, _ in parts)}, names)
        for (text, tags, own, parts), names in zip(blocks, named, strict=True)
    ]


def content_parts(blocks: list[tuple[int, tuple[Part, ...]]]) -> frozenset[int]:
    """Parts that hold running text themselves and not only further parts; the page itself is number 0.

    ``blocks`` has the words and parts of each block that may be of the article. Lists, tables and the like belong to the
    text of the part around them, as does a part with a single block: it is a paragraph.
    """
    sizes = Counter(number for _, parts in blocks for number, _ in parts)
    held, direct = Counter(), Counter()
    for words, parts in blocks:
        around = [0, *(number for number, names in parts if names[0] in LAYOUT and sizes[number] > 1)]
        direct[around[-1]] += words
        for number in around:
            held[number] += words
    return frozenset(number for number, words in direct.items() if 2 * words >= held[number])


def wrappers(blocks: list[tuple[int, tuple[Part, ...]]]) -> set[int]:
    """Parts named like something beside the article that in fact wrap it, given each block's words and parts.

    Of the words in the page's article and main elements, or of all words on a page without them, such a part holds most.
    It has an article or main element inside, or leaves next to no text outside itself and other parts beside the
    article. Readers' comments may do so too, but never wrap an article.
    """
    beside = {part: is_beside(part[1]) for _, parts in blocks for part in parts}
    if not any(beside.values()):
        return set()
    places = [[i for i, part in enumerate(parts) if part[1][0] in ARTICLES and not beside[part]] for _, parts in blocks]
    marked = any(places)
    held, around = Counter(), Counter()
    total = free = 0
    for (words, parts), articles in zip(blocks, places, strict=True):
        if marked and not articles:
            continue
        total += words
        free += 0 if any(beside[part] for part in parts) else words
        for i, part in enumerate(parts):
            if beside[part]:
                comments = not COMMENTS.isdisjoint(part[1])
                held[part] += 0 if comments else words
                if articles and i < (articles[0] if comments else articles[-1]):
                    around[part] += words
    return {part[0] for part, words in held.items() if 2 * around[part] > total or 2 * words > total and words > 10 * free}


def is_beside(names: tuple[str, ...]) -> bool:
    """Whether a block lies in a part that is known not to be the article; an article may have its own header."""
    return any(n in BESIDE and not (n == "header" and "article" in names[:i]) or n[:1] == "." and n[1:] in BESIDE_NAMES for i, n in enumerate(names))


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Log-odds of a word being in the article, by the elements and names around it, from pages that mark it."""
    inside, outside = Counter(), Counter()
    for page in pages:
        blocks = text_blocks(page)
        marked = [not is_beside(names) and ("article" in names or "main" in names) for *_, names in blocks]
        if any(marked):
            for (text, _, own, _, names), mark in zip(blocks, marked, strict=True):
                words = text.count(" ") + 1
                for name in {own, *names, ""}:
                    (inside if mark else outside)[name] += words
    base = np.log((inside[""] + 1) / (outside[""] + 1))
    names = {*inside, *outside} - {"", "div"}  # a div alone says nothing: it may hold an article or an advert
    return {n: float(np.log((inside[n] + 1) / (outside[n] + 1)) - base) for n in names}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The best-scoring contiguous run of blocks, without the parts in it that are known not to be the article."""
    blocks = text_blocks(page)
    best, span, total, first = 0.0, (0, 0), 0.0, 0
    begun: frozenset[int] = frozenset()  # content parts around the blocks of the current run
    for i, (text, tags, own, content, names) in enumerate(blocks):
        beside = is_beside(names)
        if beside and ("article" in names or "main" in names or content & begun):
            continue  # an insert does not end the article around it
        odds = -3.0 if beside else 1.0 + sum(weights.get(n, 0.0) for n in {own, *names})
        total += (text.count(" ") + 1) * min(3.0, max(-3.0, odds)) - TAG_COST * tags
        if not beside:
            begun |= content
        if total > best:
            best, span = total, (first, i + 1)
        if total <= 0:
            total, first, begun = 0.0, i + 1, frozenset()
    return "\n".join(text for text, *_, names in blocks[slice(*span)] if not is_beside(names))


def train_weights(pages: DataFrame, most: int = 2000) -> dict[str, float]:
    """Weights from up to ``most`` pages that mark their article, drawn by the hash of their id."""
    marked = pages.select("page_id", text_or_empty("html").alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    return learn_weights([r["html"] for r in marked.orderBy(F.xxhash64("page_id"), "html").limit(most).toLocalIterator()])


def extracted_text(weights: dict[str, float], page: str = "html") -> Column:
    """The main text of the page column; a page without any, or a null one, gives the empty text."""

    @F.pandas_udf("string")
    def extract(many: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in many:
            yield pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(text_or_empty(page))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, main text and its length in code points, for every page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", extracted_text(train_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
