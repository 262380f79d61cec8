"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of block tags above it.  Per path, text length and punctuation are
added up over the page.  Paths with much text and punctuation per block hold the article; the values of a path are
smoothed with those of its siblings, and of a heading with all that stands below the same parent.  Last, a block follows
the best path of the article that it stands in, so headings, lists, tables and one-line paragraphs stay with long ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Least value of a path, as a share of the best one.
THRESHOLD = 0.1

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"""
    r"""(?P<attributes>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HEADING = re.compile("h[1-6]")
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")

# Elements whose content is not text of the page.
_RAW = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "math", "object", "select"}
# Elements that stand beside an article, and words in classes and ids that say the same of any element.
_BESIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"}
_BESIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "cookie", "cookies", "consent", "disclaimer", "footer", "form", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "meter", "picture", "q", "ruby", "rt", "rp", "s", "samp", "small", "source", "span",
    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "track"}
# Elements that hold an article's text, and those that are part of the text around them.
_ARTICLE = {"article", "main"}
_FLOW = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "section", "blockquote", "pre", "figure", "figcaption", "details",
    "summary", "address", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th",
}
# Elements that end where the next of their kind begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Beside(NamedTuple):
    """An open element that stands beside the article by its tag or names, or an article within one."""

    #: The next one further up; the page itself is the first in the list.
    above: int
    #: Whether it stands beside the article for certain.
    certain: bool
    #: An article may lie in any element; those above it then count by the text that they hold.
    article: bool = False


class _Element(NamedTuple):
    """An open element."""

    tag: str
    #: Numbers of its path and of the innermost element beside the article.
    path: int = 0
    beside: int = 0
    #: The element whose text this one is part of, and its tag.
    home: tuple[int, str] = (0, "")


class _Block(NamedTuple):
    path: int
    text: str
    linked: int
    """Characters within links."""
    beside: int
    home: tuple[int, str]


class _Paths:
    """The tag paths of a page by number; a path comes after the one above it."""

    def __init__(self) -> None:
        self.above, self.tags = [0], [""]
        self.known: dict[tuple[int, str], int] = {}

    def below(self, path: int, tag: str) -> int:
        number = self.known.setdefault((path, tag), len(self.tags))
        if number == len(self.tags):
            self.above.append(path)
            self.tags.append(tag)
        return number


def _named_beside(attributes: str) -> set[str]:
    """Words in an element's names that say that it stands beside the article."""
    return {w for x in _NAMES.findall(attributes) for w in re.findall("[a-z]+", "".join(x).lower())} & _BESIDE_NAMES


def _opened(tag: str, attributes: str, above: _Element, place: int, path: int, besides: list[_Beside]) -> _Element:
    """The element that opens at ``place`` in the page."""
    if tag in _ARTICLE:
        besides.append(_Beside(above.beside, False, article=True))
        return _Element(tag, path, len(besides) - 1, (place, tag))
    within = above.home[1] in _ARTICLE
    home = above.home if within or tag in _FLOW else (place, tag)
    own = {"header"} if within else set()  # the article's own
    certain = tag in _BESIDE - own and tag != "form"
    named = attributes and tag not in ("html", "body") and _named_beside(attributes) - own
    if certain or tag == "form" or named:
        besides.append(_Beside(above.beside, certain))
        return _Element(tag, path, len(besides) - 1, home)
    return _Element(tag, path, above.beside, home)


def _without_beside(blocks: list[_Block], besides: list[_Beside], any_article: bool) -> list[_Block]:
    """The blocks that don't stand beside the article.

    An element that seems to stand beside it but holds most of the page's text is a wrapper.  Text of articles alone
    counts if the page has any (``any_article``), and blocks count by the square of their length, so many short lines don't outweigh an
    article.
    """
    surely = [False]
    for one in besides[1:]:
        surely.append(not one.article and (one.certain or surely[one.above]))
    held, total = [0] * len(besides), 0
    for block in blocks:
        if (not any_article or block.home[1] in _ARTICLE) and not surely[block.beside]:
            weight = max(0, len(block.text) - block.linked) ** 2
            total += weight
            held[block.beside] += weight
    for k in range(len(besides) - 1, 0, -1):
        held[besides[k].above] += held[k]
    # Whether all elements from one up are wrappers, and whether they are if those for certain can be, too.
    wrappers, possible = [True], [True]
    for one, weight in zip(besides[1:], held[1:]):
        possible.append(possible[one.above] and (one.article or 2 * weight > total))
        wrappers.append(possible[-1] if one.article else wrappers[one.above] and possible[-1] and not one.certain)
    return [block for block in blocks if wrappers[block.beside]]


def _after_end_tag(html: str, tag: str, at: int) -> int:
    """The place behind the next end tag of ``tag``, or the end of the page."""
    found = re.compile(rf"</{re.escape(tag)}\b", re.IGNORECASE).search(html, at)
    return html.find(">", found.end()) + 1 or len(html) if found else len(html)


def _blocks(html: str) -> tuple[list[_Block], _Paths]:
    """The blocks of text of a page, without those beside the article, and their paths."""
    blocks, stack, paths, besides = [], [_Element("")], _Paths(), [_Beside(0, False)]
    # Where the open elements of each tag are in the stack.
    places: dict[str, list[int]] = defaultdict(list)
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    any_article = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(_Block(stack[-1].path, text, linked, stack[-1].beside, stack[-1].home))
        pieces.clear()
        linked = 0

    def text_until(end: int) -> None:
        nonlocal linked
        pieces.append(html[at:end])
        linked += (end - at) * in_link

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop().tag].pop()

    while found := _MARKUP.search(html, at):
        text_until(found.start())
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in _RAW and not found["end"]:
            at = _after_end_tag(html, tag, at)
        elif tag in _INLINE:
            if tag == "a":
                in_link = not found["end"]
            if tag == "br":
                pieces.append(" ")
        elif tag:
            end_block()
            if found["end"]:
                if places[tag]:
                    close(places[tag][-1])
            else:
                if stack[-1].tag == "p" or stack[-1].tag in _SIBLINGS.get(tag, ()):
                    close(len(stack) - 1)
                any_article |= tag in _ARTICLE
                if tag not in _VOID:
                    places[tag].append(len(stack))
                    path = paths.below(stack[-1].path, tag)
                    stack.append(_opened(tag, found["attributes"], stack[-1], at, path, besides))
            in_link = False
    text_until(len(html))
    end_block()
    return _without_beside(blocks, besides, any_article), paths


def _path_values(blocks: list[_Block], paths: _Paths) -> list[float]:
    """The text and punctuation per block of each path, or of what is beside it if that is more.

    Headings are short, so they are compared with all that stands below the same parent.
    """
    own, beside, below = ([[0, 0, 0] for _ in paths.tags] for _ in range(3))
    for block in blocks:
        marks = len(_PUNCTUATION.findall(block.text)) if block.linked < len(block.text) else 0
        for k, value in enumerate((1, max(0, len(block.text) - block.linked), marks)):
            own[block.path][k] += value
    for path in range(len(own) - 1, 0, -1):
        above = paths.above[path]
        for k in range(3):
            beside[above][k] += own[path][k]
            below[above][k] += own[path][k] + below[path][k]

    def ratio(total: list[int]) -> float:
        n, chars, marks = total
        return chars / n * (1 + marks / n) if n else 0.0

    values = [ratio(own[0])]
    for path in range(1, len(own)):
        around = below if _HEADING.fullmatch(paths.tags[path]) else beside
        values.append(max(ratio(own[path]), ratio(around[paths.above[path]])) if own[path][0] else 0.0)
    return values


def main_text(html: str) -> str:
    """The blocks of the article, in page order, with an empty line between them."""
    blocks, paths = _blocks(html)
    fused = _path_values(blocks, paths)
    least = THRESHOLD * max(fused)
    best: dict[tuple[int, str], float] = defaultdict(float)
    for block in blocks:
        best[block.home] = max(best[block.home], fused[block.path])

    def value(block: _Block) -> float:
        # Outside an article element, a block of links alone may be a menu.
        follows = block.linked < len(block.text) or block.home[1] == "article"
        return best[block.home] if follows else fused[block.path]

    return "\n\n".join([block.text for block in blocks if value(block) >= least and value(block) > 0])


def main_text_of(html: Column | str) -> Column:
    """The main text of a page's HTML; empty for null, for empty pages and for pages without text of their own."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's main text and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text_of("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
