"""Main text of web pages by tag-path ratios.

Every piece of text has a tag path: the elements around it, from the root
down. Text that a template repeats in one role shares a path, so lengths and
punctuation are summed per path. A path of an article is long and punctuated;
paths of menus and notices are short and bare. The two ratios are smoothed
over neighbouring paths, fused with what the elements' names say, and paths
over a threshold mark the page's content. All of it is kept. The text around
it in the same container belongs to it too, so short paragraphs and headings stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only after an equals sign; elsewhere it is a slip.
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg math xmp noembed noframes".split())
SELF_CLOSED = {"svg", "math"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
NEVER_CONTENT = set("head nav footer aside form button select menu dialog object canvas audio video".split())
BOILERPLATE = set(
    """
    ad ads adv banner sponsor sponsored promo promotion popup modal overlay
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs
    aside widget related recommended recommendations teaser
    footer foot copyright legal imprint masthead
    consent gdpr notice notices alert disclaimer paywall subscribe subscription signup login
    comentarios kommentare disqus respond reply replies
    share sharing social follow tags search form complementary contentinfo header
    """.split()
)
# Parts of a page that are never its text, by the first word of a class. Longer words, such as commentary, are others.
REMOVED = re.compile(r"(?:comment|cookie|advert|newsletter)(?:s|list|form|box|area|bar|banner|ising|isements?)?(?![a-z])")
SIDEBAR = "sidebar"
DOUBT = 8
CONTENT = {"article", "main"}
# A start tag here ends these open elements, as their end tags may be left out.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
SCOPES = set("ul ol dl table td th div section article main body html blockquote aside header footer nav form".split())
PUNCTUATION = re.compile(r"[.,;:!?。，、！？…]")


@dataclass(eq=False, slots=True)
class Element:
    """An element around text, with what it takes over from the elements around it.

    ``boilerplate`` is true if one of them is surely no content; ``doubts``
    holds the words in their names that often, but not always, say so. Elements
    with the same names from the root down share a number, ``role``.
    """

    name: str
    parent: Element | None
    role: int
    boilerplate: bool = False
    doubts: frozenset[str] = frozenset()
    article: Element | None = None
    main: Element | None = None
    depth: int = 0

    def content(self) -> Element | None:
        """The outermost article around this, or else the outermost main element."""
        return self.article or self.main


@dataclass
class Block:
    """A run of text between block elements."""

    inside: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def role(self) -> tuple:
        return self.inside.doubts, self.inside.role


def _is_hidden(attributes: list[tuple[str, str]]) -> bool:
    return any(
        name == "hidden" and value != "false"
        or name == "aria-hidden" and value.strip() == "true"
        or name == "style" and NOT_SHOWN.search(value)
        for name, value in attributes
    )


def _attributes(text: str) -> list[tuple[str, str]]:
    return [(name.lower(), "".join(values).lower()) for name, *values in ATTRIBUTE.findall(text)]


def _judged(tag: str, text: str, in_content: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is surely boilerplate, and the words that make it doubtful."""
    if tag in ("html", "body"):
        return False, frozenset()
    sure = tag in NEVER_CONTENT or tag == "header" and not in_content  # an article's own header holds its title
    if sure or not text.strip():
        return sure, frozenset()
    attributes = _attributes(text)
    if _is_hidden(attributes):
        return True, frozenset()
    names = [n for name, value in attributes if name in ("class", "role") for n in value.split()]
    # An id names one place, such as a chapter, so only the whole of it can say what the element is.
    names += [value for name, value in attributes if name == "id" and value.isalpha()]
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    if in_content and (tag == "header" or "header" in words) or tag in CONTENT or words & CONTENT:
        return False, frozenset()
    if any(map(REMOVED.match, names)):
        return True, frozenset()
    # Part of a longer name, as in has-sidebar, a word says something else than alone.
    doubtful = (w for w in words if w in BOILERPLATE or w.startswith(SIDEBAR) or REMOVED.match(w))
    return False, frozenset(w if w in names else f"-{w}" for w in doubtful)


def _tokens(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Each tag with the text before it, and at last the text after all tags; what scripts and the like hold is skipped."""
    at = start = 0
    parts: list[str] = []
    while found := TOKEN.search(html, at):
        parts.append(html[start : found.start()])
        at = start = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in RAW and not found["close"]:
            if not (tag in SELF_CLOSED and found["attributes"].endswith("/")):
                end = _end_of(tag).search(html, at)
                at = start = end.end() if end else len(html)
            continue
        yield "".join(parts), found
        parts = []
    yield "".join(parts) + html[start:], None


@lru_cache
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\b[^>]*>", re.I)


def _inline_ends(tokens: list[tuple[str, re.Match | None]]) -> dict[int, int]:
    """For each inline start tag the place of its end tag."""
    opened: dict[str, list[int]] = {}
    ends = {}
    for i, (_, found) in enumerate(tokens):
        if found and (tag := found["tag"].lower()) in INLINE:
            if not found["close"]:
                opened.setdefault(tag, []).append(i)
            elif opened.get(tag):
                ends[opened[tag].pop()] = i
    return ends


def blocks_of(html: str) -> tuple[list[Block], list[Element]]:
    """The page's text in order, split at block elements, with character references decoded; and all elements."""
    root = Element("", None, 0)
    elements, stack, opened = [root], [root], Counter()
    roles: dict[tuple[int, str], int] = {}
    blocks: list[Block] = []
    current: Block | None = None
    links = skipped = 0
    tokens = list(_tokens(html))
    inline_ends = _inline_ends(tokens)

    def add(raw: str) -> None:
        nonlocal current
        if not raw:
            return
        if current is None:
            current = Block(stack[-1])
            blocks.append(current)
        text = unescape(raw)
        current.parts.append(text)
        if links:
            current.linked += len(text.strip())

    def close(k: int) -> None:
        opened.subtract(e.name for e in stack[k:])
        del stack[k:]

    for i, (text, found) in enumerate(tokens):
        if i <= skipped and skipped:
            continue
        add(text)
        if not found:
            break
        tag, inside = found["tag"].lower(), stack[-1]
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if found["close"] else 1
            elif i in inline_ends and found["attributes"].strip():
                if inside.content():
                    left_out = _is_hidden(_attributes(found["attributes"]))
                else:
                    left_out = any(_judged(tag, found["attributes"], False))
                if left_out:
                    skipped = inline_ends[i]
            continue
        current, links = None, 0
        if found["close"]:
            if opened[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == tag))
        elif tag not in VOID:
            if inside.name == "p":
                close(len(stack) - 1)
            if ended := CLOSES.get(tag):
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].name in ended:
                        close(k)
                        break
                    if stack[k].name in SCOPES:
                        break
            inside = stack[-1]
            boilerplate, doubts = _judged(tag, found["attributes"], inside.content() is not None)
            role = roles.setdefault((inside.role, tag), len(roles) + 1)
            element = Element(
                tag, inside, role, inside.boilerplate or boilerplate, inside.doubts | doubts, inside.article, inside.main, len(stack)
            )
            if tag == "article":
                element.article = element.article or element
            elif tag == "main":
                element.main = element.main or element
            stack.append(element)
            elements.append(element)
            opened[tag] += 1
    return [b for b in blocks if b.text()], elements


def path_scores(blocks: list[Block]) -> dict[tuple, float]:
    """For each role of blocks, the fused and smoothed ratios of text and punctuation, lower for each doubt."""
    totals: dict[tuple, list[float]] = {}
    elements: dict[tuple, Element] = {}
    for block in blocks:
        text = block.text()
        elements.setdefault(block.role(), block.inside)
        total = totals.setdefault(block.role(), [0, 0, 0])
        total[0] += 1
        total[1] += max(0, len(text) - block.linked)
        total[2] += len(PUNCTUATION.findall(text)) if not block.linked else 0
    paths = list(totals)  # in page order
    ratios = [(length / n, marks / n) for n, length, marks in totals.values()]
    around = [(doubts, elements[doubts, role].parent and elements[doubts, role].parent.role) for doubts, role in paths]
    scores = {}
    for i, path in enumerate(paths):
        near = [ratios[k] for k in range(max(0, i - 1), min(len(paths), i + 2)) if around[k] == around[i]]
        length, marks = (sum(r[k] for r in near) / len(near) for k in (0, 1))
        scores[path] = length * (1 + marks) * (4 if elements[path].content() else 1) / DOUBT ** len(path[0])
    return scores


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for null and for pages without text.

    White space inside a block becomes one space. Nothing is cut.
    """
    blocks, elements = blocks_of(html or "")
    blocks = [b for b in blocks if not b.inside.boilerplate]
    if not blocks:
        return ""
    scores = path_scores(blocks)
    threshold = max(scores.values()) / 4
    chosen = [b for b in blocks if scores[b.role()] >= threshold]
    if any(b.inside.content() for b in chosen):
        chosen = [b for b in chosen if b.inside.content() or not b.inside.doubts]
    kept = set(map(id, chosen))
    contained = _containers(chosen)
    for element in elements:  # parents come first
        if element.parent in contained:
            contained.add(element)
    cleared = frozenset().union(*(b.inside.doubts for b in chosen))

    def belongs(block: Block) -> bool:
        return id(block) in kept or block.inside in contained and block.inside.doubts <= cleared

    return "\n".join(b.text() for b in blocks if belongs(b) and not _is_menu(b))


def _containers(chosen: list[Block]) -> set[Element]:
    """Every article, or else main element, with chosen text; without any, the innermost element around all of it."""
    if found := {content for b in chosen if (content := b.inside.content())}:
        return found
    first, last = chosen[0].inside, chosen[-1].inside
    while first is not last:
        if first.depth >= last.depth:
            first = first.parent
        else:
            last = last.parent
    return {first}


def _is_menu(block: Block) -> bool:
    """A list entry or table cell outside any article that is nothing but links."""
    if block.inside.content() or block.linked < len(block.text()):
        return False
    near = (block.inside, block.inside.parent)
    return any(element and element.name in ("li", "td") for element in near)


def main_text_of(html: Column | str) -> Column:
    """``main_text`` as a column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract.asNondeterministic()(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text_of("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
