"""Main text of web pages by tag-path ratios.

Blocks of text that share a path of tags from the root are judged together:
article paragraphs hold much text and punctuation per block, menus and notices
little.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns

#: Markup between texts: comments, declarations and tags, also one cut off by the end of the page.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
                       | <(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.X | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never shown as text.
HIDDEN = {"script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "textarea", "title", "head"}
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements that by their meaning lie outside an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "label", "fieldset", "address"}
#: Those of them that can't hold an article.
CONTROLS = {"menu", "button", "select", "label"}
#: Markup inside a line of text: it takes no part in paths and doesn't end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in an element's class, id or role that mark it as something beside the article.
BESIDE = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "contentinfo", "cookie",
          "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
          "promo", "promoted", "related", "reply", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
          "toolbar", "widget"}
_CLOSES_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                     "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                 "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")


class Block(NamedTuple):
    path: int    # number of its tag path
    parent: int  # that of the path one step shorter
    part: str    # "article" or "main" if it lies in one, else empty
    text: str
    linked: int  # characters within links


class Element(NamedTuple):
    tag: str
    path: int
    part: str
    hidden: bool
    aside: int   # number of the innermost aside around, or -1


def text_blocks(page: str) -> list[Block]:
    """The shown blocks of text outside asides, each with the path of its block elements."""
    blocks: list[tuple[Block, int]] = []
    root = Element("", 0, "", False, -1)
    stack: list[Element] = []
    paths: dict[tuple[int, str], int] = {}
    asides: list[int] = []  # the aside around each aside
    open_: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        inner = stack[-1] if stack else root
        if text and not inner.hidden:
            blocks.append((Block(inner.path, stack[-2].path if len(stack) > 1 else 0, inner.part, text, linked), inner.aside))
        parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies in between."""
        if not any(open_[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in tags:
                finish()
                open_.subtract(element.tag for element in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    at, end = 0, len(page)
    while at < end:
        markup = _MARKUP.search(page, at)
        stop = markup.start() if markup else end
        if stop > at:
            parts.append(page[at:stop])
            linked += (stop - at) * (links > 0)
        if not markup:
            break
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if markup["close"] else 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if markup["close"]:
            close({tag}, set())
            links = 0
            continue
        if tag in _RAW:
            over = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            finish()
            at = over.end() if over else end
            continue
        if tag in _CLOSES_PARAGRAPH:
            close({"p"}, {"article", "section", "div", "td", "th", "li", "body", "blockquote"})
        elif tag in _SELF_CLOSING:
            close(_SELF_CLOSING[tag], {"ul", "ol", "dl", "table", "select"})
        finish()
        if tag in VOID:
            continue
        names = [n for m in _NAMES.finditer(markup["attributes"]) for n in " ".join(filter(None, m.groups())).lower().split()]
        beside = any(BESIDE.intersection(re.split(r"[-_]+", n)) for n in names) and tag not in ("html", "body", "main", "article")
        around = stack[-1] if stack else root
        # The header of an article is part of it, that of the page isn't.
        header = tag == "header" and not around.part
        aside = around.aside
        if tag in ASIDE or header or beside:
            asides.append(aside)
            aside = len(asides) - 1
        path = paths.setdefault((around.path, ".".join([tag, *names[:1]])), len(paths) + 1)
        part = tag if tag == "article" or tag == "main" and not around.part else around.part
        stack.append(Element(tag, path, part, around.hidden or tag in HIDDEN or tag in CONTROLS, aside))
        open_[tag] += 1
    finish()
    return _without_asides(blocks, asides)


def _without_asides(found: list[tuple[Block, int]], around: list[int]) -> list[Block]:
    """The blocks outside asides. An aside that is wrapped around the article is none.

    It is one that holds the page's article or main part, or most of its
    unlinked text, and has a path that scores higher than all outside of asides.
    """
    size = lambda blocks: sum(len(b.text) - min(b.linked, len(b.text)) for b in blocks)
    best = lambda blocks: max(path_scores(blocks).values(), default=0)
    most = size([b for b, _ in found]) / 2
    wrappers: set[int] = set()
    while True:
        kept: list[Block] = []
        asides: dict[int, list[Block]] = {}
        # The outermost aside around each that is no wrapper; an aside's number is above those around it. The last entry is for none.
        outer = [-1] * (len(around) + 1)
        for a, over in enumerate(around):
            outer[a] = outer[over] if outer[over] >= 0 else -1 if a in wrappers else a
        for block, aside in found:
            (kept if outer[aside] < 0 else asides.setdefault(outer[aside], [])).append(block)
        marked = any(b.part for b in kept)
        may = [a for a, blocks in asides.items() if size(blocks) > most or not marked and any(b.part for b in blocks)]
        wrapper = max(may, key=lambda a: best(asides[a]), default=None)
        if wrapper is None or best(asides[wrapper]) <= best(kept):
            return kept
        wrappers.add(wrapper)


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """How much a tag path looks like running text.

    The ratio of unlinked characters per block is fused with that of
    punctuation marks per block. Both are smoothed with those of the blocks that
    hang from the same parent, so that headings and short lines go with the
    paragraphs around them.
    """
    sums: dict[tuple[str, int], list[float]] = {}
    for b in blocks:
        values = len(b.text) - min(b.linked, len(b.text)), len(_PUNCTUATION.findall(b.text)), 1
        for key in (("own", b.path), ("near", b.parent)):
            total = sums.setdefault(key, [0, 0, 0])
            for i, v in enumerate(values):
                total[i] += v
    scores = {}
    for path, parent in {(b.path, b.parent) for b in blocks}:
        own, near = sums["own", path], sums["near", parent]
        text, marks = ((own[i] / own[2] + near[i] / near[2]) / 2 for i in (0, 1))
        scores[path] = math.sqrt(text * (1 + marks))
    return scores


def main_text(page: str | None, share: float = 0.1) -> str:
    """The page's article, its blocks joined in order.

    If the page marks an article, or else a main part, that holds text, it is all of that:
    headlines, lists, tables, captions and code too. Otherwise it is the blocks whose path
    scores at least ``share`` of the page's best path.
    """
    blocks = text_blocks(page or "")
    for part in ("article", "main"):
        if marked := [b.text for b in blocks if b.part == part]:
            return " ".join(marked)
    scores = path_scores(blocks)
    least = share * max(scores.values(), default=0)
    return " ".join(b.text for b in blocks if scores[b.path] >= least)


def extract_text(pages: DataFrame, markup: str = "html", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its characters.

    Character references are decoded and white space within a block is one
    space. A null or empty page, or one without text, gives an empty text.
    """

    def start():
        def extract(pages_: pa.Array):
            texts = [main_text(p) for p in pages_.to_pylist()]
            return texts, list(map(len, texts))

        return extract

    return append_columns(pages, markup, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], start, drop)
