"""The main text of web pages.

A page is cut into flat text blocks.  Each is described by its number of words and its share
of linked words, by those of the blocks before and after it, and by what encloses it.  A
small decision tree says which blocks belong to the main text.  It is trained on the blocks
of a few labelled pages in ``page_samples``.

Class names and ids are only a hint, since "has-sidebar" or "header-fixed" may well name the
element around the article.  So the tree doesn't see the names, but how much of the page lies
in the nearest element named like a part of the page's shell, and whether the headline does.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.page_samples import PAGES

# Quantifiers never give back what they matched, and a tag without its ">" is matched up to the
# next "<" outside quoted values, so broken markup takes time in proportion to its length.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)"
    r"(?P<attributes>(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s<>]*+))*+)(?:>|(?=<)|\Z)"
    r"|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_PLAIN_TAG = re.compile(r"</?[a-zA-Z][^<>]*+>")
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_LABEL = re.compile(r"\bdata-main\b")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SHELL_TAGS = frozenset("nav header footer aside form button dialog menu figcaption".split())
_TEXT_TAGS = frozenset("article main".split())
# Enclosing elements that a missing end tag doesn't leave open for the rest of the page.
_LOOSE = frozenset("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())
_SHELL_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas-)(?<!\bwith-)(?<!\bno-)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|header"
    r"|login|menu|meta|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing"
    r"|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TEXT_NAMES = re.compile(r"(?:^|\s)(?:article|content|entry|main|post|story)(?:$|\s)", re.IGNORECASE)


@dataclass
class Area:
    """An element named like a part of the page's shell, with the one around it."""

    outer: Area | None
    words: int = 0
    headline: bool = False


@dataclass(frozen=True)
class Place:
    """What encloses some text: its innermost block element, and whether that lies in one of the
    page's shell tags, in an article, in a named area, or in an element labelled as main text."""

    tag: str = ""
    shell: bool = False
    article: bool = False
    area: Area | None = None
    label: bool = False


@dataclass
class Block:
    """One run of text without a block-level tag inside."""

    text: str
    words: int
    linked: int
    heading: bool
    place: Place


def text_blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order: references decoded, white space turned into one space."""
    page = page or ""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    areas: list[Area] = []
    around, still_open = [Place()], Counter()
    links, at, tag = 0, 0, ""

    def close_block() -> None:
        text = "".join([part for part, _ in parts])
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            linked = sum(len(part.split()) for part, link in parts if link)
            block = Block(text, text.count(" ") + 1, linked, tag in ("h1", "h2", "h3"), around[-1])
            blocks.append(block)
            if block.place.area:
                block.place.area.words += block.words
                block.place.area.headline |= tag == "h1"
        parts.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append((page[at : token.start()], links > 0))
        if token["tag"] and not token[0].endswith(">"):
            if token.end() == len(page):
                at = token.start()
                break
            # No tag after all: its text stays, without the tags that seemed to be quoted.
            parts.append((_PLAIN_TAG.sub(" ", token[0]), links > 0))
            at = token.end()
            continue
        at = token.end()
        name = (token["tag"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append((" ", False))
            elif name == "a":
                links = max(0, links + (-1 if token["close"] else 1))
            continue
        close_block()
        links, tag = 0, "" if token["close"] else name
        if token["close"]:
            closed = not still_open[name]  # a stray end tag closes nothing
            while not closed:
                ended = around.pop().tag
                still_open[ended] -= 1
                closed = ended == name
        elif name not in _EMPTY:
            if name in _LOOSE and around[-1].tag in _LOOSE:
                still_open[around.pop().tag] -= 1
            around.append(_enclose(around[-1], name, token["attributes"]))
            still_open[name] += 1
            if around[-1].area is not around[-2].area and around[-1].area:
                areas.append(around[-1].area)
    rest = _PLAIN_TAG.sub(" ", page[at:])
    cut = rest.rfind("<")
    if cut >= 0 and re.match(r"[a-zA-Z/!]", rest[cut + 1 :]):
        rest = rest[:cut]  # a tag that the end of the page cuts off
    parts.append((rest, links > 0))
    close_block()
    for area in reversed(areas):
        if area.outer:
            area.outer.words += area.words
            area.outer.headline |= area.headline
    return blocks


def _enclose(outer: Place, tag: str, attributes: str) -> Place:
    """The place inside a new element."""
    area, label = outer.area, outer.label
    if "=" in attributes or "data-main" in attributes:
        label = label or bool(_LABEL.search(attributes))
        names = " ".join("".join(found) for found in _NAMES.findall(attributes))
        if _TEXT_NAMES.search(names):
            area = None
        elif _SHELL_NAMES.search(names) and tag not in ("body", "html"):
            area = Area(outer.area)
    # A header or a byline inside an article is still not its text, but an article in a page
    # whose outermost element is called "header-fixed" is.
    if tag in _TEXT_TAGS:
        return Place(tag, False, True, None, label)
    return Place(tag, outer.shell or tag in _SHELL_TAGS, outer.article, area, label)


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: words and link share of the block before, itself and the next; whether
    it is a heading, in a shell tag or in an article; and of the nearest area with a shell name
    the share of the page's words (-1 without one) and whether it holds the headline."""
    own = np.array([[b.words, min(1, b.linked / b.words)] for b in blocks], np.float64).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    total = own[:, 0].sum()
    place = np.array(
        [
            [b.heading, b.place.shell, b.place.article]
            + ([a.words / total, a.headline] if (a := b.place.area) else [-1, False])
            for b in blocks
        ],
        np.float64,
    ).reshape(-1, 5)
    return np.concatenate([before, own, after[: len(own)], place], axis=1)[: len(blocks)]


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8, least: int = 1) -> tuple | bool:
    """A decision tree by Gini impurity: ``(feature, threshold, below, above)`` or the answer.

    Every answer rests on at least ``least`` rows."""
    answer = bool(2 * y.sum() >= len(y))
    if depth == 0 or y.all() or not y.any():
        return answer
    best = (len(y) * _gini(y) - 1e-9, None, None)
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, column] < threshold
            if not least <= low.sum() <= len(y) - least:
                continue
            impurity = low.sum() * _gini(y[low]) + (~low).sum() * _gini(y[~low])
            if impurity < best[0]:
                best = (impurity, column, threshold)
    _, column, threshold = best
    if column is None:
        return answer
    low = x[:, column] < threshold
    below, above = (grow_tree(x[side], y[side], depth - 1, least) for side in (low, ~low))
    return column, threshold, below, above


def _gini(y: np.ndarray) -> float:
    share = y.mean()
    return 2 * share * (1 - share)


def classify(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    column, threshold, below, above = tree
    low = x[:, column] < threshold
    out = np.empty(len(x), bool)
    out[low], out[~low] = classify(below, x[low]), classify(above, x[~low])
    return out


@cache
def trained_tree() -> tuple | bool:
    """The tree for the labelled sample pages.

    Each page is also learned without every run of one to three blocks, so that few pages show
    many neighbourhoods and the tree finds rules that hold in all of them.
    """
    pages = [text_blocks(page) for page in PAGES]
    pages += [
        blocks[:at] + blocks[at + size :] for blocks in pages for size in (1, 2, 3) for at in range(len(blocks) - size + 1)
    ]
    labels = np.array([block.place.label for blocks in pages for block in blocks])
    return grow_tree(np.concatenate([features(blocks) for blocks in pages]), labels, least=5)


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; empty if it has none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return "\n".join(block.text for block, keep in zip(blocks, classify(trained_tree(), features(blocks))) if keep)


def extract_text(page: Column) -> Column:
    """:func:`main_text` as a column; null pages count as empty."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(page, F.lit("")))
