"""Main text of web pages, found by the ratio of text to nodes on each tag path.

Articles hold much text and punctuation under few tag paths (``body/article/p``);
menus, lists of links and notices hold little under many. Each root-to-leaf path
gets its text and its punctuation per node; both are smoothed along the page,
multiplied, and the nodes above the page's threshold mark where the article is.
The smallest element that holds nearly all of their text is the article's core: its
blocks are all kept, short ones too, and so are the marked blocks elsewhere and the
headings and text beside them, except parts that say they are something
else, such as a form, an advert or the readers' comments. What an element's name
says does not count where it holds most of the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.llm.scratch import with_small_batches

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that end when one of the second kind begins beside them.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are never part of an article.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog"}
# Words in a class, id or role of elements that are not part of an article unless they hold most of it.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that say nothing in the name of such an element. Inside an article a name counts only if
# all its words are of these two kinds: "share-buttons" is no text of it, "share-price" may be.
PLAIN_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "inner", "item", "items", "left", "link", "links", "list", "main", "outer",
    "page", "panel", "post", "posts", "right", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
# Whole names of footers that hold none of these words.
FOOTER_NAMES = {"site-info", "colophon", "copyright"}
# Readers' comments can be longer than the article they are about.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
ARTICLE_TAGS = {"article", "main"}
# Elements that are part of an article when they stand beside its text.
TEXT_TAGS = HEADINGS | {"p", "pre", "blockquote", "figure", "table", "ul", "ol", "dl"}
# Share of the marked text that the article's element must hold.
HELD = 0.8


Element = tuple[int, str]
# The open elements from the root, the text, and whether most of it is links.
Block = tuple[tuple[Element, ...], str, bool]


def _aside_words(tag: str, attributes: str, path: list[Element]) -> set[str]:
    """The words by which an element says that it is not part of an article."""
    if tag in ARTICLE_TAGS or tag == "body":
        return set()
    found = {"form"} if tag == "form" else set()
    for kind, *value in NAMES.findall(attributes) if "=" in attributes else ():
        names = "".join(value)
        words = {w.lower() for w in WORDS.findall(names)}
        # The id of a heading, or of a section in an article, is the target of links and tells its subject.
        if kind.lower() == "id" and (tag in HEADINGS or tag in INLINE or tag == "section" and _in_article(path) and not words <= COMMENT_WORDS):
            continue
        if _in_article(path):
            words = {w for name in names.split() if (of := {w.lower() for w in WORDS.findall(name)}) <= ASIDE_WORDS | PLAIN_WORDS for w in of}
        found |= words & ASIDE_WORDS
        if not FOOTER_NAMES.isdisjoint(names.lower().split()):
            found.add("footer")
    return found


def _in_article(path: list[Element]) -> bool:
    return any(tag in ARTICLE_TAGS for _, tag in path)


def text_blocks(html: str) -> tuple[list[Block], dict[Element, set[str]]]:
    """The page's non-empty blocks, and the elements named like asides.

    What lies in ASIDE_TAGS, or in a part of a line that is named like an aside, is left out.
    """
    blocks, path, parts, named = [], [], [], {}
    number, aside, at, linked = 0, None, 0, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((tuple(e for e in path if e[1] not in INLINE), text, 2 * linked > len(text)))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if aside is None and m.start() > at:
            parts.append(html[at : m.start()])
            if any(tag == "a" for _, tag in path[-3:]):
                linked += m.start() - at
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag not in INLINE:
            close()
        if tag == "hr":
            continue
        if m["end"]:
            place = next((i for i in range(len(path) - 1, -1, -1) if path[i][1] == tag), None)
        else:
            place = None
            for i in range(len(path) - 1, -1, -1):
                ends = ENDED_BY.get(path[i][1], ())
                if (tag not in INLINE) if ends is None else tag in ends:
                    place = i
                    break
                if path[i][1] not in INLINE:
                    break
        if place is not None:
            del path[place:]
            if aside is not None and len(path) <= aside:
                aside = None
        if not m["end"] and not m["attributes"].endswith("/"):
            number += 1
            if aside is None:
                words = _aside_words(tag, m["attributes"], path)
                if tag == "header" and not _in_article(path):
                    words = words | {"header"}
                if tag in ASIDE_TAGS or words and tag in INLINE:
                    aside = len(path)
                elif words:
                    named[number, tag] = words
            path.append((number, tag))
    if aside is None:
        parts.append(html[at:])
    close()
    return blocks, named


def _marked(blocks: list, texts: list[str]) -> np.ndarray:
    """Which blocks lie on tag paths with much text and punctuation per node."""
    names = ["/".join(tag for _, tag in path) for path, *_ in blocks]
    _, of = np.unique(names, return_inverse=True)
    nodes = np.bincount(of)
    size = np.array([len(t) for t in texts], float)
    points = np.array([len(PUNCTUATION.findall(t)) + 1 for t in texts], float)
    scores = np.ones(len(blocks))
    for values in (size, points):
        ratio = (np.bincount(of, values) / nodes)[of]
        scores *= np.convolve(np.pad(ratio, 1, "edge"), [0.25, 0.5, 0.25], "valid")
    return scores >= min(scores.std(), scores.max())


def _asides(blocks: list[Block], named: dict[Element, set[str]]) -> set[Element]:
    """Those of the elements named like asides that do not hold most of the article's marked text."""
    spans: dict[Element, list[int]] = {}
    for i, (path, *_) in enumerate(blocks):
        for element in path:
            spans.setdefault(element, [i, i])[1] = i + 1
    texts = [text for _, text, _ in blocks]
    size = np.array([len(t) for t in texts])
    above = lambda element: [e for e in blocks[spans[element][0]][0] if e < element and e in named]
    # Articles in comments and among related links are more deeply nested in such elements than the page's own.
    known = [e for e in spans if e[1] == "main"] or [e for e in spans if e[1] == "article"]
    rank = lambda e: (sum(not COMMENT_WORDS.isdisjoint(named[a]) for a in above(e)), len(above(e)), -size[slice(*spans[e])].sum())
    inside = slice(*spans[min(known, key=rank)]) if known else slice(None)
    weight = np.zeros(len(blocks), int)
    weight[inside] = (size * _marked(blocks, texts))[inside]
    if not weight.any():
        weight[inside] = size[inside]

    asides, replies = set(), set()
    for comments in (True, False):
        total = np.r_[0, np.cumsum(weight)]
        for element in sorted(e for e in named if e in spans and comments != COMMENT_WORDS.isdisjoint(named[e])):
            start, end = spans[element]
            held = total[end] - total[start]
            if held < total[-1] if comments else 2 * held <= total[-1]:
                asides.add(element)
                if comments:
                    replies.add(element)
                    weight[start:end] = 0
    # Where every part of the article is named so, as in pages made of widgets, the names tell nothing.
    return asides if any(w and asides.isdisjoint(path) for w, (path, *_) in zip(weight, blocks)) else replies


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if there is none."""
    blocks, named = text_blocks(html or "")
    headers = {element for element, words in named.items() if "header" in words}
    titles = [block for block in blocks if _is_heading(block) and not headers.isdisjoint(block[0])]
    if named and blocks:
        asides = _asides(blocks, named)
        blocks = [block for block in blocks if asides.isdisjoint(block[0])]
    if not blocks:
        return ""
    chosen = _chosen(blocks)
    if not any(map(_is_heading, chosen)):
        chosen = _titles(titles, headers, chosen) + chosen
    return "\n".join(text for _, text, _ in chosen)


def _is_heading(block: Block) -> bool:
    return any(tag in HEADINGS for _, tag in block[0])


def _titles(titles: list[Block], headers: set[Element], chosen: list[Block]) -> list[Block]:
    """The headings of the nearest header that stands beside the article in an element smaller than the page."""
    beside = {}
    for title in titles:
        place = next(i for i, element in enumerate(title[0]) if element in headers)
        around = title[0][place - 1] if place else None
        if not title[2] and around and around[1] not in ("body", "html") and title not in chosen and all(around in path for path, *_ in chosen):
            beside.setdefault(around, []).append(title)
    return beside[max(beside)] if beside else []


def _chosen(blocks: list[Block]) -> list[Block]:
    """The article's blocks, of those that are no asides."""
    texts = [text for _, text, _ in blocks]
    marked = _marked(blocks, texts)
    held: dict[Element, int] = {}
    for path, text, _ in (blocks[i] for i in np.flatnonzero(marked)):
        for element in path:
            held[element] = held.get(element, 0) + len(text)
    total = sum(len(texts[i]) for i in np.flatnonzero(marked))
    # Elements are numbered in page order, so the last one that holds enough is the innermost.
    article = max((e for e, n in held.items() if e[1] in ARTICLE_TAGS and n >= HELD * total), default=None)
    if article is not None:
        inside = [i for i, (path, *_) in enumerate(blocks) if article in path]
        if not any(_is_heading(blocks[i]) for i in inside):
            # The title may stand before the article, in the element around it.
            around = [e for e in blocks[inside[0]][0] if e < article and e[1] in ARTICLE_TAGS]
            inside = [i for i in range(inside[0]) if around and around[-1] in blocks[i][0] and not blocks[i][2]] + inside
        return [blocks[i] for i in inside]
    core = max((e for e, n in held.items() if n >= HELD * total and e[1] not in ("p", "li", "td")), default=None)
    return blocks if core is None else [blocks[i] for i in _with_neighbours(blocks, marked, core)]


def _with_neighbours(blocks: list[Block], marked: np.ndarray, core: Element) -> list[int]:
    """The blocks in ``core``, all marked ones, and the headings and text beside them."""
    inside = [i for i, (path, *_) in enumerate(blocks) if core in path]
    way = blocks[inside[0]][0]
    way = way[: way.index(core)]
    # How many of the elements around the core each block shares with it.
    shared = [next((k for k, (a, b) in enumerate(zip(way, path)) if a != b), min(len(way), len(path))) for path, *_ in blocks]
    chosen = set(inside) | set(np.flatnonzero(marked).tolist())
    branch = [path[k] if k < len(path) else None for k, (path, *_) in zip(shared, blocks)]
    alive = {branch[i] for i in chosen}
    beside = [i for i, b in enumerate(branch) if i not in chosen and not blocks[i][2] and (b is None or b in alive or b[1] in TEXT_TAGS)]
    # Up to the smallest element that holds all marked blocks, and on to the first one around it with text beside it.
    whole = min(shared[i] for i in chosen)
    around = whole if whole == len(way) else whole - 1
    least = max((shared[i] for i in beside if shared[i] <= around), default=whole)
    chosen.update(i for i in beside if shared[i] >= least)
    titles = [i for i in beside if any(tag in HEADINGS for _, tag in blocks[i][0])]
    if titles and not any(tag in HEADINGS for i in chosen for _, tag in blocks[i][0]):
        # The title stands farther out.
        nearest = max(shared[i] for i in titles)
        chosen.update(i for i in titles if shared[i] == nearest)
    return sorted(chosen)


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of its ``html``, and ``n_chars``, in place of any such columns.

    Null, empty and tag-only html gives an empty text. Repeated rows give equal
    results.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(html) for html in pages], dtype=object)

    return with_small_batches(pages).drop("text", "n_chars").withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("bigint"))
