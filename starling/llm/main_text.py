"""Main text of web pages by line-block distribution.

Markup is stripped so that each block element gives a line; menus, forms, notices and the like are set aside. Text
lengths are then summed over a sliding window of lines. The text begins where the sum surges and ends where it dives, and
all lines between belong to it. Markup only shapes this curve: the edges of article elements count as empty lines, and
short lines after the dive stay if the block that holds the text holds them too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 80

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is no markup.
_RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp")}
# Elements that never hold main text.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "option", "label", "menu", "dialog", "svg", "canvas", "object"}
# Those of them that some pages wrap around everything.
_WRAPPERS = {"header", "form"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Words in class, id or role that mark such parts on any other element.
_ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "cookie", "cookies", "consent",
                "notice", "notices", "banner", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "header",
                "comment", "comments", "disqus", "share", "sharing", "social", "related", "newsletter", "subscribe", "popup", "modal", "alert",
                "contentinfo", "complementary", "search"}
# Inside an article only these words mark an element, unless the whole name is one of those above: an article may write on search or menus.
_ASIDE_IN_ARTICLE = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "cookie", "cookies", "sidebar", "nav", "navbar",
                     "navigation", "breadcrumb", "breadcrumbs", "comment", "comments", "disqus", "share", "sharing", "social", "related", "newsletter",
                     "subscribe", "popup", "modal"}
# With these words a name tells what stands beside or in an element, as in "with-sidebar".
_BESIDE = {"with", "has", "no", "without"}
_MAIN = {"article", "main"}
# Elements that hold several blocks together.
_HOLDERS = {*_MAIN, "body", "div", "section", "td", "center", "form", "header"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be left out: the open elements that a start tag ends, and those it does not reach beyond.
_LISTS, _CELLS = ("ul", "ol", "menu", "table"), ("table",)
_ENDS = {"li": (("li",), _LISTS), "dt": (("dt", "dd"), ("dl", "table")), "dd": (("dt", "dd"), ("dl", "table")),
         "td": (("td", "th"), _CELLS), "th": (("td", "th"), _CELLS), "tr": (("tr", "td", "th", "caption"), _CELLS),
         **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr", "td", "th", "caption"), _CELLS)),
         "option": (("option",), ("select",)), "optgroup": (("option", "optgroup"), ("select",))}
_ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "form", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul", *_HEADINGS}
_P_SCOPE = ("table", "td", "th", "caption", "button", "object")
_REACHES = {"html", "body", *_MAIN, "table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"}
_IMPLIED = {name: [*([_ENDS[name]] if name in _ENDS else []), *([(("p",), _P_SCOPE)] if name in _ENDS_P else [])] for name in {*_ENDS, *_ENDS_P}}
# Beyond these an end tag of another element does not reach.
_CLOSED_IN = ("td", "th", "caption", *_MAIN)


@dataclass
class Line:
    """A block's text, its characters outside links, and whether it is in an article element or a heading."""
    text: str
    size: int
    inside: bool
    heading: bool


@dataclass
class Part:
    """An element that looks like no main text: its lines, whether an article element holds it, and the article elements opened before it
    and, once ended, in it."""
    start: int
    inside: bool
    articles: int
    never_text: bool
    header: bool
    end: int = 0


def _is_marked(attributes: str, in_article: bool) -> bool:
    names = (re.findall(r"[a-z0-9]+", name) for value in _NAMES.findall(attributes) for name in value.lower().split())
    return any((_ASIDE_IN_ARTICLE if in_article and len(words) > 1 else _ASIDE_NAMES).intersection(words) and not _BESIDE.intersection(words)
               for words in names)


def page_lines(page: str) -> tuple[list[Line], list[Part], list[tuple[int, int]]]:
    """All blocks of a page, the parts that may be set aside, and the first line and the end of each element that holds blocks together."""
    lines: list[Line] = []
    parts: list[Part] = []
    holders: list[tuple[int, int]] = []
    text, links = [], []  # pieces of the open block; those in links again
    stack: list[tuple[str, Part | None, int]] = []  # open elements and their first lines; an empty name for inline ones that ended before blocks in them
    opened = defaultdict(list)  # their places in the stack by name
    at, articles = 0, 0

    def close_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            linked = " ".join(html.unescape("".join(links)).split())
            lines.append(Line(line, len(line) - len(linked), any(opened[n] for n in _MAIN), any(opened[n] for n in _HEADINGS)))
        text.clear()
        links.clear()

    def last(names: tuple[str, ...]) -> int:
        return max((opened[n][-1] for n in names if opened[n]), default=-1)

    def finish(part: Part | None, by_tag: bool) -> None:
        if part:
            close_block()
            part.end, part.articles = len(lines), articles - part.articles
            part.never_text &= by_tag

    def close_from(place: int, by_tag: bool = False) -> None:
        """Ends the element at a place of the stack and all in it."""
        close_block()
        while len(stack) > place:
            name, part, start = stack[-1]
            finish(part, by_tag and len(stack) == place + 1)
            stack.pop()
            if name in _HOLDERS and start < len(lines):
                holders.append((start, len(lines)))
            if name:
                opened[name].pop()

    while True:
        token = _TOKEN.search(page, at)
        piece = page[at:token.start() if token else len(page)]
        text.append(piece)
        if opened["a"]:
            links.append(piece)
        if not token:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if name in _RAW:
            if not token[1]:
                end = _RAW[name].search(page, at)
                at = end.end() if end else len(page)
        elif name == "br":
            text.append(" ")
        elif token[1]:
            place = last((name,))
            if name not in _INLINE:
                close_block()
                if place > (-1 if name in _REACHES else last(_CLOSED_IN)):
                    close_from(place, True)
            elif place >= 0:
                finish(stack[place][1], True)
                stack[place] = ("", None, len(lines))
                opened[name].pop()
        else:
            if name not in _INLINE:
                close_block()
            for ended, scope in _IMPLIED.get(name, ()):
                beyond = last(scope)
                places = [opened[n][-1] for n in ended if opened[n] and opened[n][-1] > beyond]
                if places:
                    close_from(min(places))
            if name in _VOID:
                continue
            marked = bool(token[3]) and name not in ("html", "body", "main") and _is_marked(token[3], any(opened[n] for n in _MAIN))
            part = None
            if name in _MAIN and not (marked and articles):  # a marked one after the first is a comment or the like
                articles += 1
            elif marked or name in _ASIDE:
                close_block()
                part = Part(len(lines), any(opened[n] for n in _MAIN), articles, name in _ASIDE and name not in _WRAPPERS,
                            name == "header" or "header" in token[3].lower())
                parts.append(part)
            elif name == "a" and "href" not in token[3].lower():
                continue
            stack.append((name, part, len(lines)))
            opened[name].append(len(stack) - 1)
    close_from(0)
    return lines, parts, holders


def _text_lines(lines: list[Line], parts: list[Part]) -> np.ndarray:
    """Places of the lines outside parts that are set aside.

    A part stays if it holds an article element or most of the page's text; the latter does not count beside an article
    element, which a long advert may exceed. A menu, footer or the like with an end tag of its own stays only if it
    holds both. An article's own header stays if it holds a heading.
    """
    sizes = np.array([line.size for line in lines], np.int64)

    def outside(chosen: list[Part]) -> np.ndarray:
        steps = np.zeros(len(lines) + 1, np.int64)
        for part in chosen:
            steps[part.start] += 1
            steps[part.end] -= 1
        return np.cumsum(steps)[:-1] == 0

    every = np.cumsum(np.r_[0, sizes])
    own = np.cumsum(np.r_[0, sizes * outside([p for p in parts if p.never_text])])
    most = lambda part, total: 2 * (total[part.end] - total[part.start]) > total[-1]
    in_article = any(line.inside for line in lines)

    def stays(part: Part) -> bool:
        if part.header and part.inside and any(line.heading for line in lines[part.start:part.end]):
            return True
        if part.never_text:
            return part.articles > 0 and most(part, every)
        return part.articles > 0 or (part.inside or not in_article) and most(part, own)

    return np.flatnonzero(outside([p for p in parts if not stays(p)]))


def main_text(page: str) -> str:
    """The article of a page, one block a line; empty if there is none."""
    every, parts, holders = page_lines(page)
    places = _text_lines(every, parts)
    lines = [every[place] for place in places]
    if not lines:
        return ""
    # links are no text of their own, as menus consist of them, but an article may list its sources
    sizes = np.array([len(line.text) if line.inside else line.size for line in lines], np.int64)
    inside = np.array([line.inside for line in lines])
    # at[i]: the place of line i on the curve, where empty lines part articles from what surrounds them
    at = np.arange(len(lines)) + WINDOW_LINES * np.cumsum(np.r_[False, inside[1:] != inside[:-1]])
    curve = np.zeros(at[-1] + WINDOW_LINES + 1, np.int64)
    curve[at] = sizes
    total = np.cumsum(np.r_[0, curve])
    ahead = total[WINDOW_LINES:] - total[:-WINDOW_LINES]  # text in the window that begins at each place
    behind = np.r_[total[1:WINDOW_LINES], ahead]  # and in the one that ends there
    edges = np.flatnonzero(np.diff(np.r_[False, behind > 0, False]))
    regions = list(zip(edges[::2], edges[1::2]))
    if not regions:
        return ""
    surging = [r for r in regions if behind[r[0]:r[1]].max() >= SURGE_CHARS] or regions
    size = lambda region: total[region[1]] - total[region[0]]
    in_article = np.zeros(len(curve), bool)
    in_article[at] = inside
    articles = [r for r in surging if in_article[r[0]]]
    others = [r for r in surging if not in_article[r[0]]]
    if sum(map(size, articles)) >= sum(map(size, others)):
        return "\n".join(line.text for first, end in articles for line in lines[np.searchsorted(at, first):np.searchsorted(at, end)])
    first = int(np.searchsorted(at, others[0][0]))
    while first and lines[first - 1].heading and not inside[first - 1]:  # headings that are links have no length
        first -= 1
    last = _dive(places, sizes, ahead[at], first, int(np.searchsorted(at, others[-1][1])), holders)
    return "\n".join(line.text for line in lines[first:last + 1])


def _dive(places: np.ndarray, sizes: np.ndarray, ahead: np.ndarray, first: int, end: int, holders: list[tuple[int, int]]) -> int:
    """The last line of a text that begins at line ``first`` and may reach up to ``end``.

    The sum dives behind the last line from which a window still surges. Short lines behind it belong to the text as far
    as the smallest element reaches that holds the text so far; a line that is all link does not end a text.
    """
    surges = np.flatnonzero(ahead[first:end] >= SURGE_CHARS)
    if len(surges):
        dive = places[first + surges[-1]]
        holding = [(stop - start, stop) for start, stop in holders if start <= places[first] and dive < stop]
        if holding:
            end = min(end, int(np.searchsorted(places, min(holding)[1])))
    return first + int(np.flatnonzero(sizes[first:end])[-1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page, repeated rows included.

    Blocks of the article stand in page order, one a line, with character references decoded and white space folded.
    NULL and empty pages, and pages without text outside menus and the like, give an empty text.
    """
    @F.pandas_udf("string")
    def extracted(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t) for t in texts], dtype=object)

    found = pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
