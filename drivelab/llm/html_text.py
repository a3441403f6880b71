"""Main text of web pages, by the distribution of text over line blocks.

Markup is stripped so that each block element gives one line.  Parts that are
never article text (menus, page headers and footers, sidebars, notices,
adverts, forms, reader comments) leave a gap of empty lines.  The text lengths
of each line and its next lines are summed: the main text begins where this
sum surges from nothing and ends where it dives back to nothing, around
a peak that is high enough.  Text of links doesn't count towards the sum.
Article elements count as the main text only if the highest peak is in one, so
teaser cards don't hide a story that stands elsewhere.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
MIN_PEAK = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_ASIDE = frozenset("head nav header footer aside form menu dialog select button".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_BOXES = _ARTICLE | {"div", "section", "td"}
# Names that tell a state of the page, not what an element is: has-sidebar, no-ads, comments-open.
_STATES = re.compile(r"(?<![\w-])(?:has|no|with|without|is|hide|show)[-_][\w-]+|[\w-]+[-_](?:open|closed|enabled|disabled|on|off)(?![\w-])", re.I)
# Words that mark an element as no article text, as whole words of its class, id or role.
_ASIDE_WORDS = re.compile(
    r"(?:class|id|role)\s*=\s*(?:\"[^\"]*|'[^']*|[^\s>]*)(?<![a-z0-9])"
    r"(?:ads?|advert(?:isement)?s?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|(?:(?:site|page)-)?header|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notices?|popup|promo|related|respond|share|sharing|"
    r"sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z0-9])", re.I)


def page_lines(page: str) -> list[tuple[str, int, bool, int, int]]:
    """Lines of text with their length outside links, whether each stands in an article or main element, and the numbers
    of the box and of the outermost article element around it (0 without one); gaps are empty lines."""
    lines: list[tuple[str, int, bool, int, int]] = []
    boxes, n_boxes = [("", 0)], 0
    nested = article = n_articles = 0
    parts: list[str] = []
    plain = articles = links = depth = at = 0
    aside = ""  # tag of the part being left out

    def end_line() -> None:
        nonlocal plain
        if text := " ".join("".join(parts).split()):
            lines.append((text, plain, articles > 0, boxes[-1][1], article))
        parts.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        if text and not aside:
            parts.append(text := html.unescape(text))
            plain += 0 if links else len(text.strip())

    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        opens = not m["close"]
        if aside:
            if opens and (tag == "body" or tag in _ARTICLE and not articles and aside not in _ARTICLE):
                aside = ""  # the part was never closed
            else:
                if tag == aside:
                    depth += 1 if opens else -1
                    if not depth:
                        aside = ""
                continue
        if opens and tag not in _VOID and tag != "body" and (
                tag in _ASIDE and not (tag == "header" and articles)
                or _ASIDE_WORDS.search(m["attrs"]) and _ASIDE_WORDS.search(_STATES.sub("", m["attrs"]))):
            end_line()
            lines.extend([("", 0, False, 0, 0)] * WINDOW)
            aside, depth = tag, 1
        elif tag == "a":
            links = int(opens)
        elif tag not in _INLINE:
            end_line()
            if tag in _ARTICLE:
                articles = max(0, articles + (1 if opens else -1))
            if tag == "article":
                nested = max(0, nested + (1 if opens else -1))
                if opens and nested == 1:
                    n_articles += 1
                article = n_articles if nested else 0
            if tag in _BOXES:
                if opens:
                    n_boxes += 1
                    boxes.append((tag, n_boxes))
                elif at_box := next((k for k in range(len(boxes) - 1, 0, -1) if boxes[k][0] == tag), 0):
                    del boxes[at_box:]
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by a space; empty for a null page or one without text."""
    lines = page_lines(page or "")
    lengths = [n for _, n, *_ in lines] + [0] * WINDOW
    marked = _regions([t if inside else "" for t, _, inside, *_ in lines], [n if x[2] else 0 for x, n in zip(lines, lengths)])
    texts = ["" if inside else t for t, _, inside, *_ in lines]
    regions = _regions(texts, lengths := [0 if x[2] else n for x, n in zip(lines, lengths)])
    if marked and (not regions or max(marked)[0] >= max(regions)[0]):
        # Other article elements than that of the highest peak are teaser cards.
        own = [n if x[2] else 0 for x, n in zip(lines, [n for _, n, *_ in lines])]
        peak = max(range(len(own)), key=lambda i: sum(own[i : i + WINDOW]))
        article = max(lines[peak : peak + WINDOW], key=lambda x: x[1] if x[2] else -1)[4]
        return " ".join(t for t, _, inside, _, a in lines if t and inside and (a in (0, article) or not article))
    if not regions:
        return ""
    least = min(MIN_PEAK, max(regions)[0])
    _, a, b = max(regions)
    story = {lines[i][3] for i in range(a, b) if lengths[i]}
    out = []
    for peak, a, b in regions:
        a, b = _without_outer_links(lengths, a, b)
        # A removed part cuts short pieces off the story; they stand in the same box.
        out += [texts[i] for i in range(a, b) if texts[i] and (peak >= least or lengths[i] and lines[i][3] in story)]
    return " ".join(out)


def _regions(texts: list[str], lengths: list[int]) -> list[tuple[int, int, int]]:
    """Peak, first line and end of each part between a surge and a dive."""
    # Sum of text over each line and the next ones: it is nothing only where a gap begins.
    regions, start = [], None
    for i in range(len(texts) + 1):
        empty = not any(texts[i : i + WINDOW])
        if start is None and not empty:
            start = i  # surge
        elif start is not None and empty:
            regions.append((max(sum(lengths[k : k + WINDOW]) for k in range(start, i)), start, i))  # dive
            start = None
    return regions


def _without_outer_links(lengths: list[int], a: int, b: int) -> tuple[int, int]:
    """The region without lines of links alone at its ends, unless it has no others."""
    own = [i for i in range(a, b) if lengths[i]]
    return (own[0], own[-1] + 1) if own else (a, b)


def extract_text(page: Column) -> Column:
    """Main text of a column of HTML pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``pages`` with the main text as ``text_col``, which replaces one of that name."""
    return pages.withColumn(text_col, extract_text(F.col(html_col)))
