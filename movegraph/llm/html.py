"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block element, without menus, adverts and
the like. A line weighs as much as its text without links; inside a marked
article links count too, and every line weighs enough to stay. Elements named
like surroundings lose their weight, unless they hold most of the page. The
weights are summed over sliding windows of lines: the text begins where the
sums surge and ends where they dive back to nothing. What the windows reach
over at either end, such as links, a menu's words or a copyright line, is cut.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes count only where a value begins; elsewhere they are ordinary characters.
ATTRIBUTES = r"(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+"
# Comments, elements whose content is no text, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|template|noscript|textarea|select|svg|iframe|title|object)\b{ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>{ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that HTML lets authors leave open, with the tags whose start ends them.
BLOCKS = "div ul ol dl table form pre blockquote h1 h2 h3 h4 h5 h6 section article aside header footer nav main p"
LEFT_OPEN = {
    "head": frozenset(f"body {BLOCKS}".split()),
    "p": frozenset(f"{BLOCKS} hr".split()),
    "li": frozenset(["li"]),
    "dt": frozenset("dt dd".split()),
    "dd": frozenset("dt dd".split()),
    "td": frozenset("td th tr tbody tfoot".split()),
    "th": frozenset("td th tr tbody tfoot".split()),
    "tr": frozenset("tr tbody tfoot".split()),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
# Words in class, id or role that mark what surrounds an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo "
    "cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies reply respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Lines that stand around an article on pages that mark neither.
SURROUNDING = re.compile(
    r"\W*(?:©|\(c\)\s|copyright\b).{0,100}|.{0,60}\ball rights reserved\W*"
    r"|\W*(?:home|menu|search|log ?in|sign (?:in|up)|register|about(?: us)?|contact(?: us)?|imprint|privacy(?: policy)?"
    r"|terms(?: of (?:use|service))?|site ?map|subscribe|share|skip to content|back to top|next|previous)\W*",
    re.IGNORECASE | re.DOTALL,
)
WINDOW = 3
SURGE = 80


@dataclass
class Line:
    text: str
    weight: int
    article: int = 0  # where the innermost article around it begins
    reply: bool = False  # whether that article stands in another one, as comments do
    heading: bool = False
    named: tuple[int, ...] = ()  # elements around it that are named like surroundings, by where they begin


def boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "article", "main") and HIDDEN.search(attributes) is not None


def named_boilerplate(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    names = " ".join("".join(m) for m in NAMES.findall(attributes))
    return any(w in BOILERPLATE_NAMES for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


def without_surroundings(lines: list[Line]) -> list[Line]:
    """Leave out what stands in elements named like surroundings.

    A name does not count on an element that outweighs all text outside such
    elements: it is a wrapper. Where an article is among that text, only an
    element with an article of its own can be one.
    """
    kept = [x for x in lines if not x.named]
    rest = [x for x in lines if x.named]
    while rest:
        has_article = any(x.article for x in kept)
        with_article = {x.named[0] for x in rest if x.article > x.named[0]}
        held: Counter[int] = Counter()
        for x in rest:
            if not has_article or x.named[0] in with_article:
                held[x.named[0]] += x.weight
        wrapper, weight = held.most_common(1)[0] if held else (0, 0)
        if weight <= sum(x.weight for x in kept):
            break
        for x in rest:
            if x.named[0] == wrapper:
                x.named = x.named[1:]
        kept = [x for x in lines if not x.named]
        rest = [x for x in rest if x.named]
    return kept


def without_replies(lines: list[Line]) -> list[Line]:
    """Leave out comments and teasers that are marked as articles beside a longer text."""
    size = lambda some: sum(len(x.text) for x in some)
    replies = [x for x in lines if x.reply]
    if replies and size(x for x in lines if x.article and not x.reply) > max(size(x for x in replies if x.article == r.article) for r in replies):
        lines = [x for x in lines if not x.reply]
    marked = [x for x in lines if x.article]
    plain = sum(x.weight for x in lines if not x.article)
    return [x for x in lines if not x.article] if marked and plain > size(marked) else lines


def page_lines(page: str) -> list[Line]:
    """One line per block of text outside boilerplate."""
    lines: list[Line] = []
    open_tags: list[tuple[str, bool, bool]] = []  # with whether the element is boilerplate, and whether named so
    named: tuple[int, ...] = ()
    parts: list[str] = []
    articles: list[tuple[int, bool]] = []  # where they begin, and whether in another one
    linked = dropped = 0
    heading = False

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not dropped:
            weight = len(text) + SURGE if articles else max(0, len(text) - linked)
            lines.append(Line(text, weight, *(articles[-1] if articles else (0, False)), heading, named))
        parts.clear()
        linked = 0

    def close(until: str) -> None:
        nonlocal named, dropped
        last = ""
        while last != until:
            last, drop, by_name = open_tags.pop()
            named = named[:-1] if by_name else named
            dropped -= drop
            if last in ("article", "main"):
                articles.pop()

    def close_left_open(tag: str) -> None:
        """End what the start of ``tag`` ends, up to the next element that needs an end of its own."""
        for last, _, _ in reversed(open_tags):
            if tag in LEFT_OPEN.get(last, ()):
                close(last)
                return close_left_open(tag)
            if last not in INLINE and last not in LEFT_OPEN:
                return None

    at = 0
    for m in MARKUP.finditer(page):
        text = page[at : m.start()]
        if text:
            parts.append(text)
            if any(t == "a" for t, _, _ in open_tags):
                linked += len(text)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            end_line()
        if tag in VOID:
            continue
        if not m["close"]:
            if m["attributes"].endswith("/") and tag in INLINE:
                continue
            if tag not in INLINE:
                close_left_open(tag)
                heading = tag in HEADINGS
            drop = boilerplate(tag, m["attributes"], bool(articles))
            by_name = not drop and named_boilerplate(tag, m["attributes"])
            open_tags.append((tag, drop, by_name))
            if by_name:
                named += (at,)
            dropped += drop
            if tag in ("article", "main"):
                articles.append((at, tag == "article" and any(t == tag for t, _, _ in open_tags[:-1])))
        elif any(t == tag for t, _, _ in open_tags):
            close(tag)
            heading = heading and tag in INLINE
    parts.append(page[at:])
    end_line()
    return without_replies(without_surroundings(lines))


def main_lines(lines: list[Line], window: int = WINDOW, surge: int = SURGE) -> Iterator[str]:
    """The lines between each surge of the windows' sums and the dive after it.

    A stretch counts if a window in it reaches ``surge`` characters, or if it
    is the page's heaviest.
    """
    weights = [x.weight for x in lines]
    sums = [sum(weights[i : i + window]) for i in range(len(weights))]
    stretches: list[tuple[int, int]] = []
    start = None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            stretches.append((start, i))
            start = None
    def around(x: Line, marked: bool) -> bool:
        """Whether a line at the end of a stretch belongs to what surrounds the text."""
        beside = marked and not x.heading and x.weight < surge
        return not x.article and (not x.weight or beside or SURROUNDING.fullmatch(x.text) is not None)

    heaviest = max(stretches, key=lambda s: sum(weights[s[0] : s[1]]), default=None)
    for low, high in stretches:
        if (low, high) == heaviest or max(sums[low:high]) >= surge:
            marked = any(x.article for x in lines[low:high])
            while low < high and around(lines[low], marked):
                low += 1
            while low < high and around(lines[high - 1], marked):
                high -= 1
            yield from (x.text for x in lines[low:high])


def extract(page: str | None) -> str:
    """The main text of one page; null and empty pages have none."""
    return " ".join(main_lines(page_lines(page))) if page else ""


def main_text(page: Column) -> Column:
    """The main text of an HTML column: blocks in page order, joined by one space."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(extract, na_action=None)

    return run(page)
