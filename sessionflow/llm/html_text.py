"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block.  The lengths of the lines, summed
over a sliding window, surge where the article begins and dive where it ends;
the text between is kept.  Lines of menus, headers, footers, sidebars, notices,
adverts, forms and reader comments count as empty, and so do all lines outside
the page's ``main`` or ``article`` element when it has one, so even a short
article stands out from what surrounds it.  A page is read in time proportional to
its length, however broken its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3  # lines in a sliding window
SURGE = 120  # characters in a window at which text without a landmark element begins

# Possessive, so that no part of a page is scanned twice.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?:>|\Z)""")
RAW_TEXT = {"script", "style", "template", "noscript", "iframe", "svg", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img"),
    *("ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th"),
    *("time", "tt", "u", "var", "wbr"),
}
SPACED = {"br", "td", "th", "img"}  # inline elements that part words
LANDMARKS = {"main", "article"}
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _named(words: str) -> re.Pattern[str]:
    """Class names that say what an element is, alone or with a word for its place or
    shape: ``sidebar``, ``left-sidebar`` and ``sidebar-2``, but not ``has-sidebar``."""
    place = r"(?:(?:site|page|main|top|bottom|left|right|global|cookie|user|reader|post|article)[-_]?)?"
    shape = r"(?:[-_](?:\d+|area|bar|block|body|box|buttons?|container|content|form|icons?|item|links?|list|menu|message|nav|overlay|section|slot|text|thread|unit|widget|wrapper))*"
    return re.compile(f"{place}(?:{words}){shape}", re.I)


# An article of these kinds is not the page's own one.
ASIDE_NAME = _named("ads?|adverts?|advertisement|sponsor(?:ed)?|promo|related|comments?|disqus|repl(?:y|ies)")
BOILERPLATE_NAME = _named(
    "banner|cookies?|consent|notice|gdpr|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|header"
    "|share|sharing|social|newsletter|subscribe|complementary|contentinfo|search"
)


class Element(NamedTuple):
    """An open element and what its text is: boilerplate, an aside that holds no main
    text even in an article of its own, or part of a landmark."""

    tag: str
    boilerplate: bool
    aside: bool
    landmark: bool


def _open(tag: str, attributes: str, parent: Element) -> Element:
    names = [name for m in ROLE.finditer(attributes) for name in m[1].strip("\"'").split()]
    aside = parent.aside or tag not in ("html", "body", "main") and any(map(ASIDE_NAME.fullmatch, names))
    if tag in LANDMARKS and not aside:
        # It ends a boilerplate element left open around it, unless it is itself part of an article's boilerplate.
        return Element(tag, parent.boilerplate and parent.landmark, False, True)
    plain = tag not in BOILERPLATE and not (tag == "header" and not parent.landmark)
    named = tag not in ("html", "body", "header") and any(map(BOILERPLATE_NAME.fullmatch, names))
    return Element(tag, parent.boilerplate or aside or not plain or named, aside, parent.landmark)


def page_lines(page: str) -> tuple[list[tuple[str, bool, bool]], bool]:
    """``(text, boilerplate, inside a landmark)`` of every block with text, in
    page order, and whether the page has a landmark element."""
    lines: list[tuple[str, bool, bool]] = []
    elements = [Element("", False, False, False)]
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    seen, at = False, 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, elements[-1].boilerplate, elements[-1].landmark))

    while m := TOKEN.search(page, at):
        parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        # A quote that never ends is no quote.
        attributes = ATTRIBUTES.match(page, at)
        begin, at = at, attributes.end() if attributes else page.find(">", at) + 1 or len(page)
        closes, tag = bool(m[1]), m[2].lower()
        if tag in SPACED:
            parts.append(" ")
        if tag not in INLINE:
            end_line()
        if closes:
            if n_open[tag]:
                while (ended := elements.pop().tag) != tag:
                    n_open[ended] -= 1
                n_open[tag] -= 1
        elif tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and tag not in INLINE:
            elements.append(_open(tag, page[begin:at], elements[-1]))
            n_open[tag] += 1
            seen |= tag in LANDMARKS and not elements[-1].boilerplate
    parts.append(page[at:])
    end_line()
    return lines, seen


def main_text(page: str | None) -> str:
    """Article text of one page: blocks parted by an empty line; empty if none."""
    lines, landmark = page_lines(page or "")
    lengths = [0 if boilerplate or landmark and not inside else len(text) for text, boilerplate, inside in lines]
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    surge = 1 if landmark or max(sums, default=0) < SURGE else SURGE
    kept, inside = [], False
    for (text, _, _), length, ahead in zip(lines, lengths, sums, strict=True):
        inside = length > 0 and (inside or ahead >= surge) or inside and ahead > 0
        if inside and length:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), page: str = "html") -> DataFrame:
    """One row per page: ``keys``, ``text`` and ``n_chars``, its code points.

    A null or empty page has empty text.  Other columns are left out."""
    n = len(keys)
    source = pages.select(*keys, page)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                texts = [main_text(v.as_py()) for v in batch.column(n)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:n], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*keys, "text", "n_chars"],
                )

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:n])
    return source.mapInArrow(run, f"{head}, text string, n_chars long")
