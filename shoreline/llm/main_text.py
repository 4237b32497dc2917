"""Extract the main text of web pages by the ratio of text to tags.

The standard library's parser streams a page as events. Text between block-level tags makes a
line. Lines inside menus, forms, adverts and the like are left out by the elements that hold
them. Over the other lines the text-to-tag ratio is smoothed with a Gaussian, and lines above a
threshold mark where the content lies. The smallest element around all marked lines is kept whole,
so that a short paragraph, a list or a table between long paragraphs isn't lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import whole_text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
ASIDE = frozenset(
    "aside audio button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea title video".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in the class or id of an element that isn't main text.
NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer header masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted
    related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Parts of names that mark what readers wrote.
READERS = frozenset("comment comments disqus replies respond".split())
#: These hold the main text, whatever their names say.
CONTENT = frozenset("html body main article".split())
#: A new element of the first kind ends an open one of the second.
ENDS = {t: {t} for t in ("li", "option", "tr")} | {t: {"td", "th"} for t in ("td", "th")} | {t: {"dt", "dd"} for t in ("dt", "dd")}
#: Elements inside which an open element is not ended from further in.
SCOPES = frozenset("html body main article section div table ul ol dl td th blockquote aside nav header footer form".split())

#: These are parts of a text, never all of it.
PARTS = frozenset("ul ol dl blockquote".split())

#: A loose aside counts as a wrapper if it has over half of the text, with a paragraph of this length.
PARAGRAPH = 80

#: Width of the Gaussian in lines, and the share of the mean ratio that marks content.
SIGMA = 2.0
THRESHOLD = 0.5


def _aside(tag: str, attributes: list[tuple[str, str | None]]) -> str:
    """Whether an element isn't main text: "firm" if so, "loose" if it may also wrap the main text, else "".

    Layouts put whole pages into a form, or an article into an element named for the sidebar beside it.
    """
    words = {name: (value or "").lower() for name, value in attributes}
    names = {n for key in ("class", "id") for n in words.get(key, "").split()}
    parts = {part for n in names for part in re.split(r"[^a-z]+", n)}
    if tag in CONTENT:
        return "firm" if tag == "article" and "comment" in parts else ""
    if tag in ASIDE and tag != "form" or "hidden" in words or words.get("role") in ROLES or not NAMES.isdisjoint(names) or not READERS.isdisjoint(parts):
        return "firm"
    return "loose" if tag == "form" or not NAMES.isdisjoint(parts) else ""


class _Lines(HTMLParser):
    """Collects lines of text with the number of tags before them and the element that holds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, number of the innermost loose aside (-1 in a firm one), number of the element that holds its lines.
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        #: Lines: text, tags before it, number of the element that holds it, number of its loose aside.
        self.lines: list[tuple[str, int, int, int]] = []
        #: For each loose aside the number of the one around it; 0 is the page.
        self.asides: list[int] = [0]
        self.text: list[str] = []
        self.tags = 0
        #: For each element that can hold lines: its tag and the number of the one around it.
        self.elements: list[tuple[str, int]] = [("", 0)]

    def end_line(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            if line:
                self.lines.append((line, self.tags, self.open[-1][2], self.open[-1][1]))
                self.tags = 0
            self.text = []

    def _close(self, tags: set[str], scoped: bool) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if scoped and self.open[i][0] in SCOPES:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
            self._close({"p"}, True)
            if tag in ENDS:
                self._close(ENDS[tag], True)
        if tag in VOID:
            return
        _, aside, holder = self.open[-1]
        if tag in SCOPES and not (holder and self.in_article()):
            self.elements.append((tag, holder))
            holder = len(self.elements) - 1
        kind = _aside(tag, attributes) if aside >= 0 else ""
        if kind == "loose":
            self.asides.append(aside)
            aside = len(self.asides) - 1
        self.open.append((tag, -1 if kind == "firm" else aside, holder))

    def in_article(self) -> bool:
        """Whether an article or main element is open, which is kept or left as a whole."""
        return any(tag in ("article", "main") for tag, _, _ in self.open)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self._close({tag}, tag in INLINE or tag == "p")

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] >= 0:
            self.text.append(data)

    def main_lines(self) -> list[tuple[str, int, int]]:
        """The lines outside asides, where loose asides that wrap most of the text aren't any."""
        size, paragraph = [0] * len(self.asides), [False] * len(self.asides)
        for text, _, _, aside in self.lines:
            size[aside] += len(text)
            paragraph[aside] |= len(text) >= PARAGRAPH
        # An aside's number is higher than that of the one around it.
        for aside in range(len(size) - 1, 0, -1):
            size[self.asides[aside]] += size[aside]
            paragraph[self.asides[aside]] |= paragraph[aside]
        kept = [True]
        for aside in range(1, len(size)):
            kept.append(kept[self.asides[aside]] and paragraph[aside] and 2 * size[aside] > size[0])
        return [line[:3] for line in self.lines if kept[line[3]]]


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by line ends; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.main_lines()
    if not lines:
        return ""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = np.arange(-int(3 * SIGMA), int(3 * SIGMA) + 1)
    bell = np.exp(-(reach**2) / (2 * SIGMA**2))
    # Dividing by the weight that lies on the page keeps lines at its ends from looking poor.
    middle = slice(len(reach) // 2, len(reach) // 2 + len(ratio))
    smooth = np.convolve(ratio, bell)[middle] / np.convolve(np.ones(len(ratio)), bell)[middle]
    # A short line beside long ones looks rich after smoothing, so its element must be so by itself.
    characters, tags = np.zeros(len(parser.elements)), np.zeros(len(parser.elements))
    for text, before, holder in lines:
        characters[holder] += len(text)
        tags[holder] += max(before, 1)
    rich = characters >= THRESHOLD * tags * characters.sum() / tags.sum()
    marked = {holder for (_, _, holder), value in zip(lines, smooth) if value >= THRESHOLD * smooth.mean() and rich[holder]}
    marked = marked or {int(characters.argmax())}
    # An element's number is lower than those of the elements in it.
    region = min(marked)
    for holder in marked:
        while holder != region:
            if holder > region:
                holder = parser.elements[holder][1]
            else:
                region = parser.elements[region][1]
    while parser.elements[region][0] in PARTS:
        region = parser.elements[region][1]
    inside: list[bool] = []
    for number, (_, outer) in enumerate(parser.elements):
        inside.append(number == region or number > 0 and inside[outer])
    return "\n".join(text for text, _, holder in lines if inside[holder])


def with_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """Add each page's main text, from the whole page.

    Null and empty pages give an empty text. A ``header`` is left out even inside the article, with
    the headings in it. An input column of the new one's name is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    return pages.withColumn(name, extract(whole_text(html_col)))
