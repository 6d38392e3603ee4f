"""Main text of web pages by their text-to-tag ratio.

The standard library's parser reads a page as a stream of events, which are cut
into lines at block elements.  Each line's ratio of text to tags is smoothed
over its neighbours with a Gaussian, and lines above a threshold between the
page's low and high ratios form the content clusters.  Articles that hold a
cluster are kept whole, so their short paragraphs stay.  On pages without an
article, the smallest region around all clusters is kept whole, with the page's
heading.  Lists of links before and after the clusters are left out.
Elements whose name or role says that they are menus, headers, footers, notices
or forms are no content whatever their ratio.  Class names are only a hint: a
block named like an advert or a sidebar is left out if it holds less than half of the
text in content clusters, else it is taken for a wrapper around the article.

Defined cases: null and empty pages and pages without text give an empty text.
Markup that isn't closed ends with the element around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold no article text.
OUTSIDE = frozenset(
    "head script style noscript template nav footer aside form menu dialog button select textarea iframe object svg canvas audio video".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Sections whose text stands or falls together.
REGIONS = frozenset("article main section div td body".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Class names of blocks that are often no content, and those of reader comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav(?:bar|igation)?|menu(?:s|bar)?|breadcrumbs?|header|masthead|footer|sidebar|side-?bar"
    r"|widget|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|comments?|replies|disqus"
    r"|login|signup|search|pagination|pager|copyright)(?=$|[\s_-])",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?=$|[\s_-])", re.IGNORECASE)
#: Names that say what is around or inside a block, such as ``has-sidebar``, not what it is.
STATES = re.compile(r"\b(?:has|no|with|without)[_-][\w-]*", re.IGNORECASE)
#: Elements that a new one of the same kind closes.
CLOSES = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}
ARTICLE = frozenset(["article", "main"])


class Line(NamedTuple):
    """A line of a page and where it stands."""

    text: str
    tags: int
    region: int
    article: bool
    linked: bool  # all of it is links
    heading: bool  # in a main heading
    mark: int  # the innermost block around it whose class names are a hint, 0 for none


class Place(NamedTuple):
    """An open element and what it lies in."""

    name: str = ""
    outside: bool = False
    region: int = 0
    article: bool = False
    link: bool = False
    heading: bool = False
    mark: int = 0
    block: int = -1  # place of the innermost block element


PAGE = Place()


class PageLines(HTMLParser):
    """The lines of a page, its regions and its marked blocks.  The time is linear in
    the length of the page, however deep its elements are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Place] = []
        self.named: defaultdict[str, list[int]] = defaultdict(list)  # places of the open elements of each name
        self.lines: list[Line] = []
        self.around = [0]  # the region around each region
        self.marks = [(0, False)]  # the marked block around each one, and whether it is named like comments
        self.parts: list[str] = []
        self.unlinked = False
        self.tags = 0

    def _now(self) -> Place:
        return self.open[-1] if self.open else PAGE

    def end_line(self) -> None:
        """Finish the line read so far."""
        text = " ".join("".join(self.parts).split())
        if text:
            now = self._now()
            self.lines.append(Line(text, self.tags, now.region, now.article, not self.unlinked, now.heading, now.mark))
        self.parts, self.tags, self.unlinked = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag in CLOSES.get(self.open[-1].name, ()):
            self._leave(len(self.open) - 1)
        elif tag in BLOCKS:
            # An open paragraph ends at the next block, whatever inline markup it left open.
            block = self._now().block
            if block >= 0 and self.open[block].name == "p":
                self._leave(block)
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        now = self._now()
        outside, region, mark = now.outside, now.region, now.mark
        if not outside:
            outside = tag in OUTSIDE or (tag == "header" and not now.article)
        if attrs and not outside:
            values = dict(attrs)
            outside = "hidden" in values or (values.get("role") or "").lower() in ROLES
            names = f"{values.get('class') or ''} {values.get('id') or ''}"
            hinted = len(names) > 1 and MARKED.search(STATES.sub("", names)) and (now.article if tag in ARTICLE else tag not in ("body", "html"))
            if hinted and not outside:
                if tag in BLOCKS:
                    self.marks.append((mark, COMMENTS.search(STATES.sub("", names)) is not None))
                    mark = len(self.marks) - 1
                else:
                    outside = True
        if tag in REGIONS and not now.article:
            self.around.append(region)
            region = len(self.around) - 1
        self.named[tag].append(len(self.open))
        block = len(self.open) if tag in BLOCKS else now.block
        self.open.append(Place(tag, outside, region, now.article or tag in ARTICLE, now.link or tag == "a", now.heading or tag == "h1", mark, block))

    def handle_endtag(self, tag: str) -> None:
        places = self.named[tag]
        # An inline end tag without its start in the same block closes nothing.
        if places and (tag in BLOCKS or places[-1] > self._now().block):
            self._leave(places[-1])

    def _leave(self, k: int) -> None:
        if self.open[-1].block >= k:
            self.end_line()
        else:
            self.tags += 1
        for place in self.open[k:]:
            self.named[place.name].pop()
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        now = self._now()
        if not now.outside:
            self.parts.append(data)
            if not now.link and not data.isspace():
                self.unlinked = True


def content_clusters(text_lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines lie in content clusters, by smoothed text-to-tag ratio."""
    ratio = text_lengths / np.maximum(tags, 1)
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * sigma**2))
    smooth = np.convolve(ratio, weights)[3:-3] / np.convolve(np.ones(len(ratio)), weights)[3:-3]
    return smooth >= min(smooth.std() + smooth.min(), smooth.max())


def _unmarked(lines: list[Line], content: np.ndarray, marks: list[tuple[int, bool]]) -> np.ndarray:
    """Which lines lie in no marked block, or only in ones that wrap the article.

    A block wraps it with at least half of the text in content clusters.  Reader
    comments can outweigh an article, so a block named like them must also hold the
    main heading, or all of that text.  In an article, a block with the main heading stays.
    """
    weight, headings = np.zeros(len(marks)), np.zeros(len(marks), bool)
    for line, inside in zip(lines, content, strict=True):
        weight[line.mark] += len(line.text) * bool(inside)
        headings[line.mark] |= line.heading
    for m in range(len(marks) - 1, 0, -1):
        weight[marks[m][0]] += weight[m]
        headings[marks[m][0]] |= headings[m]
    stays = np.ones(len(marks), bool)
    for m in range(1, len(marks)):
        around, comments = marks[m]
        wraps = weight[m] >= weight[0] / 2 and (not comments or headings[m] or weight[m] == weight[0])
        stays[m] = stays[around] and (wraps or (headings[m] and lines[0].article))
    return stays[[line.mark for line in lines]]


def _content_region(lines: list[Line], content: np.ndarray, around: list[int]) -> np.ndarray:
    """Which lines lie in the smallest region around all content clusters."""
    last = np.arange(len(around))  # regions are numbered in page order: one holds those up to its last
    for r in range(len(around) - 1, 0, -1):
        last[around[r]] = max(last[around[r]], last[r])
    own = np.array([line.region for line in lines])
    before = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(around)))])
    region, end = own[content].min(), own[content].max()
    # A block with a single line is a paragraph, not a section.
    while region and (last[region] < end or before[last[region] + 1] - before[region] == 1):
        region = around[region]
    return (own >= region) & (own <= last[region])


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, joined by empty lines."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    has_article = any(line.article for line in lines)
    if has_article:
        lines = [line for line in lines if line.article]
    if not lines:
        return ""

    def clusters() -> np.ndarray:
        return content_clusters(np.array([len(line.text) for line in lines], float), np.array([line.tags for line in lines], float))

    content = clusters()
    if any(line.mark for line in lines):
        stays = _unmarked(lines, content, page.marks)
        lines = [line for line, s in zip(lines, stays, strict=True) if s]
        if not lines:
            return ""
        content = clusters()
    linked = np.array([line.linked for line in lines])
    heading = np.array([line.heading for line in lines])
    if (content & ~linked).any():
        content &= ~linked
    first, last = np.flatnonzero(content)[[0, -1]]
    edge = linked.copy()
    edge[first : last + 1] = False
    if has_article:
        # A single link is a line of the article, several are a menu.
        listed = np.pad(edge, 1)
        kept = ~(edge & (listed[:-2] | listed[2:])) | heading
    else:
        kept = _content_region(lines, content, page.around) & ~edge
        kept[np.flatnonzero(heading[:first])[-1:]] = True
    return "\n\n".join(line.text for line, k in zip(lines, kept, strict=True) if k)


def extract_main_text(html: Column) -> Column:
    """The main text of each page, from the whole page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    return extract(html)
