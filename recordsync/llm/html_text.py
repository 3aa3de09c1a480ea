"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events into lines, one per block
element.  Each line's ratio of text to tags, smoothed over its neighbours with a
Gaussian, splits the lines into two clusters.  The dense cluster selects the content:
everything in the page's ``main`` or in its articles if they hold most dense text, and
otherwise the lines from the first to the last dense one, with the title above and
short blocks beside them.  Parts that mark themselves as something else, such as menus
or adverts, are left out.  A mark does not count on an element that holds the article
or most dense text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

WIDTH = 1.0  # of the smoothing, in lines
#: Characters per tag from which a line is prose on any page.
PROSE = 40

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
_PLAIN, _DOUBTFUL, _OTHER, _NEVER = range(4)
#: Elements that hold no main text: never, unless the article is in them, or unless most dense text is.
_TAGS = {
    **dict.fromkeys("title script style noscript template button select textarea iframe object svg canvas audio video".split(), _NEVER),
    **dict.fromkeys("nav menu header footer aside dialog".split(), _OTHER),
    **dict.fromkeys("head form".split(), _DOUBTFUL),
}
_ROLES = {
    **dict.fromkeys("navigation banner contentinfo complementary dialog alert alertdialog menu menubar".split(), _OTHER),
    **dict.fromkeys("search form".split(), _DOUBTFUL),
}
_COMMENTS = r"comments?|replies|disqus"
_MARKS = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banner|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|header|masthead|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|"
    rf"share|sharing|social|related|recommended|{_COMMENTS})"
)
#: Whole names in class and id that mark the same parts, also with their place before or their form after them.
_OTHER_NAME = re.compile(
    r"(?:(?:top|bottom|left|right|main|site|page|global|primary|secondary|mobile|user|google)[_-])*"
    rf"{_MARKS}(?:[_-]{_MARKS})*"
    r"(?:[_-](?:bar|box|list|links?|buttons?|icons?|area|container|wrap|wrapper|inner|section|form|posts?|articles?|items?|"
    r"widgets?|slot|unit|block|\d+))*",
    re.IGNORECASE,
)
#: Comments are prose, so much dense text in them is no sign of a wrong mark.
_COMMENTS_NAME = re.compile(rf"(?:{_COMMENTS})(?:$|[_-])", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What may hold the title in an article's header.
_TITLE = _HEADINGS | {"hgroup", "div", "section"}
_MARKUP = re.compile(r"<[A-Za-z/!?]")
_SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_WHOLE = frozenset({"article", "main"})


@dataclass
class _Element:
    tag: str
    number: int


class _Lines(HTMLParser):
    """Collects (text, tags, enclosing element) per line, and the tag, parent and mark of every element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0)]
        self.names, self.parents, self.marks = [""], [0], [_PLAIN]
        self.lines: list[tuple[str, int, int]] = []
        self.linked: list[bool] = []  # per line, whether all its words are in links
        self.parts: list[str] = []
        self.unlinked = False
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1].number))
            self.linked.append(not self.unlinked and not any(e.tag in _HEADINGS for e in self.open))
            self.tags = 0
        self.parts = []
        self.unlinked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_line()
            self._close_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in _VOID:
            return
        mark = self._mark(tag, dict(attrs))
        if mark and tag in _INLINE:
            self.end_line()
        self.names.append(tag)
        self.parents.append(self.open[-1].number)
        self.marks.append(mark)
        self.open.append(_Element(tag, len(self.names) - 1))

    def _mark(self, tag: str, values: dict[str, str | None]) -> int:
        if any(e.tag in _WHOLE for e in self.open):  # the title stays, bylines and the like do not
            if tag == "header":
                return _PLAIN
            if tag not in _TITLE and tag not in _INLINE and any(e.tag == "header" for e in self.open):
                return _OTHER
        mark = max(_TAGS.get(tag, _PLAIN), _ROLES.get(values.get("role") or "", _PLAIN), _OTHER if "hidden" in values else _PLAIN)
        if mark or tag in ("html", "body", *_WHOLE):
            return mark
        names = (values.get("class") or "").split()
        # The id of a heading or of an article's section is its subject.
        if tag not in _HEADINGS and not (tag == "section" and any(e.tag in _WHOLE for e in self.open)):
            names += (values.get("id") or "").split()
        found = [name for name in names if _OTHER_NAME.fullmatch(name)]
        return _PLAIN if not found else _OTHER if any(map(_COMMENTS_NAME.match, found)) else _DOUBTFUL

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph, and an item ends the one before it."""
        ends = _SELF_CLOSING.get(tag, frozenset())
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i].tag
            if name == "p" or name in ends:
                del self.open[i:]
            elif name not in _INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if tag not in _INLINE or self.marks[self.open[i].number]:
                    self.end_line()
                del self.open[i:]
                return
            if tag in _INLINE and self.open[i].tag not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if not self.unlinked and all(e.tag != "a" for e in self.open):
            self.unlinked = any(map(str.isalnum, data))

    def finish(self) -> None:
        if _MARKUP.match(self.rawdata):  # a page that ends inside a tag or comment
            self.rawdata = ""
        self.close()
        self.end_line()

    def held(self, weights: np.ndarray) -> np.ndarray:
        """Per element, the sum of the weights of all lines in it."""
        total = np.zeros(len(self.names))
        np.add.at(total, [number for _, _, number in self.lines], weights)
        for number in range(len(self.names) - 1, 0, -1):  # parents come before their children
            total[self.parents[number]] += total[number]
        return total

    def within(self, chosen: np.ndarray) -> np.ndarray:
        """Per element, whether it or one around it is chosen."""
        inside = chosen.copy()
        for number in range(1, len(inside)):
            inside[number] |= inside[self.parents[number]]
        return inside

    def other(self) -> np.ndarray:
        """Per line, whether it is in a part marked as something else."""
        marks = np.array(self.marks)
        at = [number for _, _, number in self.lines]
        lengths = np.array([len(text) for text, _, _ in self.lines], float)
        tags = np.array([tags for _, tags, _ in self.lines])
        other = self.within(marks > _PLAIN)
        if not other[at].any():
            return other[at]
        held = self.held(lengths * ~self.within(marks == _NEVER)[at])
        wholes = np.array([name in _WHOLE for name in self.names]) & (held > 0)
        if wholes.any() and not (wholes & ~other).any():
            article = int(np.argmax(held * wholes))
            if held[article] > lengths[~other[at]].sum():  # else a teaser in a list of other articles
                while article:
                    marks[article] = _NEVER if marks[article] == _NEVER else _PLAIN
                    article = self.parents[article]
        # Where there is an article, only the text in it matters.
        wholes &= ~self.within(marks > _PLAIN)
        articles = wholes & np.array([name == "article" for name in self.names])
        scope = self.within(articles if articles.any() else wholes) if wholes.any() else np.ones(len(marks), bool)
        lengths *= (scope & ~self.within(marks == _NEVER))[at]
        if lengths.any():
            held = self.held(lengths * _dense(lengths, tags))
            marks[(marks == _DOUBTFUL) & (held > held[0] / 2)] = _PLAIN
        return self.within(marks > _PLAIN)[at]


def _dense(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Lines in the upper of two clusters of smoothed text-to-tag ratios, by order of magnitude."""
    own = np.log1p(lengths / np.maximum(tags, 1))
    reach = int(3 * WIDTH)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / WIDTH) ** 2)
    inside = slice(reach, len(lengths) + reach)
    smooth = np.convolve(own, kernel)[inside] / np.convolve(np.ones(len(own)), kernel)[inside]
    cut = smooth.mean()
    for _ in range(20):  # two means in one dimension
        upper = smooth >= cut
        if upper.all():
            break
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if moved == cut:
            break
        cut = moved
    cut = min(cut, np.log1p(PROSE))
    # Smoothing lifts a footer next to long paragraphs, so its own ratio counts too.
    both = (smooth >= cut) & (own >= cut)
    return both if both.any() else own >= min(cut, own.max())


def _content(page: _Lines, other: np.ndarray) -> np.ndarray:
    """Per line, whether it is in a content region; all lines of dense text are."""
    lines = page.lines
    lengths = np.array([len(text) for text, _, _ in lines]) * ~other
    linked = np.array(page.linked)
    dense = _dense(lengths * ~linked if (lengths * ~linked).any() else lengths, np.array([tags for _, tags, _ in lines])) & (lengths > 0)
    at = np.array([number for _, _, number in lines])
    weight = page.held(lengths * dense)
    plain = ~page.within(np.array(page.marks) > _PLAIN)
    for tag in ("main", "article"):  # what the page itself names its content, if most dense text is there
        wholes = (np.array(page.names) == tag) & (weight > 0) & plain
        inside = page.within(wholes)[at]
        if wholes.any() and 2 * (lengths * dense * inside).sum() > weight[0]:
            return inside
    first, last = np.flatnonzero(dense)[[0, -1]]
    kept = np.arange(len(lines))
    kept = (kept >= first) & (kept <= last)
    # Short blocks before and after belong to it if they are of the same kind and place as a dense one.
    places = {(page.parents[n], page.names[n]) for n in at[dense]}
    kept |= np.array([(page.parents[n], page.names[n]) in places for n in at]) & ~linked
    for i in range(int(np.argmax(kept)) - 1, -1, -1):  # the title above the first block
        if page.names[at[i]] not in _HEADINGS:
            break
        kept[i] = True
    return kept


def main_text(html: str) -> str:
    """The main text of one page, blocks separated by an empty line."""
    page = _Lines()
    page.feed(html)
    page.finish()
    if not page.lines or (other := page.other()).all():
        return ""
    kept = _content(page, other) & ~other
    return "\n\n".join(text for (text, _, _), keep in zip(page.lines, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``.
    White space within a block becomes one space.

    Null and empty pages, and pages without main text, give an empty text.
    Unclosed and misplaced tags are tolerated.  Repeated rows and ids are each
    extracted.  An empty table gives an empty result.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


ship_by_value(__name__)
