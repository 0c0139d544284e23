"""Main content extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). The parser splits
a page into one line per block. Each line's text-to-tag ratio is smoothed with a Gaussian kernel,
and two-means clustering sets the threshold above which lines count as dense. The elements with most
of the dense text are the content regions, and are extracted including their short lines.

Pages are processed independently, so the job runs in a single pass without a shuffle.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from forecourt.llm.corpus import text_or_empty

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING_SIGMA = 1.0

# A content region needs at least this fraction of the top-scoring region's dense text.
REGION_SHARE = 0.25

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address figure figcaption ul ol li dl dt dd caption tr th".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
CONTAINER_TAGS = frozenset(
    "html body main article section div center details summary fieldset hgroup table td".split()
)
LINE_BREAK_TAGS = TEXT_BLOCK_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"br", "hr"}
IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas button select textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("li dt dd tr td th".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary
    widget related share social newsletter subscribe cookie cookies consent notice alert popup modal
    dialog comment comments reply replies""".split()
)


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add a ``text`` column with the article in each page's ``html``, one line per block.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty pages, and pages without an article, yield "". Pages are never truncated, malformed
    markup is tolerated, and duplicate rows are preserved.
    """

    @arrow_udf("string")
    def extract_articles(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html.as_py(), smoothing) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract_articles(text_or_empty("html")))


def extract_article(html: str, smoothing: float = SMOOTHING_SIGMA) -> str:
    """Extract the article text from a single HTML page."""
    lines = _LineParser().read(html)
    ratios = np.log1p([line.ratio for line in lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, smoothing)
    dense_mask = (
        smoothed >= min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    ).tolist()
    in_region = np.zeros(len(lines), bool)
    for region in _find_content_regions(lines, dense_mask):
        in_region[region.first_line : region.end_line] = True
    # Many layouts place the title outside the element that contains the paragraphs.
    title_indices = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and line.ratio
    ]
    if not in_region[title_indices].any():
        in_region[
            title_indices[: np.searchsorted(title_indices, in_region.argmax())][-1:]
        ] = True
    return "\n".join(
        line.text
        for line, is_dense, is_inside in zip(lines, dense_mask, in_region)
        if is_inside
        and not line.block.is_furniture
        and (is_dense or not line.is_menu_item)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean of each value's neighbourhood."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split with the least within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    explained_var = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[explained_var.argmax() + 1]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    style: str | None = None
    first_line: int = 0
    end_line: int | None = None
    is_unseen: bool = False
    is_furniture: bool = False
    holds_title: bool = False


@dataclass(slots=True)
class _Line:
    text: str
    link_chars: int
    tags: int
    block: _Element

    @property
    def ratio(self) -> float:
        """Characters per tag, excluding link text and boilerplate."""
        content_chars = (
            0 if self.block.is_furniture else max(len(self.text) - self.link_chars, 0)
        )
        return content_chars / max(self.tags, 1)

    @property
    def is_menu_item(self) -> bool:
        is_prose = self.block.tag == "p" or self.block.tag in HEADING_TAGS
        return not is_prose and 2 * self.link_chars > len(self.text)


def _find_content_regions(lines: list[_Line], dense_mask: list[bool]) -> list[_Element]:
    """Return the elements that contain the dense text, plus siblings with the same style.

    ``<article>`` and ``<main>`` elements take precedence if they contain enough dense text, as does
    an ``<article>`` that contains the title and some body text.
    """
    scores, titled = Counter(), set()
    for line, is_dense in zip(lines, dense_mask):
        if line.ratio:
            region = line.block.article or _find_container(line.block)
            scores[region] += is_dense * len(line.text)
            if (
                region.tag == "article"
                and region.holds_title
                and line.block.tag != "h1"
            ):
                titled.add(region)
    min_score = REGION_SHARE * max(scores.values())
    regions = [
        region
        for region, score in scores.items()
        if score >= min_score or region in titled
    ]
    for tags in (("article",), ("article", "main")):
        if semantic_regions := [region for region in regions if region.tag in tags]:
            return [
                region for region in semantic_regions if region in titled
            ] or semantic_regions
    styles = {(region.parent, region.style) for region in regions if region.style}
    return regions + [
        region for region in scores if (region.parent, region.style) in styles
    ]


def _find_container(block: _Element) -> _Element:
    """Return a block's container, treating a container with one bare line as a paragraph."""
    is_paragraph = block.container is block and block.end_line == block.first_line + 1
    if is_paragraph and block.parent.container.tag not in ("", "html", "body"):
        return block.parent.container
    return block.container


class _LineParser(HTMLParser):
    """Parses HTML into text lines, each with a reference to its enclosing block element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = _Element("")
        self.current.block = self.current.container = self.current
        self.elements: list[_Element] = []
        self.open_tags = Counter()
        self.lines: list[_Line] = []
        self.pieces: list[str] = []
        self.link_chars = self.tags = 0

    def read(self, html: str) -> list[_Line]:
        # Truncate numeric character references: int() rejects numbers with thousands of digits, and
        # those are not valid code points anyway.
        self.feed(re.sub("&#0*([0-9]{8})[0-9]*", r"&#\1", html))
        # If the page is truncated mid-tag, do not flush the remainder as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_line()
        while self.current.parent:
            self._leave(self.current.tag)
        self._settle_furniture()
        return self.lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in LINE_BREAK_TAGS
        if is_block:
            self._end_line()
            block_tag = self.current.block.tag
            if (block_tag == "p" and tag != "br") or (
                block_tag == tag and tag in SIBLING_CLOSED_TAGS
            ):
                self._leave(block_tag)
        self.tags += 1
        if tag in VOID_TAGS:
            return
        parent = self.current
        is_hidden, is_boilerplate = (
            _classify_attributes(attrs) if attrs else (False, False)
        )
        element = self.current = _Element(tag, parent, first_line=len(self.lines))
        element.style = dict(attrs).get("class", tag if tag == "section" else None)
        element.block = element if is_block else parent.block
        element.container = (
            element if is_block and tag not in TEXT_BLOCK_TAGS else parent.container
        )
        element.article = element if tag in ("article", "main") else parent.article
        element.is_furniture = tag in BOILERPLATE_TAGS or (
            is_boilerplate and tag not in ("html", "body")
        )
        element.is_unseen = parent.is_unseen or is_hidden or tag in IGNORED_TAGS
        element.holds_title = tag in ("h1", "main")
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in LINE_BREAK_TAGS:
            self._end_line()
        if self.open_tags[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        element = self.current
        if element.is_unseen or (element.is_furniture and element.block is not element):
            return
        self.pieces.append(data)
        if self.open_tags["a"]:
            self.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(i)

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(
                _Line(text, self.link_chars, self.tags, self.current.block)
            )
            self.tags = 0
        self.pieces, self.link_chars = [], 0

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            element, self.current = self.current, self.current.parent
            element.end_line = len(self.lines)
            self.current.holds_title |= element.holds_title
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, exempting page wrappers and article titles."""
        char_offsets = np.cumsum([0, *(len(line.text) for line in self.lines)]).tolist()
        for element in self.elements:
            if element.is_furniture and element.holds_title:
                num_chars = (
                    char_offsets[element.end_line] - char_offsets[element.first_line]
                )
                element.is_furniture = (
                    element.tag == "header" or 2 * num_chars <= char_offsets[-1]
                )
            is_title = element.tag == "h1" and element.article
            element.is_furniture |= (
                element.article if is_title else element.parent
            ).is_furniture


def _classify_attributes(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Return whether the attributes hide their element and whether they mark it as boilerplate."""
    is_hidden = is_boilerplate = False
    for name, value in attrs:
        if name in ("class", "id", "role"):
            words = re.findall("[A-Z]?[a-z]+|[A-Z]+", value or "")
            is_boilerplate |= not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
        elif name == "style":
            is_hidden |= bool(re.search(r"display\s*:\s*none", value or ""))
        else:
            is_hidden |= name == "hidden"
    return is_hidden, is_boilerplate
