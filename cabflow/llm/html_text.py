"""The main text of web pages, by text-to-tag ratio.

A page is read as a stream of parser events and cut into lines at the elements
that begin a new block. Each line has a ratio of text to tags; the logarithms of
the ratios are smoothed with a Gaussian window, and lines not far below their
median, in which no line counts for much, form the core of the content. The
elements that hold core lines are the content regions: their other lines, such
as short paragraphs, belong to the text too. On pages without an article or main
element so do the containers beside them, unless they are mostly links. Menus,
headers, footers, sidebars, notices, adverts, forms and comments are left out by their
element or by a telling class or id. Such a name must be telling as a whole, as
``has-sidebar`` says nothing about the element itself, and it never hides the
page's main element or an article, save an article within another, which is a
comment or a teaser.

White space within a line becomes one space. Defined results: a null, empty or
text-free page gives an empty text; unclosed and misplaced tags are tolerated;
repeated rows get the same result; extra columns are ignored.
"""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("article main".split())
CONTAINERS = frozenset("body div section td".split())
#: Whole classes, ids and roles, in lower case with hyphens, that mark what is no part of the article.
NOT_CONTENT = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header menu modal nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container ad-slot comment-form comment-list comments-area comments-section cookie-banner cookie-bar"
    " cookie-consent cookie-notice disqus-thread footer-nav main-menu main-nav main-navigation nav-bar nav-menu"
    " newsletter-signup page-footer related-articles related-posts share-buttons share-links site-footer site-header"
    " site-nav site-navigation social-links social-share widget-area".split()
)
#: Words that mark the same as the first or last part of a longer name, as in sidebar-left.
NOT_CONTENT_PARTS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus"
    " footer gdpr menu modal nav navbar newsletter popup sidebar sponsored widget".split()
)
#: First parts of names that say what a wrapper holds or lacks, as in has-sidebar.
DESCRIBING = frozenset("content has hide layout no show with without".split())
#: Whether an element is part of the page's text, hidden by a name on it or around it, or by its kind of element.
SHOWN, NAMED, HIDDEN = range(3)
#: Lines on either side that the smoothing takes in, and its standard deviation.
REACH = 2
SIGMA = 1.0
#: Characters that a line counts for at most in the median, and how many times lower than it a core line's ratio may be.
COUNTED = 200
BELOW = 4.0


def marks_no_content(names: str) -> bool:
    """Whether a class, id or role attribute has a name that marks what is no part of the article."""
    for name in names.lower().replace("_", "-").split():
        first, _, rest = name.partition("-")
        if name in NOT_CONTENT or first in NOT_CONTENT_PARTS:
            return True
        if first not in DESCRIBING and rest.rpartition("-")[2] in NOT_CONTENT_PARTS:
            return True
    return False


class PageLines(HTMLParser):
    """Collects (text, tags, region) lines from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, int]] = []  # element, SHOWN or NAMED or HIDDEN, region
        self.parts: list[str] = []
        self.tags = 0
        self.regions = 0
        self.around = [-1]  # per region, the region that holds it
        self.linked = [0]  # per region, characters within links
        self.articles: set[int] = set()
        self.link = False

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are of no use here and cost time

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # the parser itself refuses sections that it does not know

    def state(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (SHOWN, 0)

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, self.tags, self.state()[1]))
            self.parts = []
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append("\n")
        if tag in EMPTY:
            return
        out, region = self.state()
        if out != HIDDEN:
            own = tag == "main" or tag == "article" and not any(x[0] == "article" for x in self.open)
            if tag in LEFT_OUT:
                out = HIDDEN
            elif own:
                out = SHOWN
            elif attrs and out == SHOWN and tag not in ("html", "body"):
                names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                out = NAMED if marks_no_content(names) else SHOWN
            # The outermost article is one region with all it holds; elsewhere each container is its own.
            if (tag in REGIONS or tag in CONTAINERS) and not any(x[0] in REGIONS for x in self.open):
                self.regions += 1
                self.around.append(region)
                self.linked.append(0)
                region = self.regions
                if tag in REGIONS:
                    self.articles.add(region)
        if tag == "a":
            self.link = any(k == "href" for k, _ in attrs)
        self.open.append((tag, out, region))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag == "a" or tag in BLOCKS:
            self.link = False
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in REGIONS or self.open[at][0] in LEFT_OUT:
                if not any(x[0] == tag and tag in BLOCKS - {"p"} for x in self.open[:at]):
                    break

    def handle_data(self, data: str) -> None:
        out, region = self.state()
        if out == SHOWN:
            self.parts.append(data)
            if self.link:
                self.linked[region] += len(data.strip())

    def with_siblings(self, chosen: set[int]) -> set[int]:
        """``chosen`` and the containers beside them with all they hold, without those that are mostly links."""
        sizes = [0] * (self.regions + 1)
        for text, _, region in self.lines:
            sizes[region] += len(text)
        parents = {self.around[x] for x in chosen if x}
        beside: set[int] = set()
        for region in range(1, self.regions + 1):
            if (self.around[region] in parents or self.around[region] in beside) and 2 * self.linked[region] <= sizes[region]:
                beside.add(region)
        return chosen | beside


def smooth(ratios: np.ndarray) -> np.ndarray:
    window = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SIGMA) ** 2)
    padded = np.pad(ratios, REACH, mode="edge")
    return np.convolve(padded, window / window.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The article of one page, a line per block."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = np.log([len(text) / max(1, tags) for text, tags, _ in page.lines])
    order = np.argsort(ratios)
    counted = np.cumsum([min(len(page.lines[i][0]), COUNTED) for i in order])
    median = ratios[order[np.searchsorted(counted, counted[-1] / 2)]]
    core = np.maximum(ratios, smooth(ratios)) >= median - np.log(BELOW)
    # All articles of the page, however short; what stands beside them is not its text.
    regions = page.articles.intersection(region for _, _, region in page.lines)
    if not regions:
        regions = page.with_siblings({region for (_, _, region), chosen in zip(page.lines, core) if chosen})
    return "\n".join(text for text, _, region in page.lines if region in regions)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text, one row per page."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in html], dtype=object)

    return pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
