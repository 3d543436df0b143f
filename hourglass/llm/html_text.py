"""Main text of web pages.

The standard library's parser streams each page's tags and text.  Every block of
text is a line with a text-to-tag ratio: its characters for each tag in it.  The
ratios are smoothed by a Gaussian along the page, and a threshold parts the lines
into content and the rest.  The innermost element that holds nearly all content
is the content region, and all of its text is kept, short lines too, as is what
stands between it and the page's headline.  Menus, adverts and the like are known
by their tags, roles and class names and never count as content.  A form or a class
name proves nothing where the article itself stands inside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGMA = 1.0
#: Share of the content's characters that the chosen region must hold.
REGION_SHARE = 0.9

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Elements that hold no article text wherever they stand.
DROPPED = frozenset(
    "applet aside audio button canvas datalist dialog footer head iframe input menu nav noframes noscript object search select "
    "script style svg template textarea title video".split()
)
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Share of a page's text from which an element with a headline or article is the page, whatever its name says.
PAGE_SHARE = 0.5
#: Words in class names and ids of parts around an article.
DROPPED_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promotion recommended related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside these in the name of such a part.
PLACE_WORDS = frozenset(
    "area bar block body bottom box button buttons container content entry fixed form global group header inner item items left links list main "
    "outer page post primary right secondary section side site slot sticky text top unit wrap wrapper".split()
)
#: Elements that may carry such words about the page as a whole.
WHOLE = frozenset("html body main".split())
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Line:
    """A block of text, the element it stands in, and the tags in it."""

    element: int
    parts: list[str] = field(default_factory=list)
    tags: int = 1


def names_side_part(names: str) -> bool:
    """Whether a class name or id, all of its words taken together, names a part around an article."""
    for name in names.split():
        words = set(_WORDS.findall(name))
        if words & DROPPED_WORDS and words <= DROPPED_WORDS | PLACE_WORDS:
            return True
    return False


class LineParser(HTMLParser):
    """Collects the lines of a page outside its dropped elements, and which elements may be side parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [-1]
        self.names = ["page"]
        self.doubtful = [False]
        self.open: list[tuple[str, int, bool]] = [("page", 0, False)]
        self.count: Counter[str] = Counter()
        self.lines = [Line(0)]

    def new_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(self.open[-1][1]))
        else:
            self.lines[-1].element = self.open[-1][1]

    def close_element(self) -> None:
        self.count[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.new_line()
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in BLOCKS and self.open[-1][0] == "p":
            self.close_element()
        values = {k: (v or "").lower() for k, v in attrs}
        hidden = "hidden" in values or "display:none" in values.get("style", "").replace(" ", "")
        site_header = tag == "header" and not (self.count["article"] or self.count["main"])
        dropped = self.open[-1][2] or tag in DROPPED or hidden or site_header
        if tag == "body" and self.open[-1][2]:  # a head without an end
            dropped = False
        named = names_side_part(f"{values.get('class', '')} {values.get('id', '')}") or values.get("role") in DROPPED_ROLES
        self.parents.append(self.open[-1][1])
        self.names.append(tag)
        self.doubtful.append(tag == "form" or (named and tag not in WHOLE))
        self.open.append((tag, len(self.parents) - 1, dropped))
        self.count[tag] += 1
        if tag in BLOCKS:
            self.new_line()
        elif tag in ("td", "th"):
            self.handle_data(" ")
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self.close_element()
            self.close_element()
        if tag in BLOCKS:
            self.new_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2] and (self.lines[-1].parts or not data.isspace()):
            self.lines[-1].parts.append(data)


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing along the page."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    near = np.convolve(values, weights)[reach : reach + len(values)]
    return near / np.convolve(np.ones(len(values)), weights)[reach : reach + len(values)]


def summed(values: np.ndarray, parents: list[int]) -> np.ndarray:
    """Each element's value with those of all elements in it."""
    held = values.astype(float)
    for k in range(len(parents) - 1, 0, -1):
        held[parents[k]] += held[k]
    return held


def inherited(marked: np.ndarray, parents: list[int]) -> np.ndarray:
    """Which elements are marked or lie in a marked one."""
    inside = marked.copy()
    for k in range(1, len(parents)):
        inside[k] |= inside[parents[k]]
    return inside


def side_parts(elements: np.ndarray, sizes: np.ndarray, parser: LineParser) -> np.ndarray:
    """Which elements lie in a form or a part with a telling name, unless that part is the page itself."""
    doubtful = np.array(parser.doubtful)
    held = summed(np.bincount(elements, weights=sizes, minlength=len(doubtful)), parser.parents)
    names = np.array(parser.names)
    title = (names == "h1") | (np.isin(names, ("article", "main")) & ~doubtful)
    page = (held >= PAGE_SHARE * held[0]) & ((summed(title, parser.parents) > 0) | np.isin(names, ("article", "main", "form")))
    return inherited(doubtful & ~page, parser.parents)


def content_region(elements: np.ndarray, sizes: np.ndarray, tags: np.ndarray, parents: list[int], names: list[str]) -> np.ndarray:
    """Which lines lie in the innermost element that holds nearly all content lines, or between it and the headline.

    Where a page has articles or a main part, lines outside them are no content.
    """
    inside = inherited(np.isin(names, ("article", "main")), parents)
    allowed = inside[elements] if inside[elements].any() else np.ones(len(elements), dtype=bool)
    ratio = smooth(np.where(allowed, sizes / tags, 0.0))
    limit = min(ratio[allowed].std(), ratio[allowed].max())
    held = summed(np.bincount(elements, weights=np.where(allowed & (ratio >= limit), sizes, 0), minlength=len(parents)), parents)
    region = 0
    for k in range(1, len(parents)):
        if parents[k] == region and names[k] not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "tr") and held[k] >= REGION_SHARE * held[0]:
            region = k
            if names[k] in ("article", "main"):
                break
    within = inherited(np.arange(len(parents)) == region, parents)[elements]
    before = np.arange(len(elements)) < np.argmax(within)
    headlines = np.flatnonzero(before & np.array([names[e] in ("h1", "h2") for e in elements]))
    if len(headlines) and not any(names[e] == "h1" for e in elements[within]):
        first = [h for h in headlines if names[elements[h]] == "h1"] or headlines
        within |= before & (np.arange(len(elements)) >= first[-1])
    return within & allowed


def main_text(html: str | None) -> str:
    """The text of a page's content region, one block a line; '' where there is none."""
    if not html:
        return ""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    texts = [" ".join("".join(line.parts).split()) for line in parser.lines]
    lines = [(text, line) for text, line in zip(texts, parser.lines, strict=True) if text]
    if not lines:
        return ""
    elements = np.array([line.element for _, line in lines])
    sizes = np.array([len(text) for text, _ in lines], dtype=float)
    wanted = ~side_parts(elements, sizes, parser)[elements]
    if not wanted.any():
        return ""
    lines, elements, sizes = [line for line, keep in zip(lines, wanted, strict=True) if keep], elements[wanted], sizes[wanted]
    tags = np.array([line.tags for _, line in lines], dtype=float)
    keep = content_region(elements, sizes, tags, parser.parents, parser.names)
    return "\n".join(text for (text, _), wanted in zip(lines, keep, strict=True) if wanted)


def page_texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for html in pages:
        yield pa.array([main_text(page.as_py()) for page in html], type=pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in code points of each row of `pages`.

    A null or empty page, and one without an article, has the empty text.  Rows
    are neither merged nor dropped; an empty table gives no rows, and other
    columns are ignored.
    """
    return pages.select("page_id", "url", F.arrow_udf(page_texts, "string")("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def pages_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of `pages`."""
    return extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
