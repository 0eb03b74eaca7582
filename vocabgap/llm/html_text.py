"""Main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages of a host share a template, and the pages whose paths sort next to each
other share most of it. Their text lines are aligned by longest common
subsequence, and shared lines are deleted as template. Markup is evidence too:
lines inside an article or main element are its content even if two pages share
them, and lines inside navigation, forms, adverts and the like never are, even if
they differ from page to page. Forms and elements that only have the name of a frame
may also wrap the content, so an article or main element inside them counts again.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgap.llm.common import running_total, small_side
from vocabgap.llm.url_filter import host_of, path_of
from vocabgap.operators.staging import written

# Elements whose text is never read.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "canvas"}
# Elements that frame the content.
FRAME = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
MAIN = {"article", "main"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu"}
# Words in a class or id that mark a frame.
FRAME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead",
    "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login",
    "related", "share", "sharing", "social", "widget",
}
# Names of comments, and of sections that hold them. An article among comments is one of them.
COMMENT_NAMES = {"comment", "comments", "reply"}
COMMENT_SECTION_NAMES = COMMENT_NAMES | {"replies", "disqus"}
# Parts of names that tell what an element has or lacks ("has-sidebar", "share-enabled"), not what it is.
TRAITS = re.compile(r"(?<![a-z0-9])(?:has|no|with|without)[-_]\S*|\S*[-_](?:enabled|disabled)(?![a-z0-9])")
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag of the first kind ends an open element of the second kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# A whole tag. Nothing in it is tried twice.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>\"']*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
TAG_START = re.compile(r"<(?:(!--)|[!?]|/?[a-zA-Z])")
UNQUOTED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NAME_PARTS = re.compile(r"[^a-z0-9]+")

# Two pages that share more of their open lines than this are copies of one page, not two pages of one template.
COPY_SHARE = 0.8


@dataclass
class Lines:
    """The text lines of a page and the place of each.

    ``article`` and ``main`` are content. ``wrapped`` is an article inside an element named
    like a frame: the content, or a teaser beside it. ``frame``, ``form`` and ``named``
    (an element named like a frame) are not content, and markup leaves ``open`` undecided.
    """

    text: list[str] = field(default_factory=list)
    place: list[str] = field(default_factory=list)

    def add(self, pieces: list[str], place: str) -> None:
        line = " ".join(html.unescape("".join(pieces)).split())
        if line:
            self.text.append(line)
            self.place.append(place)


def _framing(tag: str, attributes: str, in_content: bool) -> str | None:
    """Which kind of frame an element is: ``frame``, ``form``, ``named`` or none. An article's own header belongs to it."""
    found = "form" if tag == "form" else None
    if tag in FRAME and not found and not (tag == "header" and in_content):
        return "frame"
    if not attributes or tag in ("html", "body"):
        return found
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return "frame"
        if name == "style" and "display:none" in value.replace(" ", ""):
            return "frame"
        if name == "role" and value in FRAME_ROLES:
            if value != "form":
                return "frame"
            found = found or "form"
        if name in ("class", "id") and tag != "header":
            names = set(NAME_PARTS.split(TRAITS.sub(" ", value)))
            if names & (COMMENT_NAMES if tag in MAIN else COMMENT_SECTION_NAMES):
                return "frame"
            if tag not in MAIN and names & FRAME_NAMES:
                found = "named"
    return found


def _place(outer: str, framing: str | None, content: str | None) -> str:
    """The place of an element's text, from that around it, its kind of frame and whether it is an article or main element."""
    in_article = outer in ("article", "wrapped")
    if "frame" in (outer, framing) or (framing and in_article):
        return "frame"
    if framing:
        return "named" if "named" in (outer, framing) else "form"
    if content == "article" and outer == "named":
        return "wrapped"
    return content if content and not in_article else outer


class _Tags:
    """Finds the tags of a page one after another, in time that grows with its length.

    A tag that never ends is text. It was read to the end of the page to find out, so from then on
    a tag ends at the next bracket, quoted or not.
    """

    def __init__(self, source: str):
        self.source, self.tag = source, TAG

    def after(self, at: int) -> tuple[int, int, str, str, str] | None:
        """Start, end, slash, name and attributes of the next tag; comments and declarations have no name."""
        while found := TAG_START.search(self.source, at):
            start = found.start()
            if found[1]:
                end = self.source.find("-->", found.end())
                return start, end + 3 if end >= 0 else len(self.source), "", "", ""
            if self.source[start + 1] in "!?" or self.tag is UNQUOTED_TAG:
                end = self.source.find(">", start)
                if end < 0:
                    return None
                if self.source[start + 1] in "!?":
                    return start, end + 1, "", "", ""
            if whole := self.tag.match(self.source, start):
                return start, whole.end(), whole[1], whole[2].lower(), whole[3]
            self.tag, at = UNQUOTED_TAG, start + 1
        return None


def page_lines(source: str | None) -> Lines:
    """The text lines of an HTML page, one for each block, white space collapsed and references decoded."""
    source = source or ""
    lines, pieces, at = Lines(), [], 0
    stack: list[tuple[str, str]] = []  # open elements and the place that their text has
    opened: Counter[str] = Counter()
    place, tags = "open", _Tags(source)
    while found := tags.after(at):
        start, end, closing, tag, attributes = found
        pieces.append(source[at:start])
        at = end
        if not tag:
            continue
        if tag not in INLINE | UNREAD:
            lines.add(pieces, place)
            pieces = []
        elif tag == "br":
            pieces.append(" ")
        if closing:
            while opened[tag]:
                name = stack.pop()[0]
                opened[name] -= 1
                if name == tag:
                    break
        elif tag in UNREAD:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        elif tag not in VOID and not (attributes or "").endswith("/"):
            if tag not in INLINE and stack and stack[-1][0] == "p":
                opened[stack.pop()[0]] -= 1
            while stack and stack[-1][0] in ENDS.get(tag, ()):
                opened[stack.pop()[0]] -= 1
            outer = stack[-1][1] if stack else "open"
            is_main = tag == "main" or "main" in re.findall(r"role\s*=\s*[\"']?(\w+)", attributes or "")
            content = "article" if tag == "article" else "main" if is_main else None
            inner = _place(outer, _framing(tag, attributes or "", outer in ("article", "main", "wrapped")), content)
            if inner != outer and tag in INLINE:
                lines.add(pieces, place)
                pieces = []
            stack.append((tag, inner))
            opened[tag] += 1
        now = stack[-1][1] if stack else "open"
        if now != place:
            lines.add(pieces, place)
            pieces, place = [], now
    lines.add([*pieces, source[at:]], place)
    return lines


def shared_lines(page: list[str], neighbour: list[str]) -> set[int]:
    """Places of the lines of ``page`` in a longest sequence that both pages have in the same order.

    The n-th copy of a line can only meet its n-th copy on the other page, so the
    longest common subsequence is a longest rising one, found in one pass.
    """
    copies: Counter[str] = Counter()
    places = {}
    for j, line in enumerate(neighbour):
        places[line, copies[line]] = j
        copies[line] += 1
    copies.clear()
    ends, last, before = [], [], {}
    for i, line in enumerate(page):
        j = places.get((line, copies[line]))
        copies[line] += 1
        if j is not None:
            length = bisect_left(ends, j)
            before[i] = last[length - 1] if length else None
            ends[length : length + 1], last[length : length + 1] = [j], [i]
    shared, i = set(), last[-1] if last else None
    while i is not None:
        shared.add(i)
        i = before[i]
    return shared


def without_template(page: Lines, neighbour: Lines | None) -> list[str]:
    """The lines of ``page`` that are its main text, given the page next to it."""
    if "article" in page.place:
        wanted = {"article", "main"}
    else:
        wanted = {"main" if "main" in page.place else "open", "wrapped"}
    shared: set[int] = set()
    if neighbour is not None and "open" in wanted:
        shared = {i for i in shared_lines(page.text, neighbour.text) if page.place[i] == "open"}
        if len(shared) > COPY_SHARE * page.place.count("open"):
            shared = set()
    return [line for i, (line, place) in enumerate(zip(page.text, page.place)) if place in wanted and i not in shared]


def neighbours(pages: DataFrame) -> DataFrame:
    """``page_id``, ``_pair`` and ``_at``: pages in the order of their paths, two by two within each host.

    An odd last page joins the pair before it. Only ids and URLs are sorted, by
    range, so a host may hold any share of the pages. Pages whose URL is null are
    one host.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("_host"), path_of(F.col("url")).alias("_path"))
    ranged = written(
        urls.repartitionByRange("_host", "_path", "page_id")
        .select("*", F.spark_partition_id().alias("_range"), F.lit(1).cast("long").alias("_one")),
        "page-order",
    )
    counts = ranged.groupBy("_host").agg(F.count("*").alias("_pages")).withColumnRenamed("_host", "_site")
    placed = running_total(ranged, ["_host"], "_range", ["_path", "page_id"], "_one", "_at")
    last_single = (F.col("_at") == F.col("_pages") - 1) & (F.col("_at") % 2 == 0) & (F.col("_pages") > 1)
    pair = F.floor(F.col("_at") / 2) - last_single.cast("long")
    return placed.join(counts, F.col("_host") == F.col("_site")).select(
        F.col("page_id").alias("_id"), F.xxhash64("_host", pair).alias("_pair"), "_at"
    )


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text`` (its blocks, one on each line).

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``. Null and empty pages, and pages
    without main text, give an empty text. A page that is alone on its host is judged
    by its markup only. An empty table gives no rows.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in batches for row in frame[["page_id", "url", "html", "_pair"]].itertuples(index=False, name=None))
        done = []
        for _, group in groupby(rows, key=lambda row: row[3]):
            group = [(page_id, url, page_lines(source)) for page_id, url, source, _ in group]
            for i, (page_id, url, lines) in enumerate(group):
                beside = group[i - 1] if i else (group[1] if len(group) > 1 else None)
                done.append((page_id, url, "\n".join(without_template(lines, beside[2] if beside else None))))
            if len(done) >= 1000:
                yield pd.DataFrame(done, columns=["page_id", "url", "text"])
                done = []
        yield pd.DataFrame(done, columns=["page_id", "url", "text"])

    pairs = small_side(written(neighbours(pages), "page-pairs"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (
        pages.select("page_id", "url", "html").join(pairs, F.col("page_id") == F.col("_id"))
        .repartition("_pair").sortWithinPartitions("_pair", "_at")
        .mapInPandas(extract, f"page_id {id_type}, url string, text string")
    )
