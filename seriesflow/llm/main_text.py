"""The main text of web pages, found by the ratios of their tag paths.

All blocks of text under the same path of tags, such as the paragraphs of an article or the
entries of a menu, are judged together. A path's ratios are its characters outside links and
its punctuation marks per block. Short blocks beside long ones, such as headings and lists,
share in the ratios of what encloses them. The ratios are multiplied, and paths well below
what most of the page's text has are left out. What the markup itself calls a menu, notice or
comment is left out at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

LEAST = 0.1  # of the score that the page's text has on average
SHARED = 0.5  # part of the enclosing path's score that a block gets at least, and again for each path around that
NAMED = 10  # factor for what lies in an article or main element
DEEPEST = 512  # elements open at once; what lies deeper counts as text of the last one, as in browsers

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# elements that never hold the text of an article
OUTSIDE = frozenset(
    "applet aside audio button canvas datalist dialog footer head iframe map menu nav noscript object script select style svg "
    "template textarea video".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# words in the class or id of elements beside an article
NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr menu modal nav navbar navigation newsletter notice pagination paywall popup promo promotion related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER = frozenset(("header", "masthead"))
ARTICLE = frozenset("article entry post story".split())  # words for the article itself, whose header holds its title
PARTS = frozenset("ul ol li dl dt dd table thead tbody tfoot tr td th blockquote figure".split())  # what articles are made of
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES = {  # what the start of an element ends, up to the element that holds both
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
MARKS = re.compile(r"[.,;:!?…。，、；：！？]")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """An open element: its path of tags and whether it lies outside the main text."""

    __slots__ = ("tag", "path", "named", "article", "outside", "unsure", "up")

    def __init__(self, tag: str, attrs: dict[str, str | None], up: Element | None):
        self.tag, self.up = tag, up
        kind = attrs.get("class") or ""
        self.path = (up.path if up else ()) + (f"{tag}.{kind}" if kind else tag,)
        self.named = tag in ("article", "main") or (up is not None and up.named)
        self.article = self.named or (up is not None and up.article)
        self.outside, self.unsure = tag in OUTSIDE, tag == "form"
        if attrs:
            words = {w.lower() for w in WORD.findall(f"{kind} {attrs.get('id') or ''}")}
            self.article = self.article or bool(words & ARTICLE)
            self.outside = (
                self.outside or "hidden" in attrs or attrs.get("aria-hidden") == "true"
                or (attrs.get("role") or "").lower() in ROLES or bool(HIDDEN.search(attrs.get("style") or ""))
            )
            if tag not in ("html", "body", "main"):
                # a form or sidebar layout may be wrapped around the whole page; its first heading tells
                self.unsure = self.unsure or bool(words & NAMES - HEADER)
                self.outside = self.outside or (not self.article and bool(words & HEADER))
        if tag == "header" and not self.article:
            self.outside = True

    def left_out(self) -> bool:
        element: Element | None = self
        while element and not (element.outside or element.unsure):
            element = element.up
        return element is not None


class Outline(HTMLParser):
    """The blocks of text of a page, each with the element that holds it and its links' length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[Element, str, int]] = []
        self.open: list[Element] = []
        self.texts: list[str] = []
        self.linked = 0
        self.link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            holder = self.open[-1] if self.open else Element("html", {}, None)
            self.blocks.append((holder, text, min(self.linked, len(text))))
        self.texts, self.linked, self.link = [], 0, False

    def leave(self, depth: int) -> None:
        self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.link = self.link or tag == "a"
            if tag == "br":
                self.texts.append(" ")
            if tag in VOID or not attrs:
                return
            element = Element(tag, dict(attrs), self.open[-1] if self.open else None)
            if (element.outside or element.unsure) and len(self.open) < DEEPEST:
                self.end_block()
                self.open.append(element)
            return
        self.end_block()
        if tag in VOID:
            return
        ended, within = CLOSES.get(tag, ({"p"}, {"table", "button"}))
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in ended:
                del self.open[depth:]
                break
            if self.open[depth].tag in within or len(self.open) - depth > 20:
                break
        if len(self.open) == DEEPEST:
            return
        element = Element(tag, dict(attrs), self.open[-1] if self.open else None)
        self.open.append(element)
        if tag in ("h1", "main"):
            while element := element.up:
                element.unsure = False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                return self.leave(depth)
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.texts.append(data)
        if self.link:
            self.linked += len(data)

    def read(self, html: str) -> None:
        """Reads a whole page. Tags that the page's end cuts off are dropped unread."""
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        if self.cdata_elem is None:
            self.handle_data(unescape(CUT_OFF.split(html[end:], maxsplit=1)[0]))
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)


def scores(blocks: list[tuple[Element, str, int]]) -> list[float]:
    """How much each block looks like running text, by the ratios of its path."""
    own: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text, linked in blocks:
        values = (1, len(text) - linked, len(MARKS.findall(text)) if linked < len(text) else 0)
        own[element.path] = [a + b for a, b in zip(own[element.path], values)]
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, values in own.items():
        for depth in range(len(path), 0, -1):
            sums[path[:depth]] = [a + b for a, b in zip(sums[path[:depth]], values)]
    fused = {path: chars / n * (1 + marks / n) for path, (n, chars, marks) in sums.items()}
    found: dict[tuple[str, ...], float] = {}
    for element, _, _ in blocks:
        path = element.path
        if path not in found:
            best, share = fused[path], SHARED
            for depth in range(len(path) - 1, 0, -1):
                tag = path[depth - 1].partition(".")[0]
                if tag not in ("html", "body"):
                    best = max(best, share * fused[path[:depth]])
                    share *= 1 if tag in PARTS else SHARED
            found[path] = best * (NAMED if element.named else 1)
    return [found[element.path] for element, _, _ in blocks]


def main_blocks(html: str | None) -> list[str]:
    """The blocks of a page's main text in order, each with single spaces."""
    page = Outline()
    page.read(html or "")
    blocks = [b for b in page.blocks if not b[0].left_out()]
    if not blocks:
        return []
    found = scores(blocks)
    size = sum(len(text) for _, text, _ in blocks)
    least = LEAST * sum(score * len(text) for score, (_, text, _) in zip(found, blocks)) / size
    kept, after = [], False
    for score, (element, text, _) in zip(reversed(found), reversed(blocks)):
        # a heading belongs to the text that it stands above
        after = score >= least or (after and element.tag in HEADINGS)
        if after:
            kept.append(text)
    return kept[::-1]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(text=["\n\n".join(main_blocks(html)) for html in batch.pop("html")])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of `pages`, blocks joined by an empty line.

    Character references are decoded, white space within a block becomes one space, and nothing
    of the main text is cut. A null or empty page has an empty text, as has one without any text
    outside menus and the like. Text without markup is one block. Repeated rows are treated
    alike, each by itself; other columns are ignored."""
    pages = pages.select("page_id", "url", "html")
    return pages.mapInPandas(_extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page in `data_dir` and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) AS long) AS n_chars")
