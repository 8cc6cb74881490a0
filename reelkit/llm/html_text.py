"""The main text of web pages, without what the site puts around it.

Each page is parsed into elements.  Menus, adverts, forms, comments and the like go by their tag or
class.  What else belongs to the site's template is told from the text by its recurrence: every
element subtree is hashed, Spark counts the hashes per host, and the subtrees that recur on many
different pages of a host are deleted.  In articles only containers are, since articles of a site may
well share a heading or a paragraph.
"""

from __future__ import annotations

import html
import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table

#: Different pages of a host that hold a subtree from which it is template, however large the host.
TEMPLATE_PAGES = 5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)""", re.S)
_RAW = {"script", "style", "noscript", "textarea", "title", "iframe", "template", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
           "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
           "button", "select", "option", "svg", "canvas", "object", "audio", "video"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object",
          "head", "option", "canvas", "audio", "video"}
#: Elements that end when another of the given ones starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "td", "th", "article", "main", "body", "section", "div"}
#: Elements that can be template inside an article; a paragraph or heading there is text.
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table"}
_WRAPPERS = {"html", "body", "main", "article"}
#: Words of an element's class, id or role that mark it as something other than the text.
_ASIDE_WORDS = {
    "nav", "navbar", "navigation", "menu", "sidebar", "footer", "cookie", "cookies", "consent",
    "notice", "banner", "ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored",
    "promo", "comment", "comments", "disqus", "share", "sharing", "social", "related", "breadcrumb",
    "breadcrumbs", "newsletter", "subscribe", "popup", "modal", "search", "complementary",
    "contentinfo", "pagination", "widget", "replies", "gdpr"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/>=])|aria-hidden\s*=\s*["']?true|"""
                     r"""style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


class _Element:
    __slots__ = ("tag", "aside", "article", "parts", "number")

    def __init__(self, tag: str, aside: bool, article: bool, number: int):
        self.tag, self.aside, self.article, self.number = tag, aside, article, number
        self.parts: list[str] = [tag]


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article or _HIDDEN.search(attributes):
        return True
    return tag not in _WRAPPERS and any(
        not _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", m.lower()))
        for m in _NAMES.findall(attributes))


class ParsedPage:
    """blocks: (text, numbers of the elements around it) in page order, without those that a tag or
    class rules out; hashes: subtree hash by element number."""

    def __init__(self, page: str):
        self.blocks: list[tuple[str, tuple[int, ...]]] = []
        self.hashes: dict[int, int] = {}
        self._open = [_Element("", False, False, 0)]
        self._text: list[str] = []
        self._read(page)
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def subtrees(self) -> list[int]:
        """Hashes of the elements that hold any block."""
        return list({self.hashes[n] for _, around in self.blocks for n in around
                     if n in self.hashes})

    def version(self) -> int:
        """Hash of the blocks' texts, the same for copies of a page."""
        return xxhash.xxh64_intdigest("\0".join(text for text, _ in self.blocks)) - (1 << 63)

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            self._text = []
            if text:
                self.blocks.append((text, tuple(e.number for e in self._open)))

    def _close(self) -> None:
        if self._open[-1].tag not in _INLINE:
            self._end_block()
        done = self._open.pop()
        if done.tag not in ("html", "body"):
            digest = xxhash.xxh64_intdigest("\0".join(done.parts))
            if done.tag in _CONTAINERS or not done.article:
                self.hashes[done.number] = digest - (1 << 63)
            self._open[-1].parts.append(f"{digest:x}")

    def _close_to(self, tags: set[str], holders: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless a holder is between."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._close()
                return
            if self._open[depth].tag in holders:
                return

    def _add(self, text: str) -> None:
        if text:
            if not self._open[-1].aside:
                self._text.append(text)
            self._open[-1].parts.append(" ".join(text.split()))

    def _read(self, page: str) -> None:
        at, number = 0, 0
        while token := _TOKEN.search(page, at):
            self._add(page[at:token.start()])
            at, tag = token.end(), (token[2] or "").lower()
            if not tag:
                continue
            if token[1]:
                self._close_to({tag}, {"table"} if tag != "table" else set())
                continue
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag not in _INLINE:
                self._close_to({"p"}, _HOLDERS)
                self._end_block()
            if tag in _ENDS:
                self._close_to(_ENDS[tag], {"ul", "ol", "dl", "table"})
            if tag in _VOID:
                if tag in _INLINE:
                    self._text.append(" ")
                continue
            number += 1
            top = self._open[-1]
            article = top.article or tag in ("article", "main")
            self._open.append(_Element(
                tag, top.aside or _is_aside(tag, token[3], top.article), article, number))
        self._add(page[at:])


def main_text(page: str | None, template: set[int] = frozenset()) -> str:
    """Blocks of the main text, each with single blanks, joined by empty lines."""
    parsed = ParsedPage(page or "")
    deleted = {n for n, digest in parsed.hashes.items() if digest in template}
    return "\n\n".join(text for text, around in parsed.blocks if deleted.isdisjoint(around))


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))


def page_subtrees(pages: DataFrame) -> DataFrame:
    """(page_id, host, version, subtree): the hashes of the subtrees that hold text.

    ``version`` is the hash of the page's texts.
    """
    @F.pandas_udf("struct<version: bigint, subtrees: array<bigint>>")
    def subtrees(texts: pd.Series) -> pd.DataFrame:
        parsed = [ParsedPage(t or "") for t in texts]
        return pd.DataFrame({"version": [p.version() for p in parsed],
                             "subtrees": [p.subtrees() for p in parsed]})

    return (pages.select("page_id", host(F.col("url")).alias("host"), subtrees("html").alias("_s"))
            .select("page_id", "host", "_s.version", F.explode("_s.subtrees").alias("subtree")))


def extract_pages(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, url, text), one row per row of ``pages``.

    Copies of one page count once towards a host's template, so that a page isn't taken for
    template because it was stored many times.  A null or empty page has an empty text, a null or
    broken URL belongs to one host without a name, and a page without a ``page_id`` loses no
    recurring subtrees.  Other columns are ignored.
    """
    found = stored(page_subtrees(pages), "page_subtrees")
    versions = found.select("host", "version", "subtree").distinct()
    template = (versions.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= template_pages))
    removed = (found.join(template, ["host", "subtree"])
               .groupBy("page_id").agg(F.collect_set("subtree").alias("_template")))

    @F.pandas_udf("string")
    def text(texts: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, set() if s is None else set(s))
                          for t, s in zip(texts, templates)], dtype=object)

    return (pages.select("page_id", "url", "html").join(removed, "page_id", "left")
            .select("page_id", "url", text("html", "_template").alias("text")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_pages(read_table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
