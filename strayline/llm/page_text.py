"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: elements with the same way of tags and
classes from the root are one node.  A node matters if its layout (the elements in it)
or its content differs from page to page; the entropy of both over the host's pages
measures this.  Branches that hardly vary are the site's template and are removed.
Copies and near copies of a page count once, as they would make any article look like template.
Names speak too, which is all there is for a host with a single page: ``nav``,
``footer``, class ``ad`` and the like are not the article; ``article`` and ``main`` are.
A name that only hints at template (``search-results``) counts once the tree confirms it,
and no name removes an element around the article or most of the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.tables import read_table, stored

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "td", "th"}
# Elements that a new element of the group closes when they were left open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}, "body": {"head"}}
CLOSE_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
           "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Elements without readable text, those beside an article, and those that sites also put around one.
UNSEEN_TAGS = {"button", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
BESIDE_TAGS = {"aside", "footer", "menu", "nav"}
FRAME_TAGS = {"dialog", "form"}
NOISE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
               "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}
# Text by others than the author: it varies as much as the article, so the style tree cannot judge it.
FOREIGN_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "comment", "comments", "disqus", "promo", "replies", "sponsor", "sponsored"}
MAIN_TAGS = {"article", "main"}
# What an article consists of.  Articles of a site may share headings and lines, so only boxes inside them can be template.
PROSE_TAGS = {"blockquote", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ol", "p", "pre", "table", "tbody", "thead", "tr", "ul"}
# What speaks against an element, from weak to strong; the style tree decides on the first two.
HINTED, NAMED, FRAME, FOREIGN, BESIDE, UNSEEN = range(1, 7)
MIXERS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)


def name_doubt(classes: str, other: str) -> int:
    """How much the names of an element, its classes and its id and role, speak against it."""
    doubt = 0
    for k, name in enumerate([*classes.split(), None, *other.split()]):
        parts = re.findall("[a-z]+", (name or "").lower())
        known = [p in NOISE_NAMES for p in parts]
        if any(known):
            # A class "comments-area" holds comments; an id "comments-on-style" can be a heading's.
            foreign = parts[0] in FOREIGN_NAMES and k < len(classes.split()) or all(known) and not FOREIGN_NAMES.isdisjoint(parts)
            doubt = max(doubt, FOREIGN if foreign else NAMED if all(known) else HINTED)
    return doubt


class Element:
    """An element of a page: its way from the root, and what it holds."""

    __slots__ = ("tag", "path", "up", "doubt", "worst", "main", "safe", "noise", "inside", "text", "sizes")

    def __init__(self, tag: str, path: str, up: Element | None, doubt: int):
        self.tag, self.path, self.up, self.doubt = tag, path, up, doubt
        self.worst = max(doubt, up.worst if up else 0)
        self.main = tag if tag == "article" or tag == "main" and up.main != "article" else up.main if up else ""
        self.safe, self.noise = 0, False  # safe: length of the way to the innermost element around it that must stay
        self.inside, self.text = [], xxhash.xxh3_64()
        self.sizes = {"": 0, "main": 0, "article": 0}  # characters anywhere, in main elements, in articles


class PageReader(HTMLParser):
    """Splits a page into blocks of text and describes every element for the style tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", "", None, 0)]
        self.words, self.blocks, self.nodes, self.elements = [], [], [], []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            at = self.open[-1]
            self.blocks.append((text, at))
            for element in self.open:
                element.text.update(text.encode("utf-8", "surrogatepass"))
                if at.worst < BESIDE or at.main and at.worst < UNSEEN:
                    element.sizes[at.main] += len(text)

    def close(self) -> None:
        super().close()
        self.leave(1)
        tags = {e.tag for e in self.elements}
        where = "article" if "article" in tags else "main" if "main" in tags else ""
        whole = self.open[0].sizes[where]
        for e in self.elements:
            # An element with most of the article's text, or the page's without an article, stays whatever its name.
            stays = 2 * e.sizes[where] > whole and (e.doubt <= FRAME or not e.up.main)
            e.noise = e.up.noise or e.doubt >= FRAME and not stays
            e.safe = len(e.path) if e.tag in MAIN_TAGS or e.doubt and stays else e.up.safe
            e.doubt = 0 if stays else e.doubt

    def leave(self, depth: int) -> None:
        self.end_block()
        while len(self.open) > depth:
            done = self.open.pop()
            layout = xxhash.xxh3_64_intdigest(" ".join(done.inside).encode())
            self.nodes.append((done, layout - 2 ** 63, done.text.intdigest() - 2 ** 63))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE or tag in VOID:
            self.words.append(" " if tag in ("br", "td", "th", "img", "hr") else "")
            if tag == "hr":
                self.end_block()
            return
        closes = CLOSES.get(tag, {"p"} if tag in CLOSE_P else set())
        if self.open[-1].tag in closes:
            self.leave(len(self.open) - 1)
        self.end_block()
        up = self.open[-1]
        marks = dict(attrs)
        classes, other = marks.get("class") or "", f"{marks.get('id') or ''} {marks.get('role') or ''}"
        style = tag + "".join("." + c for c in sorted(classes.split()))
        doubt = 0
        if tag in UNSEEN_TAGS:
            doubt = UNSEEN
        elif tag in BESIDE_TAGS:
            doubt = BESIDE
        elif tag not in ("html", "body"):
            framed = tag in FRAME_TAGS or "hidden" in marks or tag == "header" and not up.main
            doubt = max(FRAME * framed, name_doubt(classes, other) if classes or other != " " else 0)
            if doubt in (HINTED, NAMED):  # a branch of its own for the tree to judge
                style += "".join("#" + re.sub("[0-9]+", "", name) for name in other.split())
        up.inside.append(style)
        self.open.append(Element(tag, f"{up.path}/{style}", up, doubt))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                return self.leave(depth)

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def sketch(texts: list[str]) -> int:
    """A number that copies of a text share, and most near copies: from its least hashes of three words in a row."""
    words = " ".join(texts).encode("utf-8", "surrogatepass").split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    if len(codes) > 2:
        codes = (codes[:-2] * MIXERS[0] + codes[1:-1]) * MIXERS[1] + codes[2:]
        codes = codes ^ codes >> np.uint64(32)
        codes = (codes * MIXERS).min(axis=1)
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - 2 ** 63


def read_pages(pages: DataFrame) -> DataFrame:
    """Blocks, style nodes, sketch and hash of every page of ``pages`` (page_id, url, html)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                reader = PageReader()
                reader.feed(html or "")
                reader.close()
                host = re.match(r"[a-z][a-z0-9+.-]*://([^/?#]*)", url or "", re.IGNORECASE)
                main = any(e.main and not e.noise for _, e in reader.blocks)
                blocks = [{"text": t, "path": e.path, "safe": e.safe} for t, e in reader.blocks if not e.noise and (e.main or not main)]
                nodes = [{"path": e.path, "doubt": e.doubt, "layout": a, "content": b} for e, a, b in reader.nodes
                         if not e.noise and not (e.main and e.tag in PROSE_TAGS and not e.doubt)]
                digest = xxhash.xxh3_64_intdigest((html or "").encode("utf-8", "surrogatepass")) - 2 ** 63
                rows.append((page_id, url, host[1].lower() if host else "", blocks, nodes,
                             sketch([b["text"] for b in blocks]), digest))
            yield pd.DataFrame(rows, columns=["page_id", "url", "host", "blocks", "nodes", "sketch", "digest"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select(F.col("page_id").cast("string"), "url", "html").mapInPandas(
        read, "page_id string, url string, host string, blocks array<struct<text:string,path:string,safe:int>>, "
        "nodes array<struct<path:string,doubt:int,layout:long,content:long>>, sketch long, digest long")
        .withColumn("page_id", F.col("page_id").cast(kind)))


def template_branches(read: DataFrame, least: float = 0.3, least_named: float = 0.5, doubt: int = 10) -> DataFrame:
    """The branches of each host whose importance is below ``least`` (host, template: array of paths).

    Importance is the larger of the entropies of a node's layouts and contents over its
    occurrences, from 0 (always the same) to 1 (never twice the same).  ``doubt``
    occurrences that never repeat are added, so rare elements are not taken for template.
    A branch whose name speaks of template needs ``least_named``; if all of the name does,
    the added occurrences are alike, and if a part does, there is only one.
    Of the pages of a host with the same sketch, one counts.
    """
    distinct = read.groupBy("host", "sketch").agg(F.min_by("nodes", "digest").alias("nodes"))
    nodes = distinct.select("host", F.explode("nodes").alias("n")).select("host", "n.path", "n.doubt", F.explode(F.array(
        F.struct(F.lit("layout").alias("kind"), F.col("n.layout").alias("value")), F.struct(F.lit("content").alias("kind"), F.col("n.content").alias("value")))).alias("v"))
    counts = nodes.groupBy("host", "path", "v.kind", "v.value").agg(F.count("*").cast("double").alias("n"), F.max("doubt").alias("doubt"))
    name = F.max("doubt")
    total = F.sum("n") + F.when(name == HINTED, 1).otherwise(doubt)
    alike = F.when(name == NAMED, doubt * math.log(doubt)).otherwise(0.0)
    entropy = (F.log(total) - (F.sum(F.col("n") * F.log("n")) + alike) / total) / F.log(total)
    importance = (counts.groupBy("host", "path", "kind").agg(entropy.alias("entropy"), name.alias("doubt"))
                  .groupBy("host", "path").agg(F.max("entropy").alias("importance"), name.alias("doubt")))
    return importance.where(F.col("importance") < F.when(F.col("doubt") > 0, least_named).otherwise(least)).groupBy("host").agg(F.collect_list("path").alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text.

    White space inside a block becomes one space, blocks are joined by a line break.  A
    null or empty page, or one of template only, gets an empty text.  Inside an article
    boxes of template go too, but never its headings and paragraphs or the article as a whole.  Repeated pages are each
    answered; pages without a host in their url form a site of their own.
    """
    read = stored(read_pages(pages), "pages")
    # Stored, the templates have a known size: while they are small, the planner ships them and leaves the pages in place.
    joined = read.select("page_id", "url", "host", "blocks").join(stored(template_branches(read), "templates"), "host", "left")
    template = F.coalesce("template", F.array().cast("array<string>"))
    own = lambda b: ~F.exists(template, lambda t: (F.length(t) > b["safe"]) & F.startswith(F.concat(b["path"], F.lit("/")), F.concat(t, F.lit("/"))))
    kept = joined.select("page_id", "url", "blocks", F.filter("blocks", own).alias("own"))
    whole = (F.size("own") == 0) & F.exists("blocks", lambda b: b["safe"] > 0)
    return kept.select("page_id", "url", F.array_join(F.when(whole, F.col("blocks")).otherwise(F.col("own"))["text"], "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page, and its length in code points."""
    texts = main_texts(read_table(spark, folder, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
