"""Tolerant HTML extraction with the standard library's ``html.parser``.

Used inside Arrow-batched pandas UDFs: Python only pulls element texts and
link targets out of each page; splitting and fallbacks happen in Spark.  The
parser copes with unclosed tags (an end tag closes everything opened after its
matching start tag), void elements, entities and ``</p>`` inside scripts.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class Selector:
    """``tag``, ``tag.class`` or ``tag#id``; a class matches any token of the class attribute."""

    def __init__(self, spec: str):
        self.tag, self.cls, self.id = spec, None, None
        if "#" in spec:
            self.tag, self.id = spec.split("#", 1)
        elif "." in spec:
            self.tag, self.cls = spec.split(".", 1)

    def matches(self, tag: str, attrs: dict) -> bool:
        if tag != self.tag:
            return False
        if self.cls is not None and self.cls not in (attrs.get("class") or "").split():
            return False
        if self.id is not None and attrs.get("id") != self.id:
            return False
        return True


class _Walker(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []

    def _push(self, tag):
        if tag not in VOID:
            self.stack.append(tag)

    def _pop(self, tag) -> int | None:
        """Close ``tag`` and everything opened after it; return the depth it had."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                del self.stack[i:]
                return i
        return None


class _TextGrabber(_Walker):
    """Concatenated descendant text of the first element matching each selector."""

    def __init__(self, selectors: list[Selector]):
        super().__init__()
        self.selectors = selectors
        self.texts: list[str | None] = [None] * len(selectors)
        self.open: dict[int, int] = {}  # selector index -> depth of its element

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        depth = len(self.stack)
        for i, sel in enumerate(self.selectors):
            if self.texts[i] is None and i not in self.open and sel.matches(tag, a):
                self.texts[i] = ""
                if tag not in VOID:
                    self.open[i] = depth
        self._push(tag)

    def handle_endtag(self, tag):
        depth = self._pop(tag)
        if depth is None:
            return
        for i, d in list(self.open.items()):
            if d >= depth:
                del self.open[i]

    def handle_data(self, data):
        for i in self.open:
            self.texts[i] += data


class _BlockLinks(_Walker):
    """For each block matching a selector, nested ones too, the ``href`` of its first ``a`` (None if none)."""

    def __init__(self, block: Selector, limit: int):
        super().__init__()
        self.block, self.limit = block, limit
        self.links: list[str | None] = []
        self.found: list[bool] = []
        self.open: dict[int, int] = {}  # block number -> depth of its element

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a":
            for i in self.open:
                if not self.found[i]:
                    self.found[i], self.links[i] = True, a.get("href")
        if len(self.links) < self.limit and self.block.matches(tag, a):
            self.open[len(self.links)] = len(self.stack)
            self.links.append(None)
            self.found.append(False)
        self._push(tag)

    def handle_endtag(self, tag):
        depth = self._pop(tag)
        if depth is not None:
            self.open = {i: d for i, d in self.open.items() if d < depth}


def element_texts(html: str | None, selectors: list[str]) -> list[str | None]:
    """Text of the first element matching each selector, or None when absent."""
    if not html:
        return [None] * len(selectors)
    grabber = _TextGrabber([Selector(s) for s in selectors])
    grabber.feed(html)
    grabber.close()
    return grabber.texts


def block_links(html: str | None, block: str, limit: int) -> list[tuple[bool, str | None]]:
    """For the first ``limit`` blocks: (has_link, href).  An empty list when no blocks."""
    if not html:
        return []
    walker = _BlockLinks(Selector(block), limit)
    walker.feed(html)
    walker.close()
    return list(zip(walker.found, walker.links))


def element_texts_udf(selectors: list[str], names: list[str]):
    """Pandas UDF: html -> struct of first-element texts (NULL when the element is absent)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    @F.pandas_udf(schema)
    def extract(html: pd.Series) -> pd.DataFrame:
        rows = [element_texts(h if isinstance(h, str) else None, selectors) for h in html]
        return pd.DataFrame(rows, columns=names, dtype=object)

    return extract


def block_links_udf(block: str, limit: int):
    """Pandas UDF: html -> array of ``"1" + href`` (a link), ``"2"`` (a link to nowhere) or ``"0"`` (no link)."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def extract(html: pd.Series) -> pd.Series:
        out = []
        for h in html:
            found = block_links(h if isinstance(h, str) else None, block, limit)
            out.append(["0" if not ok else "2" if href is None else "1" + href for ok, href in found])
        return pd.Series(out, dtype=object)

    return extract
