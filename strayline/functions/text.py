"""Word-list scoring of free-text remarks.

A *hit* is a word-list entry that occurs in the text as a substring (code
points, case-sensitive, no tokenising).  Repeats in the text add nothing, but
duplicate entries and overlapping entries each count.  Short word lists are
inlined as literal arrays so that matching runs as built-in higher-order
functions on every row, JVM side.  In place of a list, every function also takes
a column of the entries already found in the text, as a join gives for long lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_TYPE = "array<struct<term_id: bigint, term: string>>"
PAIR_TYPE = "array<struct<intensifier_id: bigint, term_id: bigint, intensifier: string, term: string>>"
Entries = list[tuple[int, str]] | Column


def entries_literal(entries: list[tuple[int, str]]) -> Column:
    """Literal array of (term_id, term) structs in term_id order."""
    ordered = sorted(entries)
    if not ordered:
        return F.array().cast(ENTRY_TYPE)
    return F.array(*[F.struct(F.lit(i).cast("bigint").alias("term_id"), F.lit(t).alias("term"))
                     for i, t in ordered])


def term_hits(text: Column, entries: Entries) -> Column:
    """Entries of the list that occur in the text, in term_id order; NULL text has none."""
    if isinstance(entries, Column):
        return entries
    return F.filter(entries_literal(entries), lambda e: F.coalesce(F.instr(text, e["term"]) > 0, F.lit(False)))


def hit_terms(text: Column, entries: Entries) -> Column:
    """The terms of :func:`term_hits`."""
    return F.transform(term_hits(text, entries), lambda e: e["term"])


def _quoted(c: Column) -> Column:
    """A regex matching the column's text literally (``\\Q...\\E`` with ``\\E`` escaped)."""
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def adjacent(text: Column, a: Column, b: Column) -> Column:
    """``a`` then ``b`` with nothing or exactly one (Unicode) whitespace character between."""
    pattern = F.concat(F.lit("(?U)"), _quoted(a), F.lit("\\s?"), _quoted(b))
    return F.regexp_like(text, pattern)


def pair_hits(text: Column, intensifiers: Entries, terms: Entries) -> Column:
    """Intensifier and term entries that stand next to each other, in either order.

    Only entries that are hits on their own can form a pair, so the regular
    expression runs on the few pairs that remain after two substring filters.
    """
    boosters = term_hits(text, intensifiers)
    hits = term_hits(text, terms)
    nested = F.transform(boosters, lambda i: F.transform(
        F.filter(hits, lambda t: adjacent(text, i["term"], t["term"]) | adjacent(text, t["term"], i["term"])),
        lambda t: F.struct(i["term_id"].alias("intensifier_id"), t["term_id"].alias("term_id"),
                           i["term"].alias("intensifier"), t["term"].alias("term"))))
    return F.coalesce(F.flatten(nested), F.array().cast(PAIR_TYPE))
