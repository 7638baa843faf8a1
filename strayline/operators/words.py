"""Words of free text: content words by part-of-speech tags, and entries of long word lists.

The tagger is a table ``(morpheme, tag)`` supplied by the caller.  A text is
split into tokens on whitespace and punctuation; each token is tagged with the
longest morpheme that begins it (the stem), found with an equi-join on the
token's prefixes up to the longest morpheme length, so no pair of token and
morpheme is ever compared outside a hash join.  Kept stems are joined with
spaces in text order, repeats kept.  Blank text gives ``-``, text without a
kept word gives ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# The tags kept as content words: numerals, bound and common/proper nouns,
# roots, verbs, adjectives and general adverbs.
CONTENT_TAGS = ["NR", "NNM", "XR", "NNG", "NNP", "VV", "VA", "MAG"]
BLANK_MARK = "-"


def content_words(df: DataFrame, key: str, text: str, tags: DataFrame, keep: list[str] = CONTENT_TAGS) -> DataFrame:
    """``(key, words)`` for every row of ``df``."""
    kept_tags = tags.where(F.col("tag").isin(keep)).select("morpheme", "tag").distinct()
    longest = kept_tags.agg(F.max(F.length("morpheme"))).first()[0] or 0
    tokens = df.select(key, F.posexplode(F.split(F.col(text), r"(?U)[\s\p{Punct}]+")).alias("pos", "token")) \
        .where(F.length("token") > 0)
    prefixes = tokens.select(key, "pos", F.explode(F.sequence(
        F.lit(1), F.least(F.length("token"), F.lit(max(longest, 1))))).alias("n"), "token") \
        .select(key, "pos", "n", F.substring("token", 1, F.col("n")).alias("morpheme")) if longest else None
    if prefixes is None:
        tagged = tokens.select(key, "pos").limit(0).withColumn("morpheme", F.lit(None).cast("string"))
    else:
        matched = prefixes.join(kept_tags.select("morpheme").distinct(), "morpheme")
        best = Window.partitionBy(key, "pos").orderBy(F.col("n").desc())
        tagged = matched.withColumn("r", F.row_number().over(best)).where(F.col("r") == 1).select(key, "pos", "morpheme")
    words = tagged.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "morpheme"))).alias("w"))
    joined = df.select(key, text).join(words, key, "left")
    blank = F.coalesce(F.length(F.regexp_replace(F.col(text), r"(?U)\s", "")) == 0, F.lit(True))
    out = F.when(blank, F.lit(BLANK_MARK)).otherwise(
        F.coalesce(F.array_join(F.transform("w", lambda x: x["morpheme"]), " "), F.lit("")))
    return joined.select(key, out.alias("words"))


def listed_terms(df: DataFrame, text: str, entries: DataFrame, lists: tuple[str, ...]) -> DataFrame:
    """``df`` with ``found_terms``: a struct of the entries (term_id, term) of each list that occur in ``text``.

    ``entries`` (list_nm, term_id, term) may be of any size.  Every distinct text is cut
    into all its parts as long as some term, and a hash join finds those that are terms.
    Entries come in term_id order, repeated ones each; NULL text has none.
    """
    entries = entries.where(F.col("list_nm").isin(*lists))
    lengths = [r[0] for r in entries.where("term is not null").select(F.length("term")).distinct().collect()]
    chars = F.regexp_extract_all(F.col(text), F.lit("(?s)."), F.lit(0))
    texts = df.where(F.col(text).isNotNull()).select(F.md5(text).alias("text_id"), text).distinct() \
        .select("text_id", chars.alias("chars"))
    sized = texts.withColumn("n", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"))).where("n <= size(chars)")
    parts = F.transform(F.sequence(F.lit(1), F.size("chars") - F.col("n") + 1),
                        lambda i: F.array_join(F.slice("chars", i, F.col("n")), ""))
    hits = sized.select("text_id", F.explode(F.array_distinct(parts)).alias("term")).join(entries, "term")
    entry = F.struct(F.col("term_id").cast("bigint").alias("term_id"), "term")
    per_text = hits.groupBy("text_id").agg(*[F.sort_array(F.collect_list(F.when(F.col("list_nm") == name, entry))).alias(name)
                                             for name in lists])
    none = F.array().cast("array<struct<term_id: bigint, term: string>>")
    found = per_text.select("text_id", F.struct(*lists).alias("found_terms"))
    joined = df.join(found, F.md5(df[text]) == found["text_id"], "left").drop("text_id")
    return joined.withColumn("found_terms", F.struct(*[F.coalesce(F.col("found_terms")[n], none).alias(n) for n in lists]))
