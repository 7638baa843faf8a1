"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes good (1), poor (-1) or abstains
(0).  Rules for a single defect never vote good: its absence says little.  Expectation-maximisation estimates, from how the rules agree over the whole
corpus and without labels, how often each rule gives each vote on good and on poor
texts.  These rates turn a text's votes into the probability that it is good, so one
odd measure does not reject a text that everything else speaks for.

Only DataFrame functions run on the corpus.  The estimation works on the counts of
vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.tables import read_table, stored

SPACE = "[ \\t-\\r]+"
# A capital or lower-case word as sentences have them, with at most two marks around it.
PLAIN = "(?<![^ \\t-\\r])[\"'(«“„¿¡]?\\p{L}[\\p{Ll}\\p{Lo}\\p{M}'’-]*[.,;:?!\"')»”…]{0,2}(?![^ \\t-\\r])"
RULES = ("symbols", "capitals", "shouts", "repeats", "lines", "plain", "variety", "sentences")
# How often a rule votes poor, abstains or votes good before anything is known.
START = {"good": (0.02, 0.58, 0.40), "poor": (0.30, 0.45, 0.25)}


def measures(docs: DataFrame, *keep: str) -> DataFrame:
    """Measure every whole text of ``docs``; a null text has no words.

    Returns two columns, so that no name can clash: ``row`` with the columns ``keep``
    (all when none is named) and ``m`` with n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that repeat an earlier one),
    n_repeat_words (words in windows of three words that occur twice or more), n_lines,
    n_distinct (words), n_plain (words as sentences have them), n_capitals, n_letters, n_shouts and n_stops.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    df = df.withColumn("words", F.array_remove(F.split(text, SPACE), ""))
    df = df.withColumn("lines", F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
    n = F.size("words")
    # Hashes of all windows of three words; the shifted copies are cut to the same length.
    thrice = F.arrays_zip(*[F.slice("words", k, F.greatest(n - 2, F.lit(0))).alias(f"w{k}") for k in (1, 2, 3)])
    df = df.withColumn("windows", F.transform(thrice, lambda x: F.xxhash64(x)))
    df = df.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.arrays_zip(F.col("windows").alias("h"), F.sequence(F.lit(1), F.size("windows")).alias("at")))))
    hashes, none = F.col("sorted.h"), F.array(F.lit(None).cast("long"))
    beside = F.arrays_zip(F.col("sorted.at").alias("at"), hashes.alias("h"), F.concat(none, hashes).alias("last"),
                          F.concat(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(0))), none).alias("next"))
    df = df.withColumn("again", F.filter(beside, lambda x: (x["h"] == x["last"]) | (x["h"] == x["next"]))["at"])
    covered = F.array_distinct(F.concat("again", F.transform("again", lambda x: x + 1), F.transform("again", lambda x: x + 2)))
    counted = {
        "n_words": n, "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("again").isNull(), 0).otherwise(F.size(covered)), "n_lines": F.size("lines"),
        "n_distinct": F.size(F.array_distinct("words")), "n_plain": F.regexp_count(text, F.lit(PLAIN)),
        "n_capitals": F.regexp_count(text, F.lit("\\p{Lu}")), "n_letters": F.regexp_count(text, F.lit("\\p{L}")),
        "n_shouts": F.regexp_count(text, F.lit("[!?]")), "n_stops": F.regexp_count(text, F.lit("[.!?。]")),
    }
    kept = F.struct(*[F.col(f"row.`{c}`").alias(c) for c in keep or docs.columns])
    return df.select(kept.alias("row"), F.struct(*[c.cast("long").alias(k) for k, c in counted.items()]).alias("m"))


def votes() -> dict[str, Column]:
    """What every rule says about the measures ``m``."""
    m = lambda name: F.col(f"m.{name}")
    share = lambda part, whole: F.coalesce(m(part) / F.when(m(whole) > 0, m(whole)), F.lit(0.0))
    vote = lambda poor, good: F.when(poor, -1).when(good, 1).otherwise(0)
    poor = lambda bad: F.when(bad, -1).otherwise(0)
    plain, stops = share("n_plain", "n_words"), share("n_stops", "n_words")
    # Of n words, distinct ones number about a fixed power of n in running text.
    variety = F.when(m("n_words") > 1, F.log(m("n_distinct").cast("double")) / F.log(m("n_words").cast("double")))
    return dict(zip(RULES, (
        poor(share("n_symbols", "n_words") > 0.1), poor(share("n_capitals", "n_letters") > 0.3), poor(share("n_shouts", "n_words") > 0.1),
        poor(share("n_repeat_words", "n_words") > 0.3), poor(share("n_dup_lines", "n_lines") > 0.3),
        vote((m("n_words") > 0) & (plain < 0.6), plain > 0.85), vote(variety < 0.7, variety > 0.82),
        vote((m("n_words") > 50) & (stops < 0.005), stops.between(0.01, 0.4)))))


def estimate(patterns: list[tuple[tuple[int, ...], int]], passes: int = 100) -> tuple[float, dict[str, list[list[float]]]]:
    """The share of good texts and, for good and poor texts, each rule's rates of the votes -1, 0, 1.

    ``patterns`` counts the texts by their votes.  ``START`` counts as ten texts of
    each kind, which keeps rates off 0 and the two kinds in their roles.
    """
    rules = range(len(patterns[0][0]) if patterns else 0)
    share, rates = 0.8, {kind: [list(START[kind]) for _ in rules] for kind in START}
    for _ in range(passes):
        totals, sums = {"good": 8.0, "poor": 2.0}, {kind: [[10 * p for p in START[kind]] for _ in rules] for kind in START}
        for pattern, count in patterns:
            good, poor = (math.log(p) + sum(math.log(rates[kind][r][v + 1]) for r, v in enumerate(pattern))
                          for kind, p in (("good", share), ("poor", 1 - share)))
            weight = {"good": count / (1 + math.exp(min(700, poor - good)))}
            weight["poor"] = count - weight["good"]
            for kind, w in weight.items():
                totals[kind] += w
                for r, v in enumerate(pattern):
                    sums[kind][r][v + 1] += w
        new = totals["good"] / sum(totals.values())
        rates = {kind: [[x / sum(row) for x in row] for row in sums[kind]] for kind in sums}
        if abs(new - share) < 1e-9:
            break
        share = new
    return share, rates


def verdicts(measured: DataFrame) -> DataFrame:
    """Add ``quality``, the probability that a text is good, to stored ``measures``.

    An empty table stays empty; a text without words gets what its abstentions say.
    """
    said = votes()
    counts = measured.select(*[v.alias(k) for k, v in said.items()]).groupBy(*RULES).count().orderBy(*RULES).collect()
    share, rates = estimate([(tuple(r[k] for k in RULES), r["count"]) for r in counts])
    odds = F.lit(math.log(share / (1 - share)))
    for k, (name, vote) in enumerate(said.items()):
        if not counts:
            break
        poor, none, good = (math.log(rates["good"][k][v] / rates["poor"][k][v]) for v in range(3))
        odds = odds + F.when(vote < 0, poor).when(vote > 0, good).otherwise(none)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    Texts of fewer than 50 words, or with more than half of their words in repeated
    windows, fail whatever the rules say.
    """
    judged = verdicts(stored(measures(read_table(spark, folder, "documents", "doc_id", "text"), "doc_id"), "measures"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "quality").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
