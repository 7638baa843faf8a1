"""Secrets in texts: known formats, and a battery of randomness tests for the rest.

Known formats are assignments to password-like names, access key ids and long hex
strings.  Any other long token is tested for randomness in the encoding that its
characters suggest: a chi-squared test of uniform use of the alphabet, a runs test
and a test of serial correlation.  The score is the combined p-value: random keys
spread it evenly, words and names get next to none.

How high a score must be depends on length, as short words often look random.  Plain
words of the corpus serve as decoys: a token is reported if, among tokens of its
length that score as high, the share expected to be words is at most ``discovery``.

Only DataFrame functions run; the corpus is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.tables import read_table, stored

ASSIGN = """(?i:(password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = "AKIA[A-Z0-9]+", "[0-9a-f]+"
KINDS = ("assign", "access", "hex", "random")
# Long tokens of key-like characters with a letter among them, not glued to other word characters.
# An equals sign is padding if nothing follows it; else it parts a name from its value, and each is a token.
TOKEN = ("(?<![\\p{L}\\p{N}+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
         "(?:={1,2}(?![\\p{L}\\p{N}+/_=-])|(?![\\p{L}\\p{N}+/_-]))")
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings by what a token consists of, the narrowest first.
ENCODINGS = (("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[A-Z2-7]+$", UPPER + "234567"),
             ("^[a-z]+$", LOWER), ("^[a-z0-9]+$", LOWER + DIGITS), ("^[A-Z0-9]+$", UPPER + DIGITS), ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
             ("^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"), ("", UPPER + LOWER + DIGITS + "-_+/"))
WORD = "^[A-Za-z]?[a-z]+$|^[A-Z]+$"
BANDS, BINS, LONGEST = 8, 20, 15  # characters to a band of lengths; bins of scores; the last band holds all longer tokens


def found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, text), in code points."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(start.alias("start"), end.alias("end"), x["match"].alias("text"))).alias("out"))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"))
    return F.aggregate(pairs, begin, step, lambda state: state["out"])


def below(z: Column) -> Column:
    """The normal distribution function, to four digits."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """Combined p-value of the three tests that a token is drawn evenly from its encoding's alphabet."""
    token = F.rtrim(token, F.lit("="))
    alphabet = F.coalesce(*[F.when(token.rlike(p), F.lit(a)) for p, a in ENCODINGS])
    size, n = F.length(alphabet).cast("double"), F.length(token).cast("double")
    codes = F.transform(F.split(token, ""), lambda c: F.position(c, alphabet).cast("double") - 1)
    total = lambda values, term: F.aggregate(values, F.lit(0.0), lambda s, x: s + term(x))
    # Sum of squared counts: every character adds how often it occurs in the token.
    squares = total(F.split(token, ""), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    chi, free = squares * size / n - n, size - 1
    uniform = 1 - below((F.pow(chi / free, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free)))
    middle = (size - 1) / 2
    pairs = F.arrays_zip(codes.alias("a"), F.slice(codes, F.lit(2), F.size(codes)).alias("b"))
    steps = F.filter(pairs, lambda x: x["b"].isNotNull())
    changes = total(steps, lambda x: ((x["a"] > middle) != (x["b"] > middle)).cast("double"))
    runs = 2 * below(-F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    spread = (size * size - 1) / 12
    serial = total(steps, lambda x: (x["a"] - middle) * (x["b"] - middle)) / spread / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, 2 * below(-F.abs(serial))))


def scanned(docs: DataFrame, *keep: str) -> DataFrame:
    """Known secrets and scored long tokens of every whole text; a null text has none.

    Returns ``row`` with the columns ``keep`` (all when none is named), so that no name
    can clash, ``known`` (start, kind number, end) and ``tokens`` (start, end, band of
    lengths, is_word, score).
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def spans(kind: int, pattern: str, guard: Column, fits) -> Column:
        kept = F.transform(F.filter(found(text, pattern), fits), lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))
        return F.when(guard, kept).otherwise(none)

    known = F.concat(
        spans(0, ASSIGN, text.rlike("(?i)password|passwd|secret|token|api_?key"), lambda x: F.length(F.regexp_extract(x["text"], ASSIGN, 2)) >= 6),
        spans(1, ACCESS, text.contains("AKIA"), lambda x: F.length(x["text"]) >= 20),
        spans(2, HEX, text.rlike("[0-9a-f]{24}"), lambda x: F.length(x["text"]) >= 24))
    tokens = F.transform(F.when(text.rlike(TOKEN), found(text, TOKEN)), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.least(F.lit(LONGEST), F.floor(F.length(x["text"]) / BANDS)).cast("int").alias("band"),
        x["text"].rlike(WORD).alias("is_word"), randomness(x["text"]).alias("score")))
    kept = F.struct(*[F.col(f"row.`{c}`").alias(c) for c in keep or docs.columns])
    return df.select(kept.alias("row"), F.sort_array(known).alias("known"), F.coalesce(tokens, F.array().cast("array<struct<start:int,end:int,band:int,is_word:boolean,score:double>>")).alias("tokens"))


def thresholds(counts: list[tuple[int, bool, int, int]], discovery: float) -> dict[int, float]:
    """The least score to report for each band of lengths, from (band, is_word, score bin, tokens)."""
    out = {}
    for band in {b for b, word, _, _ in counts if not word}:
        # Words up to this length: longer ones look less random, so shorter ones err on the safe side.
        words = [(k, n) for b, word, k, n in counts if word and b <= band]
        others = [(k, n) for b, word, k, n in counts if not word and b == band]
        for low in range(BINS):
            rate = (1 + sum(n for k, n in words if k >= low)) / (1 + sum(n for _, n in words))
            passing = sum(n for k, n in others if k >= low)
            if passing and rate * sum(n for _, n in others) <= discovery * passing:
                out[band] = low / BINS
                break
    return out


def secret_spans(found_in: DataFrame, discovery: float = 0.05) -> DataFrame:
    """Add ``spans`` to stored ``scanned`` rows: (start, kind number, end), by start and kind.

    All known secrets stay; random tokens that overlap none of them are added.
    """
    token = found_in.select(F.explode("tokens").alias("t")).select("t.band", "t.is_word", F.least(F.floor(F.col("t.score") * BINS), F.lit(BINS - 1)).cast("int").alias("bin"))
    counts = [tuple(r) for r in token.groupBy("band", "is_word", "bin").count().collect()]
    limits = thresholds(counts, discovery)

    def random(t: Column) -> Column:
        limit = F.lit(2.0)
        for band, low in limits.items():
            limit = F.when(t["band"] == band, low).otherwise(limit)
        return ~t["is_word"] & (t["score"] >= limit) & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))

    added = F.transform(F.filter("tokens", random), lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return found_in.withColumn("spans", F.sort_array(F.concat("known", added)))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, their checksum, and all spans."""
    spans = secret_spans(stored(scanned(read_table(spark, folder, "documents", "doc_id", "text"), "doc_id"), "secrets"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return spans.select("row.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def masked(found_in: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows that ``secret_spans`` kept, with every span of their text replaced by ``mark``.

    Overlapping spans become one mark.  A column n_chars is set to the new length.
    """
    text = F.col("row.text")

    def cut(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        gap = F.when(new, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate("spans", begin, cut, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    clean = F.when(F.size("spans") > 0, whole).otherwise(text)
    fields = found_in.schema["row"].dataType.fieldNames()
    changed = {"text": clean} | ({"n_chars": F.length(clean).cast(found_in.schema["row"].dataType["n_chars"].dataType)} if "n_chars" in fields else {})
    return found_in.select(*[F.when(F.size("spans") > 0, changed[c]).otherwise(F.col(f"row.`{c}`")).alias(c) if c in changed else F.col(f"row.`{c}`").alias(c) for c in fields])
