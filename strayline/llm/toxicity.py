"""Toxicity by a weighted grammar of clauses.

A lexical transducer reads words as symbols: insults and threats with a weight,
targets, negations, words of reported speech, and the rest.  Small automata for
negation, reported speech and targets are composed with it into one machine that
reads a clause and weighs every insult or threat by what surrounds it: more when aimed at someone,
less when negated or quoted.  A document is scored by its clauses, not by words alone.

Which word stems insult, in whatever language, and how clause scores turn into a
probability, is learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.tables import fold, read_table, stored

OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT, END = range(7)
# Function words in English, German, French and Spanish, and threatening verbs.
SYMBOLS = {
    TARGET: "you your yours yourself he she him her they them du dich dir dein ihr euch sie tu toi te vous ton ta usted ustedes tú ti él ella",
    NEGATION: "not no never neither nor isn't aren't wasn't nicht kein keine nie pas jamais aucun non nunca ningún tampoco",
    REPORT: "said says say called calls wrote quoted claimed reportedly sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    THREAT: "kill hurt destroy burn stab shoot strangle töten umbringen tuer frapper matar golpear",
}
STEMS = range(4, 9)  # lengths of word beginnings that may be insults


# Automata: (state, symbol) -> state, starting and ending each clause in state 0.
def negation(state: int, symbol: int) -> int:
    """Words left under a negation."""
    return 3 if symbol == NEGATION else max(0, state - 1)


def reported(state: int, symbol: int) -> int:
    return int(state or symbol == REPORT)


def aimed(state: int, symbol: int) -> int:
    return int(state or symbol == TARGET)


def weight(states: tuple[int, int, int], symbol: int) -> float:
    """What an insult or threat counts in these states; a threat needs a target."""
    negated, quoted, target = states
    return (0.5 if negated else 1.0) * (0.6 if quoted else 1.0) * ((1.5 if target else 1.0) if symbol == INSULT else float(target))


def compose(machines: tuple[Callable[[int, int], int], ...]) -> dict:
    """The product of automata, as a table: states, symbol -> next states, weight."""
    table = {}
    for states in product(range(4), range(2), range(2)):
        for symbol in range(END):
            table[states, symbol] = tuple(m(s, symbol) for m, s in zip(machines, states)), weight(states, symbol) if symbol in (INSULT, THREAT) else 0.0
    return table


def stem_of(word: str) -> str:
    return re.sub(r"[\W\d_]+", "", word.lower())


def stems(word: str) -> list[str]:
    """The word with an end mark, and its beginnings."""
    return [word + "$"] + [word[:k] for k in STEMS if k <= len(word)]


class Grammar(dict):
    """Reads raw words as (symbol, whether the clause ends after it, weight), remembering up to ``most`` words."""

    def __init__(self, insults: dict[str, float], most: int = 300_000):
        super().__init__()
        self.insults, self.most, self.table = insults, most, compose((negation, reported, aimed))
        self.symbols = {w: s for s, words in SYMBOLS.items() for w in map(stem_of, words.split())}

    def __missing__(self, raw: str) -> int:
        """Symbol, plus 8 at a clause's end."""
        if len(self) >= self.most:
            self.clear()
        word = stem_of(raw)
        symbol = INSULT if self.strength(word) else self.symbols.get(word, OTHER)
        value = self[raw] = symbol + 8 * (raw[-1] in ".,;:!?")
        return value

    def strength(self, word: str) -> float:
        return max((self.insults.get(s, 0.0) for s in stems(word)), default=0.0) if word else 0.0

    def clauses(self, text: str | None) -> tuple[int, list[float]]:
        """Number of words, and the scores of all clauses with an insult or threat."""
        words = (text or "").split()
        codes = np.fromiter(map(self.__getitem__, words), np.int8, len(words))
        hits = np.flatnonzero((codes & 7 == INSULT) | (codes & 7 == THREAT))
        ends = np.flatnonzero(codes >= 8)
        out = []
        for clause in np.unique(np.searchsorted(ends, hits)).tolist():
            begin = ends[clause - 1] + 1 if clause else 0
            end = ends[clause] + 1 if clause < len(ends) else len(words)
            # A target may follow the insult, so the clause starts in the state of its targets.
            states, total = (0, 0, int((codes[begin:end] & 7 == TARGET).any())), 0.0
            for word, code in zip(words[begin:end], codes[begin:end].tolist()):
                states, factor = self.table[states, code & 7]
                if factor:
                    total += factor * (self.strength(stem_of(word)) or 1.0)
            out.append(total)
        return len(words), out

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Total, highest and per-word clause scores, and the number of such clauses, on log scales."""
        words, scores = self.clauses(text)
        return (float(np.log1p(sum(scores))), float(np.log1p(max(scores, default=0))),
                float(np.log1p(100 * sum(scores) / max(words, 1))), float(np.log1p(len(scores))))


def insult_weights(sample: DataFrame, doubt: float = 20.0, most: int = 20_000) -> dict[str, float]:
    """Log-odds of stems that occur in clearly more toxic texts than chance allows.

    ``sample`` has text and toxic (0 or 1).  ``doubt`` is the least log-likelihood
    ratio, set so that among a million stems hardly one passes by chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({s for w in set(map(stem_of, set((text or "").split()))) if w for s in stems(w)})
            terms = sorted(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"stem": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return {}
    share = toxic / (clean + toxic)
    found = sample.mapInPandas(count, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n, part = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    ratio = 2 * (F.col("toxic") * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = found.where((part > share) & (n > 2)).select("stem", ratio.alias("ratio"), odds.alias("odds")).where((F.col("ratio") > doubt) & (F.col("odds") > 1)).orderBy(F.desc("ratio"), "stem").limit(most).collect()
    return {r["stem"]: r["odds"] for r in rows}


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the last coefficient is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
    return beta


def toxicity_model(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> tuple[dict[str, float], np.ndarray]:
    """Learn insult weights and calibration from at most about ``most`` labelled texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; null ids, texts and labels
    are passed over and equal texts count once.  Without both kinds of labels every
    text scores as the share of toxic ones.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    part = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    # The sample's size is bounded by ``most``, whatever the size of the corpus.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").cast("int").alias("toxic")), "labelled")
    insults = insult_weights(sample)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(insults)
        for batch in batches:
            yield pd.DataFrame([(*grammar.features(text), toxic) for text, toxic in zip(batch["text"], batch["toxic"])], columns=[*"abcd", "toxic"])

    rows = np.array(sample.mapInPandas(measure, "a double, b double, c double, d double, toxic double").collect(), float).reshape(-1, 5)
    return insults, logistic(rows[:, :4], rows[:, 4])


def toxicity_scores(docs: DataFrame, model: tuple[dict[str, float], np.ndarray]) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, to the columns of ``docs`` but its text.

    A null or empty text scores as one without insults.
    """
    insults, beta = model

    def score(text: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(insults)
        for batch in text:
            x = np.array([grammar.features(t) for t in batch]).reshape(-1, 4)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30))))

    score.__annotations__ = {"text": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fifth, fixed by the ids, is held out from learning."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(fold(F.col("doc_id")) != 0)
    scored = toxicity_scores(docs, toxicity_model(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
