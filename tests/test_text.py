from pyspark.sql import functions as F

from strayline.functions.text import hit_terms, pair_hits
from strayline.plans.features import affinity_expr, health_expr, remark_columns

# A small made-up word list; ids give the list order, some entries repeat or overlap.
LISTS = {
    "friendly": [(1, "온순"), (2, "순함"), (3, "따름"), (4, "애교"), (5, "입질없음"), (6, "낯가림 없음"), (7, "낯가림 없음")],
    "unfriendly": [(11, "경계"), (12, "입질"), (13, "낯가림")],
    "ailment": [(21, "교통사고"), (22, "사고"), (23, "백내장"), (24, "백내장")],
    "intensifier": [(31, "매우"), (32, "잘"), (33, "심함")],
}

CASES = [
    ("매우 온순함", 3, 7),
    ("잘 따름", 2, 7),
    ("애교 애교", 1, 7),
    ("경계 심함", -2, 7),
    ("입질없음", 0, 7),
    ("낯가림 없음", 1, 7),
    ("교통사고", 0, 5),
    ("백내장", 0, 5),
    ("잘  따름", 1, 7),
    (None, 0, 7),
]


def test_scores(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    r = remark_columns(F.col("t"), LISTS)
    got = df.orderBy("i").select(affinity_expr(r).alias("a"), health_expr(r).alias("h")).collect()
    assert [(x["a"], x["h"]) for x in got] == [(a, h) for _, a, h in CASES]


def test_hits_keep_duplicates_and_overlaps(spark):
    df = spark.createDataFrame([("낯가림 없음",), ("백내장 백내장",)], "t string")
    got = df.select(hit_terms(F.col("t"), LISTS["friendly"] + LISTS["unfriendly"]).alias("h")).collect()
    assert got[0]["h"] == ["낯가림 없음", "낯가림 없음", "낯가림"]
    ail = df.select(hit_terms(F.col("t"), LISTS["ailment"]).alias("h")).collect()
    assert ail[1]["h"] == ["백내장", "백내장"]


def test_pairs_either_order_and_unicode_space(spark):
    texts = ["매우 온순", "온순매우", "매우  온순", "매우　온순", "매우\t온순"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.orderBy("i").select(F.size(pair_hits(F.col("t"), LISTS["intensifier"], LISTS["friendly"]))).collect()
    assert [r[0] for r in got] == [1, 1, 0, 1, 1]
