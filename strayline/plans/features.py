"""Remark scoring and the animal feature table for the recommenders.

The feature table holds, per eligible animal in care, its age in weeks, weight,
affinity (friendly minus unfriendly words, plus intensified pairs) and health
(seven minus ailment words), with sex and neuter indicator columns.  All of it
is built-in column expressions over ``current_notices``: one scan, one
aggregate for the latest state, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.functions import cleaning as cl
from strayline.functions.text import hit_terms, pair_hits
from strayline.operators.words import content_words, listed_terms
from strayline.plans.notices import current_notices
from strayline.session import work_path
from strayline.sources.tables import read_table

# Up to this many terms, word lists are inlined; longer ones are matched by a join.
INLINE_TERMS = 2_000
WORD_LISTS = ("friendly", "unfriendly", "ailment", "intensifier", "disease", "disability", "transient")
REFERENCE_YEAR = 2022
HEALTH_BASE = 7
AFFINITY_STEP = 2
HIGH_LABEL, LOW_LABEL = "높음", "낮음"


def with_lexicon(spark: SparkSession, root: str, notices: DataFrame) -> tuple[DataFrame, dict]:
    """``notices`` and the word lists by name, to score ``special_mark`` with.

    A list is its (term_id, term) entries or, where the lists are long, a column that
    the returned notices have: the entries found in their remarks.
    """
    entries = read_table(spark, root, "lexicon", ["term_id", "list_nm", "term"])
    rows = entries.limit(INLINE_TERMS + 1).collect()
    if len(rows) > INLINE_TERMS:
        return listed_terms(notices, "special_mark", entries, WORD_LISTS), {n: F.col(f"found_terms.{n}") for n in WORD_LISTS}
    lists: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        lists.setdefault(row["list_nm"], []).append((int(row["term_id"]), row["term"]))
    return notices, lists


def remark_columns(text, lists: dict) -> dict:
    """Hit lists and pair lists of a remark text, by name."""
    boosters = lists.get("intensifier", [])
    return {
        "friendly": hit_terms(text, lists.get("friendly", [])),
        "unfriendly": hit_terms(text, lists.get("unfriendly", [])),
        "ailment": hit_terms(text, lists.get("ailment", [])),
        "friendly_pairs": pair_hits(text, boosters, lists.get("friendly", [])),
        "unfriendly_pairs": pair_hits(text, boosters, lists.get("unfriendly", [])),
    }


def affinity_expr(r: dict):
    return (F.size(r["friendly"]) - F.size(r["unfriendly"])
            + F.size(r["friendly_pairs"]) - F.size(r["unfriendly_pairs"]))


def health_expr(r: dict):
    return F.lit(HEALTH_BASE) - F.size(r["ailment"])


def remark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Friendly, unfriendly and ailment hits of every notice: three rows per notice."""
    notices, lists = with_lexicon(spark, root, current_notices(spark, root).select("desertion_no", "special_mark"))
    text = F.col("special_mark")
    per_list = F.array(*[F.struct(F.lit(name).alias("list_nm"), hit_terms(text, lists.get(name, [])).alias("hits"))
                         for name in ("friendly", "unfriendly", "ailment")])
    return notices.select("desertion_no", F.inline(per_list))


def intensified_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Intensifier and friendly/unfriendly term pairs standing next to each other in the remarks."""
    notices, lists = with_lexicon(spark, root, current_notices(spark, root).select("desertion_no", "special_mark"))
    text = F.col("special_mark")
    tagged = [_tag_pairs(pair_hits(text, lists.get("intensifier", []), lists.get(name, [])), name)
              for name in ("friendly", "unfriendly")]
    return notices.select("desertion_no", F.inline(F.concat(*tagged)))


def _tag_pairs(pairs, list_nm: str):
    """Prefix each pair struct with the name of the term's word list."""
    def tag(p):
        return F.struct(F.lit(list_nm).alias("list_nm"), p["intensifier_id"].alias("intensifier_id"),
                        p["term_id"].alias("term_id"), p["intensifier"].alias("intensifier"), p["term"].alias("term"))
    return F.transform(pairs, tag)


def affinity_score(spark: SparkSession, root: str) -> DataFrame:
    """Friendliness of every notice's remarks; may be negative."""
    notices, lists = with_lexicon(spark, root, current_notices(spark, root).select("desertion_no", "special_mark"))
    r = remark_columns(F.col("special_mark"), lists)
    return notices.select(
        "desertion_no",
        F.size(r["friendly"]).alias("friendly"), F.size(r["unfriendly"]).alias("unfriendly"),
        F.size(r["friendly_pairs"]).alias("friendly_pairs"), F.size(r["unfriendly_pairs"]).alias("unfriendly_pairs"),
        affinity_expr(r).alias("affinity"),
    )


def health_score(spark: SparkSession, root: str) -> DataFrame:
    """Health of every notice: seven minus its ailment hits, no lower limit."""
    notices, lists = with_lexicon(spark, root, current_notices(spark, root).select("desertion_no", "special_mark"))
    hits = hit_terms(F.col("special_mark"), lists.get("ailment", []))
    return notices.select("desertion_no", F.size(hits).alias("ailments"),
                          (F.lit(HEALTH_BASE) - F.size(hits)).alias("health"))


def symptom_categories(spark: SparkSession, root: str) -> DataFrame:
    """Ailment mentions split into disease, disability and passing-symptom hit lists."""
    notices, lists = with_lexicon(spark, root, current_notices(spark, root).select("desertion_no", "special_mark"))
    text = F.col("special_mark")
    return notices.select("desertion_no", *[hit_terms(text, lists.get(n, [])).alias(n)
                                            for n in ("disease", "disability", "transient")])


def adjust_affinity(scores: DataFrame, labels: DataFrame, step: int = AFFINITY_STEP) -> DataFrame:
    """Raise affinity by ``step`` for a 'high' temperament label, lower it for 'low'.

    ``scores`` has (desertion_no, affinity); ``labels`` has (desertion_no, label).
    A NULL result becomes 0.
    """
    joined = scores.join(labels, "desertion_no", "left")
    delta = F.when(F.col("label") == "high", F.lit(step)).when(F.col("label") == "low", F.lit(-step)).otherwise(0)
    return joined.select("desertion_no", "affinity", "label",
                         F.coalesce(F.col("affinity") + delta, F.lit(0)).alias("adjusted_affinity"))


def temperament_labels(spark: SparkSession, root: str) -> DataFrame:
    """One 'high' or 'low' label per notice that people judged so; opposite labels cancel out."""
    judged = read_table(spark, root, "temperament_labels", ["desertion_no", "label"])
    text = F.trim("label")
    vote = F.when(text == HIGH_LABEL, 1).when(text == LOW_LABEL, -1).otherwise(0)
    votes = judged.where(F.col("desertion_no").isNotNull()) \
        .groupBy(F.col("desertion_no").cast("string").alias("desertion_no")).agg(F.sum(vote).alias("votes"))
    return votes.where("votes <> 0").select("desertion_no", F.when(F.col("votes") > 0, "high").otherwise("low").alias("label"))


def affinity_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Every notice's affinity, raised or lowered where people judged the animal's temperament."""
    scores = affinity_score(spark, root).select("desertion_no", "affinity")
    return adjust_affinity(scores, temperament_labels(spark, root))


def remark_content_words(spark: SparkSession, root: str) -> DataFrame:
    """Content words of every notice's remarks, by the tags of the morpheme table."""
    notices = current_notices(spark, root).select("desertion_no", "special_mark")
    return content_words(notices, "desertion_no", "special_mark", read_table(spark, root, "morph_tags", ["morpheme", "tag"]))


# --------------------------------------------------------------------------- eligibility and features

def eligible(notices: DataFrame) -> DataFrame:
    """Animals in care whose breed mentions a dog and whose age text carries a birth year."""
    return notices.where(
        (F.col("process_state") == F.lit(cl.IN_CARE))
        & F.coalesce(F.col("kind_cd").contains(cl.DOG_TOKEN), F.lit(False))
        & cl.has_birth_year(F.col("age_text")))


def feature_columns(lists: dict, as_of_year: int = REFERENCE_YEAR) -> list:
    year = cl.birth_year(F.col("age_text"))
    years = cl.age_years(year, as_of_year)
    r = remark_columns(F.col("special_mark"), lists)
    return [
        F.col("desertion_no"),
        year.alias("birth_year"),
        years.alias("age_years"),
        cl.age_weeks(cl.text_weeks(F.col("special_mark")), years).alias("age_weeks"),
        cl.weight_kg(F.col("weight_text")).alias("weight_kg"),
        affinity_expr(r).alias("affinity"),
        health_expr(r).alias("health"),
        cl.one_hot(F.col("sex"), "F").alias("sex_f"),
        cl.one_hot(F.col("sex"), "M").alias("sex_m"),
        cl.one_hot(F.col("sex"), "Q").alias("sex_q"),
        cl.one_hot(F.col("neuter_yn"), "N").alias("neuter_n"),
        cl.one_hot(F.col("neuter_yn"), "U").alias("neuter_u"),
        cl.one_hot(F.col("neuter_yn"), "Y").alias("neuter_y"),
    ]


def build_features(spark: SparkSession, root: str, as_of_year: int = REFERENCE_YEAR) -> DataFrame:
    """The feature table as a lazy plan (not persisted)."""
    notices, lists = with_lexicon(spark, root, eligible(current_notices(spark, root)))
    return notices.select(*feature_columns(lists, as_of_year))


def animal_features(spark: SparkSession, root: str, target: str | None = None,
                    as_of_year: int = REFERENCE_YEAR) -> DataFrame:
    """Feature table of the eligible animals, persisted as Parquet for the recommender."""
    target = target or work_path(spark, "animal_features")
    build_features(spark, root, as_of_year).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def age_in_weeks(spark: SparkSession, root: str, as_of_year: int = REFERENCE_YEAR) -> DataFrame:
    """Each eligible animal's age in weeks: from its remarks, else from its birth year."""
    notices = eligible(current_notices(spark, root))
    years = cl.age_years(cl.birth_year(F.col("age_text")), as_of_year)
    weeks = cl.text_weeks(F.col("special_mark"))
    return notices.select("desertion_no", years.alias("age_years"), weeks.alias("text_weeks"),
                          cl.age_weeks(weeks, years).alias("age_weeks"))


def weight_kg(spark: SparkSession, root: str) -> DataFrame:
    """Every notice's weight in kilograms, read from its weight text."""
    notices = current_notices(spark, root).select("desertion_no", "weight_text")
    return notices.select("desertion_no", "weight_text", cl.weight_kg(F.col("weight_text")).alias("weight_kg"))


def birth_year_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct birth years of the eligible animals, with how many animals have each."""
    year = cl.birth_year(F.col("age_text"))
    notices = eligible(current_notices(spark, root)).select(year.alias("birth_year"))
    return notices.where(F.col("birth_year").isNotNull()).groupBy("birth_year").agg(F.count("*").alias("animals"))
