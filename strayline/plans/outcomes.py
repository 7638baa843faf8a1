"""What becomes of the notices: how cases end, and how much interest they attract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.functions.cleaning import CLOSED_PREFIX, breed_name
from strayline.plans.access import utc_day
from strayline.plans.notices import current_notices, landing
from strayline.sources import access_log as al
from strayline.sources.notices import readable_fetch_items
from strayline.sources.tables import read_table

DETAIL_PATH = "/animals/detail/"


def care_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Notices and median days until closing was first seen, per breed and current status.

    The latest state and the first closing fetch of a notice come from one aggregate, so
    the response bodies are parsed once.  Days count from the notice date to the UTC day
    of that fetch; they are unknown while a case is open or where the date is no date.
    """
    items = readable_fetch_items(landing(spark, root)).where(F.col("desertionNo").isNotNull())
    order = F.struct("fetched_at", "fetch_id", (-F.col("pos")).alias("neg_pos"))
    closing = F.startswith(F.col("processState"), F.lit(CLOSED_PREFIX))
    cases = items.groupBy("desertionNo").agg(
        F.max_by(F.struct("kindCd", "processState", "noticeSdt"), order).alias("last"),
        F.min(F.when(closing, F.col("fetched_at"))).alias("closed_at"))
    start = F.when(F.col("last.noticeSdt").rlike(r"^[0-9]{8}\z"), F.try_to_date(F.col("last.noticeSdt"), "yyyyMMdd"))
    closed_now = F.startswith(F.col("last.processState"), F.lit(CLOSED_PREFIX))
    timed = cases.select(breed_name(F.col("last.kindCd")).alias("kind_nm"), F.col("last.processState").alias("process_state"),
                         F.when(closed_now, F.datediff(utc_day("closed_at"), start)).alias("days"))
    return timed.groupBy("kind_nm", "process_state").agg(
        F.count("*").alias("notices"), F.count("days").alias("timed"), F.median("days").alias("median_days"))


def detail_views(log: DataFrame) -> DataFrame:
    """Views and distinct addresses per animal, from requests of ``/animals/detail/<id>/``."""
    path = F.substring_index("url", "?", 1)
    viewed = log.select("ip", path.alias("path")).where(
        F.startswith("path", F.lit(DETAIL_PATH)) & F.endswith("path", F.lit("/")) & (F.length("path") > len(DETAIL_PATH)))
    animal = F.substring("path", F.lit(len(DETAIL_PATH) + 1), F.length("path") - len(DETAIL_PATH) - 1)
    return viewed.groupBy(animal.alias("desertion_no")).agg(
        F.count("*").alias("views"), F.count_distinct("ip").alias("visitors"))


def animal_interest(spark: SparkSession, root: str) -> DataFrame:
    """Page views, visitors, likes and adoption inquiries of every current notice."""
    def members_of(table: str, name: str) -> DataFrame:
        rows = read_table(spark, root, table, ["user_id", "desertion_no"]).where(F.col("desertion_no").isNotNull())
        return rows.groupBy(F.col("desertion_no").cast("string").alias("desertion_no")).agg(
            F.count_distinct("user_id").alias(name))

    out = current_notices(spark, root).select("desertion_no", "kind_nm", "process_state")
    for interest in (detail_views(al.decoded_log(spark, root)), members_of("pet_likes", "likers"),
                     members_of("adoption_inquiries", "inquirers")):
        out = out.join(interest, "desertion_no", "left")
    return out.na.fill(0, ["views", "visitors", "likers", "inquirers"])
