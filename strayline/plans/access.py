"""Web traffic reports over the decoded access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strayline.sources import access_log as al

# 2 to this power addresses are counted exactly; beyond that the error is about 1%.
VISITOR_SKETCH = 14


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def access_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The raw records with redelivered copies removed, all columns unchanged."""
    return al.dedup_records(al.access_log(spark, root))


def access_log_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows; undecodable records are set aside (see ``access_log_quarantine``)."""
    return al.decoded_log(spark, root)


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that could not be decoded, with their coordinates and the reason."""
    records = al.dedup_records(al.access_log(spark, root, ["value", "topic", "partition", "offset", "timestamp"]))
    _, bad = al.decode(records)
    return bad


def access_log_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct clients, sessions, signed-in members and posts per UTC day."""
    log = al.decoded_log(spark, root)
    member = F.when(F.col("user_name") != F.lit(al.ANONYMOUS), F.col("user_name"))
    return log.groupBy(utc_day("event_time").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(member).alias("members"),
        F.count_if(F.coalesce(F.col("http_method") == F.lit("POST"), F.lit(False))).alias("posts"),
    )


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per signed-in session: user of its first record, first and last time, requests, pages."""
    log = al.decoded_log(spark, root).where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    first = F.struct("event_time", "partition", "offset")
    return log.groupBy("session_id").agg(
        F.min_by("user_name", first).alias("user_name"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("requests"),
        F.count_distinct("url").alias("urls"),
    )


def top_urls_by_day(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested urls of each UTC day (ties by url)."""
    log = al.decoded_log(spark, root).where(F.col("event_time").isNotNull() & F.col("url").isNotNull())
    counts = log.groupBy(utc_day("event_time").alias("day"), "url").agg(F.count("*").alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("url"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "url", "requests")


def distinct_visitors_approx(spark: SparkSession, root: str, lg_entries: int = VISITOR_SKETCH) -> DataFrame:
    """Distinct client addresses per day, estimated with a theta sketch.

    The sketch holds up to ``2 ** lg_entries`` hashed addresses, so smaller days are
    exact.  It is merged map-side: one very active client costs nothing extra.
    """
    log = al.decoded_log(spark, root).where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    sketches = log.groupBy(utc_day("event_time").alias("day")).agg(F.theta_sketch_agg("ip", lg_entries).alias("sketch"))
    return sketches.select("day", F.theta_sketch_estimate("sketch").alias("visitors"))


def late_log_records(spark: SparkSession, root: str, max_delay: int = 600) -> DataFrame:
    """Records that reached the queue more than ``max_delay`` seconds after the request."""
    log = al.decoded_log(spark, root).where(F.col("event_time").isNotNull())
    micros = F.unix_micros("queue_time") - F.unix_micros("event_time")
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return log.select("partition", "offset", "event_time", "queue_time", delay.alias("delay_seconds")) \
        .where(F.col("delay_seconds") > max_delay)
