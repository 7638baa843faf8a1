"""Box-office marts and movie rating harvest.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the raw
tables, plus keyword parameters with the defaults the daily schedule uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.functions.cleaning import compact_date, yes_no
from strayline.functions.html import block_links_udf, element_texts_udf
from strayline.operators.dedup import latest_per_key, null_last_desc
from strayline.session import work_path
from strayline.sources.files import read_json_documents, write_json_documents
from strayline.sources.http import fetch_table, replay_fetch
from strayline.sources.tables import read_table

MISSING = "없음"
DEFAULT_AS_OF = dt.date(2023, 1, 1)


def _daily(spark, root):
    return read_table(spark, root, "box_office_daily",
                      ["movie_code", "rank", "std_date", "audi_cnt", "sales_amt", "area_cd", "loaded_at"])


def _movies(spark, root):
    return read_table(spark, root, "movies", ["movie_code", "movie_name", "open_date", "hit_grade"])


def opening_rank_flags(daily: DataFrame, movies: DataFrame, days: int = 7) -> DataFrame:
    """Did each movie open at rank one, and had its rank dropped ``days`` later?

    Only the chart rows dated exactly on the opening day or ``days`` after it take
    part; they are paired per movie (repeated daily rows multiply, as the pairing
    is a join), then attached to the movie and rows with any NULL are dropped.
    """
    opened = movies.select("movie_code", "open_date").where(F.col("open_date").isNotNull())
    charted = daily.select("movie_code", "rank", "std_date").join(opened, "movie_code")
    offset = F.datediff(F.col("std_date"), F.col("open_date"))
    near = charted.where(offset.isin(0, days)).select("movie_code", "rank", offset.alias("d"))
    first = near.where(F.col("d") == 0).select("movie_code", F.col("rank").alias("r0"))
    later = near.where(F.col("d") == days).select("movie_code", F.col("rank").alias("r7"))
    flags = first.join(later, "movie_code").select(
        "movie_code",
        yes_no(F.col("r0") == 1).alias("open_first_rank_yn"),
        yes_no(F.col("r0") < F.col("r7")).alias("sec_week_rank_drop"),
    )
    out = movies.select("movie_code", "movie_name", "hit_grade").join(flags, "movie_code")
    return out.na.drop("any")


def opening_rank_mart(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Opening-rank mart: code, name, grade, opened-first flag and dropped-a-week-later flag."""
    return opening_rank_flags(_daily(spark, root), _movies(spark, root), days)


def mart_overwrite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the rank mart table in full with the current result and read it back."""
    target = target or work_path(spark, "rank_mart")
    mart = opening_rank_mart(spark, root)
    mart.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedup_box_office(daily: DataFrame) -> DataFrame:
    """One chart row per (movie, day, area): latest load, then larger audience, then better rank."""
    order = [F.col("loaded_at"), F.col("audi_cnt"), null_last_desc(F.col("rank")), F.col("sales_amt")]
    out = latest_per_key(daily, ["movie_code", "std_date", "area_cd"], order,
                         ["rank", "audi_cnt", "sales_amt", "loaded_at"])
    return out.select("movie_code", "std_date", "area_cd", "rank", "audi_cnt", "sales_amt", "loaded_at")


def box_office_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows with earlier loads of the same chart day removed."""
    return dedup_box_office(_daily(spark, root))


def movie_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's chart run: first and last day, days charted, best rank, audience."""
    chart = dedup_box_office(_daily(spark, root))
    movies = _movies(spark, root).select("movie_code", "movie_name", "open_date")
    # Movie-days first: distinct days per movie are then a plain count, and a
    # movie with many areas is already reduced inside each task.
    per_day = chart.groupBy("movie_code", "std_date").agg(
        F.min("rank").alias("best_rank"), F.sum("audi_cnt").alias("audience"))
    joined = per_day.join(movies, "movie_code", "left")
    before = F.when(F.col("std_date") < F.col("open_date"), 1).otherwise(0)
    runs = joined.groupBy("movie_code").agg(
        F.first("movie_name", ignorenulls=True).alias("movie_name"),
        F.min("std_date").alias("first_day"),
        F.max("std_date").alias("last_day"),
        F.count("*").alias("chart_days"),
        F.min("best_rank").alias("best_rank"),
        F.sum("audience").alias("audience"),
        F.sum(before).alias("_before"),
        F.max(F.col("open_date").isNotNull().cast("int")).alias("_has_open"),
    )
    return runs.select(
        "movie_code", "movie_name", "first_day", "last_day", "chart_days",
        F.col("best_rank").cast("int").alias("best_rank"), F.col("audience").cast("bigint").alias("audience"),
        F.when(F.col("_has_open") == 1, F.col("_before").cast("bigint")).alias("days_before_open"),
    )


def _web_pages(spark, root, columns):
    return read_table(spark, root, "web_pages", columns)


def latest_movie_pages_of(pages: DataFrame) -> DataFrame:
    ok = pages.where(F.col("movie_code").isNotNull() & (F.col("http_status") == 200))
    out = latest_per_key(ok, ["movie_code"], [F.col("fetched_at"), F.col("page_id")],
                         ["page_id", "url", "fetched_at"])
    return out


def latest_movie_pages(spark: SparkSession, root: str) -> DataFrame:
    """The newest successful detail page of each movie code, code and page on one row."""
    pages = _web_pages(spark, root, ["page_id", "url", "movie_code", "fetched_at", "http_status"])
    return latest_movie_pages_of(pages)


RATING_SELECTORS = ["h3.h_movie", "span.st_on", "div.spc_score_area", "a#pointNetizenPersentBasic"]


def _item_or_missing(text, sep: str, index: int):
    part = F.get(F.split(text, sep), index)
    return F.coalesce(part, F.lit(MISSING))


def page_fields(pages: DataFrame) -> DataFrame:
    """Title and three ratings per page; each field falls back to ``없음`` on its own."""
    texts = element_texts_udf(RATING_SELECTORS, ["t", "a", "e", "n"])(F.col("html"))
    raw = pages.select("movie_code", texts.alias("x"))
    return raw.select(
        "movie_code",
        _item_or_missing(F.col("x.t"), "\n", 1).alias("title"),
        F.coalesce(F.replace(F.get(F.split(F.col("x.a"), " "), 2), F.lit("점"), F.lit("")),
                   F.lit(MISSING)).alias("audi_sc"),
        _item_or_missing(F.col("x.e"), "\n\n", 2).alias("expe_sc"),
        F.coalesce(F.col("x.n"), F.lit(MISSING)).alias("neti_sc"),
    )


def movie_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """Rating fields extracted from each movie's latest detail page."""
    pages = _web_pages(spark, root, ["page_id", "url", "movie_code", "fetched_at", "http_status", "html"])
    latest = latest_movie_pages_of(pages).select("page_id")
    chosen = pages.join(latest, "page_id", "left_semi").select("movie_code", "html")
    return page_fields(chosen)


RATING_COLUMN_DOCS = {
    "movie_code": "movie code of the box-office service",
    "std_date": "harvest date, yyyyMMdd",
    "title": "movie title as shown on the detail page",
    "audi_sc": "audience rating",
    "expe_sc": "critic rating",
    "neti_sc": "netizen rating",
}


def rating_harvest(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                   target: str | None = None) -> DataFrame:
    """One rating row per movie for the run date, also written as wrapped JSON documents.

    Documents are ``{meta: {desc, cols}, data: [row]}``, one per movie and day,
    in ``<target>/day=<yyyyMMdd>/``.  Failed page fetches are logged by
    ``movie_fetch_failures``, and written as JSON lines to ``<target>_failures``; a bad
    page only yields ``없음`` fields.
    """
    day = compact_date(as_of)
    fields = movie_page_fields(spark, root)
    rows = fields.select("movie_code", F.lit(day).alias("std_date"), "title", "audi_sc", "expe_sc", "neti_sc")
    target = target or work_path(spark, "ratings")
    write_json_documents(rows, target, "movie ratings harvested from detail pages", RATING_COLUMN_DOCS,
                         day_col="std_date")
    movie_fetch_failures(spark, root).write.mode("append").json(f"{target}_failures")
    return rows


def rating_snapshot_read(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         source: str | None = None) -> DataFrame:
    """Read back one day's rating documents for every movie listed in ``movies``."""
    if source is None:
        source = work_path(spark, "ratings")
        rating_harvest(spark, root, as_of, target=source)
    day = compact_date(as_of)
    docs = read_json_documents(spark, source, day)
    keys = _movies(spark, root).select("movie_code")
    return docs.join(keys, "movie_code", "left_semi").select(
        "movie_code", "std_date", "title", "audi_sc", "expe_sc", "neti_sc")


def _rating(text):
    """A rating text as a number; anything but digits with an optional fraction gives NULL."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
    return F.when(trimmed.rlike(r"^[0-9]+(\.[0-9]+)?\z"), trimmed.try_cast("double"))


def movie_rating_mart(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, source: str | None = None,
                      target: str | None = None) -> DataFrame:
    """Every movie's ratings of one harvest day as numbers, beside its chart run; replaces the mart table.

    Ratings come from the documents stored under ``source``; without one they are
    harvested first.  Movies without ratings or chart days stay, with NULLs.
    """
    ratings = rating_snapshot_read(spark, root, as_of, source).select(
        "movie_code", _rating(F.col("audi_sc")).alias("audience_rating"),
        _rating(F.col("expe_sc")).alias("critic_rating"), _rating(F.col("neti_sc")).alias("user_rating"))
    runs = movie_chart_runs(spark, root).select("movie_code", "chart_days", "best_rank", "audience")
    mart = _movies(spark, root).select("movie_code", "movie_name") \
        .join(ratings, "movie_code", "left").join(runs, "movie_code", "left")
    target = target or work_path(spark, "rating_mart")
    mart.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def movie_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Movie page fetches that failed (bad status or no html), for a later retry."""
    pages = _web_pages(spark, root, ["page_id", "movie_code", "url", "http_status", "html"])
    bad = pages.where(F.col("movie_code").isNotNull() & (
        (F.col("http_status") != 200) | F.col("html").isNull() | (F.length("html") == 0)))
    error = (F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
             .otherwise(F.lit("empty page")))
    return bad.select("page_id", "movie_code", "url", "http_status", F.lit("Fail").alias("is_success"),
                      F.lit("movie_score").alias("job_type"), error.alias("error"))


BREED_BASE = "https://encyclopedia.example/"
MOVIE_DETAIL_URL = "https://movie.example/film/detail?code="
BREED_LIST_URL = "https://encyclopedia.example/breeds/list?group=17&page="


def page_fetch(spark: SparkSession, root: str, transport=None, detail_url: str = MOVIE_DETAIL_URL,
               list_url: str = BREED_LIST_URL, list_pages: int | None = None) -> DataFrame:
    """Fetch every movie's detail page and the breed list pages, keeping body, status and error.

    The plan has one request per movie code (no collect of codes to the
    driver) and one per list page; unless ``list_pages`` says how many there are, the
    archive's own list pages tell.  With a ``transport`` the pages are fetched
    over HTTP; without one the newest archived fetch of each url answers it.
    """
    movies = _movies(spark, root).select("movie_code").distinct()
    details = movies.select("movie_code", F.concat(F.lit(detail_url), F.col("movie_code")).alias("url"))
    if list_pages is None:
        known = _list_pages(_web_pages(spark, root, ["url", "movie_code"]))
        list_pages = known.agg(F.max("list_page")).first()[0] or 1
    lists = spark.range(1, list_pages + 1).select(
        F.lit(None).cast("string").alias("movie_code"),
        F.concat(F.lit(list_url), F.col("id").cast("string")).alias("url"))
    plan = details.unionByName(lists).withColumn("params", F.create_map().cast("map<string,string>"))
    if transport is not None:
        return fetch_table(plan, transport).drop("params")
    archive = _web_pages(spark, root, ["url", "fetched_at", "page_id", "http_status", "html"]) \
        .withColumnRenamed("html", "body")
    return replay_fetch(plan, archive, ["url"], ["fetched_at", "page_id"]).drop("params")


def _list_pages(pages: DataFrame) -> DataFrame:
    lists = pages.where(F.col("movie_code").isNull() & F.col("url").contains("page="))
    page_no = (F.regexp_substr(F.substring_index(F.col("url"), "page=", -1), F.lit(r"^\d+"))).try_cast("int")
    return lists.withColumn("list_page", page_no)


def _slots(lists: DataFrame, block: str, limit: int) -> DataFrame:
    links = block_links_udf(block, limit)(F.col("html"))
    return lists.select("page_id", "list_page", F.posexplode_outer(links).alias("p", "link"))


def breed_link_crawl(spark: SparkSession, root: str, base: str = BREED_BASE,
                     block: str = "div.info_area", limit: int = 15) -> DataFrame:
    """First link of each of the first fifteen info blocks of every breed list page."""
    pages = _web_pages(spark, root, ["page_id", "url", "movie_code", "http_status", "html"])
    lists = _list_pages(pages).where(F.col("http_status") == 200)
    slots = _slots(lists, block, limit).where(F.startswith(F.col("link"), F.lit("1")))
    return slots.select("page_id", "list_page", (F.col("p") + 1).cast("int").alias("slot"),
                        F.concat(F.lit(base), F.substring(F.col("link"), 2, 1 << 30)).alias("url"))


def breed_link_failures(spark: SparkSession, root: str, block: str = "div.info_area",
                        limit: int = 15) -> DataFrame:
    """Every breed list slot without a link, and every list page that failed to fetch."""
    pages = _web_pages(spark, root, ["page_id", "url", "movie_code", "http_status", "html"])
    lists = _list_pages(pages)
    fetch = lists.where(F.col("http_status") != 200).select(
        "page_id", "list_page", F.lit(None).cast("int").alias("slot"), F.lit("fetch").alias("reason"))
    ok = lists.where(F.col("http_status") == 200)
    links = block_links_udf(block, limit)(F.col("html"))
    padded = ok.select("page_id", "list_page", links.alias("links")).select(
        "page_id", "list_page", "links", F.explode(F.sequence(F.lit(1), F.lit(limit))).alias("slot"))
    entry = F.get(F.col("links"), F.col("slot") - 1)
    reason = F.when(entry.isNull(), F.lit("no block")).when(entry == F.lit("0"), F.lit("no link"))
    slots = padded.select("page_id", "list_page", F.col("slot").cast("int").alias("slot"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    return fetch.unionByName(slots).withColumn("is_success", F.lit("Fail"))
