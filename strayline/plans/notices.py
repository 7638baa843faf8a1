"""The shelter-notice ETL: landing, flattening, cleaning, exports and audits.

Jobs take ``(spark, root)`` where ``root`` holds the raw tables, plus keyword
parameters (run date ``as_of`` and so on) whose defaults are the daily run's.
Writing jobs take an optional target path; without one they write under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strayline.functions.cleaning import (CLOSED_PREFIX, IN_CARE, breed_name, color_code, compact_date,
                                          has_weight_number, strip_unit)
from strayline.session import work_path
from strayline.sources import notices as src
from strayline.sources.files import read_csv, string_schema, write_csv
from strayline.sources.http import daily_request_plan, fetch_table, replay_fetch
from strayline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2023, 1, 1)
SECRET_PARAMS = ["serviceKey"]


def day_list(as_of: dt.date, first: int, last: int) -> list[str]:
    """``yyyyMMdd`` texts of the days ``first`` to ``last`` days before ``as_of`` (inclusive)."""
    lo, hi = min(first, last), max(first, last)
    return [compact_date(as_of - dt.timedelta(days=n)) for n in range(lo, hi + 1)]


def landing(spark: SparkSession, root: str, days: list[str] | None = None, with_params: bool = False) -> DataFrame:
    """The raw fetch table, pruned to the needed columns and (optionally) days.

    The day filter is an ``IN`` list on ``req_day`` and reaches the Parquet scan.
    """
    cols = list(src.LANDING_COLUMNS) + (["request_params"] if with_params else [])
    df = read_table(spark, root, "notice_landing", cols)
    if days is not None:
        df = df.where(F.col("req_day").isin(days))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing bodies is the costly step; a large landing table already has
    many splits and is left alone, a small one is redistributed so that every
    core parses a share.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def shelters(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["st_cd", "care_nm", "addr_detail", "care_tel", "latitude", "longitude", "sigungu_cd", "care_id"]
    return read_table(spark, root, "shelters", cols)


def districts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "districts", ["sigungu_cd", "sigungu_nm", "sido_cd", "sido_nm"])


def current_notices(spark: SparkSession, root: str) -> DataFrame:
    """Latest listed state of every notice across all readable fetches (the base table)."""
    return src.current_notices_of(landing(spark, root))


# --------------------------------------------------------------------------- landing

def redact(params):
    """Request parameters without secret entries (the service key)."""
    return F.map_filter(params, lambda k, v: ~k.isin(SECRET_PARAMS))


def notice_ingest(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 40,
                  target: str | None = None, failures: str | None = None) -> DataFrame:
    """Land the newest successful fetch of each requested day and page, body unchanged.

    The raw store is Parquet partitioned by ``req_day``; dynamic partition
    overwrite replaces only the days being landed, so re-landing a window, or an
    overlapping later one, leaves one row per day and page.  Fetches that were
    not landed (status other than 200) are appended to ``failures`` as JSON
    lines, without the service key.  Returns the landed rows read back.
    """
    days = day_list(as_of, 0, days_back)
    target = target or work_path(spark, "notice_store")
    failures = failures or work_path(spark, "notice_failures")
    fetches = landing(spark, root, days, with_params=True)
    stored = src.with_parsed_body(src.stored_fetches(fetches))
    full = F.when(F.col("readable"), F.size("items") == F.col("num_rows").try_cast("int"))
    rows = stored.select("page_no", "fetch_id", "fetched_at", "body", full.alias("full_page"), "req_day")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("req_day").parquet(target))
    failed = fetches.where(F.col("http_status") != 200).select(
        "fetch_id", "req_day", F.lit("fetch").alias("stage"), F.lit("Fail").alias("is_success"),
        "http_status", redact(F.col("request_params")).alias("params"),
        F.concat(F.lit("http status "), F.col("http_status").cast("string")).alias("error"))
    failed.write.mode("append").json(failures)
    return read_landed(spark, target, days)


LANDED_SCHEMA = T.StructType([
    T.StructField("page_no", T.IntegerType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("body", T.StringType()),
    T.StructField("full_page", T.BooleanType()), T.StructField("req_day", T.StringType()),
])


def read_landed(spark: SparkSession, store: str, days: list[str] | None = None) -> DataFrame:
    """Read the raw store back; a day filter prunes partitions."""
    df = spark.read.schema(LANDED_SCHEMA).parquet(store)
    if days is not None:
        df = df.where(F.col("req_day").isin(days))
    return df.select("req_day", "page_no", "fetch_id", "fetched_at", "body", "full_page")


def notice_fetch_failures(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 40,
                          target: str | None = None) -> DataFrame:
    """Failed fetches of the refresh window and landed fetches whose body is unreadable.

    Superseded status-200 fetches are not reported.  Records are appended to
    ``target`` as JSON lines; the service key never leaves the job.
    """
    days = day_list(as_of, 0, days_back)
    fetches = landing(spark, root, days, with_params=True)
    fetch_fail = fetches.where(F.col("http_status") != 200).select(
        "fetch_id", "req_day", F.lit("fetch").alias("stage"), "http_status", "request_params",
        F.concat(F.lit("http status "), F.col("http_status").cast("string")).alias("error"))
    stored = src.with_parsed_body(src.stored_fetches(fetches))
    parse_fail = stored.where(~F.col("readable")).select(
        "fetch_id", "req_day", F.lit("parse").alias("stage"), "http_status", "request_params",
        F.lit("body is not a readable notice document").alias("error"))
    out = fetch_fail.unionByName(parse_fail).select(
        "fetch_id", "req_day", "stage", F.lit("Fail").alias("is_success"), "http_status",
        redact(F.col("request_params")).alias("params"), "error")
    target = target or work_path(spark, "notice_failures")
    out.write.mode("append").json(target)
    return out


NOTICE_SERVICE_URL = "https://notice-service.example/abandonmentPublic"
REQUEST_PARAMS = {"numOfRows": "1000", "_type": "json"}


def more_notices(body: str, page_no: int) -> bool:
    """Whether a day has notices after this page, by the totals in the response."""
    try:
        found = json.loads(body)["response"]["body"]
        return page_no * int(found["numOfRows"]) < int(found["totalCount"])
    except (ValueError, KeyError, TypeError):
        return False


def notice_fetch(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 40,
                 transport=None, url: str = NOTICE_SERVICE_URL) -> DataFrame:
    """Send the planned daily requests and keep each response with its status and error.

    With a ``transport`` the requests go over HTTP in ``mapInPandas`` tasks, page
    after page until a day's notices are complete; without one every recorded page
    of the landing table answers (the newest fetch of each), which re-runs a window
    offline.
    """
    plan = daily_request_plan(spark, url, as_of, days_back, REQUEST_PARAMS)
    if transport is not None:
        return fetch_table(plan, transport, more=more_notices)
    recorded = landing(spark, root, day_list(as_of, 0, days_back))
    later = recorded.where("page_no > 1").select("req_day", "page_no").distinct()
    page = lambda k, v: F.when(k == F.lit("pageNo"), F.col("page_no").cast("string")).otherwise(v)
    plan = plan.unionByName(plan.drop("page_no").join(later, "req_day").withColumn("params", F.transform_values("params", page)))
    out = replay_fetch(plan, recorded, ["req_day", "page_no"], ["fetched_at", "fetch_id"])
    return out.select("req_day", "page_no", "url", redact(F.col("params")).alias("params"),
                      "http_status", "body", "error")


# --------------------------------------------------------------------------- items

def notice_items_observed(spark: SparkSession, root: str, days: list[str] | None = None):
    """Items of the stored readable bodies plus an observation counting unreadable bodies.

    The count is gathered while the items are computed (no extra pass); read it
    with ``observation.get["unreadable"]`` after an action on the items.
    """
    obs = Observation("stored_bodies")
    parsed = src.with_parsed_body(src.stored_fetches(landing(spark, root, days)))
    parsed = parsed.observe(obs, F.count_if(~F.col("readable")).alias("unreadable"),
                            F.count("*").alias("stored"))
    return src.explode_items(parsed, ["req_day", "page_no", "fetch_id"]), obs


def notice_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed item of every stored readable notice document, fields as raw text."""
    items, _ = notice_items_observed(spark, root)
    return items


def color_family_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct free-text colour of the notices and its colour-family codes."""
    items, _ = notice_items_observed(spark, root)
    colors = items.select(F.col("colorCd").alias("color_text")).distinct()
    return colors.select("color_text", color_code(F.col("color_text")).alias("color"))


def cleaned_columns(items: DataFrame) -> dict:
    """The cleaned warehouse columns, by name."""
    return {
        "desertion_no": F.col("desertionNo"),
        "color": color_code(F.col("colorCd")),
        "sex": F.col("sexCd"),
        "kind_nm": breed_name(F.col("kindCd")),
        "age": strip_unit(F.col("age")),
        "weight": strip_unit(F.col("weight")),
        "neuter_yn": F.col("neuterYn"),
        "process_state": F.col("processState"),
        "happen_dt": F.col("happenDt"),
        "happen_place": F.col("happenPlace"),
        "special_mark": F.col("specialMark"),
        "profile": F.col("filename"),
        "notice_dt": F.col("noticeSdt"),
        "st_nm": F.col("careNm"),
        "raw_color": F.col("colorCd"),
    }


DAILY_COLUMNS = ["desertion_no", "color", "sex", "kind_nm", "age", "weight", "neuter_yn", "process_state",
                 "happen_dt", "happen_place", "special_mark", "profile", "st_cd", "std_date", "notice_dt"]


def daily_notices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 20,
                  report: str | None = None) -> DataFrame:
    """Notices of the last twenty stored days in the fifteen-column warehouse shape.

    Documents are parsed with a declared schema; unreadable stored days give no
    rows and are listed in ``report`` (day, page and reason).  Shelters are attached
    by exact phone text with a left join; a phone shared by k shelters gives k
    rows, as the warehouse load does.
    """
    days = day_list(as_of, 1, days_back)
    skipped_days(spark, root, days).write.mode("overwrite").json(report or work_path(spark, "daily_skipped_days"))
    items, _ = notice_items_observed(spark, root, days)
    cols = cleaned_columns(items)
    base = items.select(*[cols[c].alias(c) for c in DAILY_COLUMNS if c not in ("st_cd", "std_date")],
                        F.col("careTel").alias("_tel"))
    shel = shelters(spark, root, ["st_cd", "care_tel"])
    joined = base.join(shel, base["_tel"] == shel["care_tel"], "left")
    return joined.select(*[
        F.col("st_cd").cast("string").alias("st_cd") if c == "st_cd"
        else F.lit(compact_date(as_of)).alias("std_date") if c == "std_date"
        else F.col(c)
        for c in DAILY_COLUMNS])


def new_notices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned notices whose notice period starts on the run date."""
    return daily_notices(spark, root, as_of).where(F.col("notice_dt") == F.lit(compact_date(as_of)))


def closed_notices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned notices whose case is closed (status begins with 종료)."""
    return daily_notices(spark, root, as_of).where(F.startswith(F.col("process_state"), F.lit(CLOSED_PREFIX)))


# --------------------------------------------------------------------------- exports

HISTORY_COLUMNS = ["desertion_no", "color", "sex", "kind_nm", "age", "weight", "neuter_yn", "process_state",
                   "happen_dt", "happen_place", "special_mark", "profile", "st_nm"]
RAW_COLOR_COLUMNS = ["desertion_no", "color", "kind_nm", "age", "weight", "neuter_yn", "process_state",
                     "happen_dt", "happen_place", "special_mark", "profile"]


def _export(spark, root, as_of, first, last, columns, raw_color, target, report):
    days = day_list(as_of, first, last)
    items, _ = notice_items_observed(spark, root, days)
    cols = cleaned_columns(items)
    if raw_color:
        cols["color"] = cols["raw_color"]
    rows = items.select(*[cols[c].alias(c) for c in columns])
    write_csv(rows, target)
    skipped_days(spark, root, days).write.mode("overwrite").json(report or f"{target}_skipped_days")
    return read_csv(spark, target, string_schema(columns))


def history_export(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None,
                   report: str | None = None) -> DataFrame:
    """Days 365 to 200 before the run date as a thirteen-column CSV, colour coded.

    Returns the rows as the written CSV reads back.  Days without a stored or
    readable body are skipped and listed in ``report`` (default: beside the
    target).
    """
    target = target or work_path(spark, "history_export")
    return _export(spark, root, as_of, 200, 365, HISTORY_COLUMNS, False, target, report)


def raw_color_export(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, target: str | None = None,
                     report: str | None = None) -> DataFrame:
    """Days 364 to 1 before the run date as an eleven-column CSV, colour as written."""
    target = target or work_path(spark, "raw_color_export")
    return _export(spark, root, as_of, 1, 364, RAW_COLOR_COLUMNS, True, target, report)


def skipped_days(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """(req_day, page_no, reason) for each day and page whose stored body is missing or unreadable."""
    fetches = landing(spark, root)
    pages = fetches.select("page_no").distinct()
    wanted = pages.select("page_no", F.explode(F.array(*[F.lit(d) for d in days])).alias("req_day"))
    window = fetches.where(F.col("req_day").isin(days))
    stored = src.with_parsed_body(src.stored_fetches(window)).select("req_day", "page_no", "readable")
    joined = wanted.join(stored, ["req_day", "page_no"], "left")
    reason = F.when(F.col("readable").isNull(), F.lit("missing")).when(~F.col("readable"), F.lit("unreadable"))
    return joined.select("req_day", "page_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def unreadable_notice_days(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                           first: int = 1, last: int = 364) -> DataFrame:
    """Days of a read range whose stored body is missing or unreadable, per page."""
    return skipped_days(spark, root, day_list(as_of, first, last))


BACKFILL_COLUMNS = ["desertion_no", "color", "sex", "kind_nm", "age", "weight", "neuter_yn", "process_state",
                    "happen_dt", "happen_place", "special_mark", "profile", "st_cd"]


def warehouse_backfill(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, source: str | None = None,
                       target: str | None = None) -> DataFrame:
    """Read the history export back, swap shelter name for code, append to the warehouse.

    The name match is an exact inner join (unmatched rows are dropped, a shared
    name multiplies rows).  Appending is not idempotent, as in the source job.
    Returns the rows appended.
    """
    if source is None:
        source = work_path(spark, "history_export")
        history_export(spark, root, as_of, target=source)
    export = read_csv(spark, source, string_schema(HISTORY_COLUMNS))
    shel = shelters(spark, root, ["st_cd", "care_nm"])
    joined = export.join(shel, export["st_nm"] == shel["care_nm"], "inner")
    rows = joined.select(*[F.col(c).cast("string").alias(c) if c == "st_cd" else F.col(c) for c in BACKFILL_COLUMNS])
    target = target or work_path(spark, "warehouse_notices")
    rows.write.mode("append").parquet(target)
    return rows


# --------------------------------------------------------------------------- history of states

def ordered_listings(fetches: DataFrame) -> DataFrame:
    """Every readable listing of a notice with its position in fetch order."""
    items = src.readable_fetch_items(fetches).where(F.col("desertionNo").isNotNull())
    return items.withColumn("ord", F.struct("fetched_at", "fetch_id", "pos"))


def notice_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a notice's status between consecutive readable fetches that list it."""
    listings = ordered_listings(landing(spark, root))
    # The first listing of a notice within one fetch stands for that fetch.
    per_fetch = listings.groupBy(F.col("desertionNo").alias("desertion_no"), "fetch_id", "fetched_at").agg(
        F.min_by("processState", "pos").alias("state"))
    w = Window.partitionBy("desertion_no").orderBy("fetched_at", "fetch_id")
    with_prev = per_fetch.select("*", F.lag("state").over(w).alias("from_state"),
                                 F.row_number().over(w).alias("n"))
    changed = with_prev.where((F.col("n") > 1) & ~F.col("from_state").eqNullSafe(F.col("state")))
    return changed.select("desertion_no", "fetch_id", "fetched_at", "from_state", F.col("state").alias("to_state"))


# --------------------------------------------------------------------------- shelters and audits

def shelters_by_phone(spark, root):
    """Shelter codes per exact phone text (a small table, one row per phone)."""
    shel = shelters(spark, root, ["st_cd", "care_tel"]).where(F.col("care_tel").isNotNull())
    return shel.groupBy("care_tel").agg(F.count("*").cast("int").alias("matches"),
                                       F.sort_array(F.collect_list("st_cd")).alias("st_cds"))


def shelter_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Current notices whose shelter phone matches no shelter or several shelters."""
    notices = current_notices(spark, root).select("desertion_no", "care_tel", "care_nm")
    phones = shelters_by_phone(spark, root)
    joined = notices.join(phones, "care_tel", "left")
    out = joined.select("desertion_no", "care_tel", "care_nm",
                        F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
                        F.coalesce(F.col("st_cds"), F.array().cast("array<bigint>")).alias("st_cds"))
    return out.where(F.col("matches") != 1)


def shelter_intake_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Notices per shelter and month of notice start, and how many are closed."""
    notices = current_notices(spark, root).select("desertion_no", "care_tel", "notice_dt", "process_state")
    shel = shelters(spark, root, ["st_cd", "care_tel"])
    joined = notices.join(shel, "care_tel", "left")
    month = F.when(F.col("notice_dt").rlike(r"^[0-9]{8}\z"), F.substring("notice_dt", 1, 6))
    closed = F.startswith(F.col("process_state"), F.lit(CLOSED_PREFIX))
    # desertion_no is unique in current_notices and st_cd in shelters, so each
    # (notice, shelter) row is distinct and plain counts are distinct counts.
    return joined.groupBy("st_cd", month.alias("month")).agg(
        F.count("*").alias("notices"), F.count_if(F.coalesce(closed, F.lit(False))).alias("closed"))


def weight_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Current notices whose weight text has no number directly before ``(Kg)``."""
    notices = current_notices(spark, root).select("desertion_no", "weight_text")
    return notices.where(~has_weight_number(F.col("weight_text")))


def _plain_number(c):
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), trimmed.try_cast("double"))


def shelter_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every shelter with its district and province names and numeric coordinates."""
    shel = shelters(spark, root)
    dist = districts(spark, root)
    joined = shel.join(dist, "sigungu_cd", "left")
    return joined.select("st_cd", "care_nm", "care_tel", "sigungu_cd", "sigungu_nm", "sido_cd", "sido_nm",
                         _plain_number(F.col("latitude")).alias("latitude"),
                         _plain_number(F.col("longitude")).alias("longitude"))


def _shelter_regions(spark, root):
    shel = shelters(spark, root, ["st_cd", "care_nm", "care_tel", "sigungu_cd"])
    dist = districts(spark, root)
    return shel.join(dist, "sigungu_cd", "left")


def province_notice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current notices and animals still in care per province reached by shelter phone."""
    notices = current_notices(spark, root).select("desertion_no", "care_tel", "process_state")
    provinces = _shelter_regions(spark, root).where(F.col("sido_cd").isNotNull()) \
        .select("care_tel", "sido_cd", "sido_nm").distinct()
    joined = notices.join(provinces, "care_tel", "left")
    in_care = F.coalesce(F.col("process_state") == F.lit(IN_CARE), F.lit(False))
    # After the distinct above, each notice meets each province once.
    return joined.groupBy("sido_cd", "sido_nm").agg(F.count("*").alias("notices"),
                                                   F.count_if(in_care).alias("in_care"))


SEARCH_COLUMNS = ["desertion_no", "kind_nm", "color", "age_text", "weight_text", "sex", "neuter_yn",
                  "process_state", "notice_dt", "st_cd", "care_nm", "sigungu_cd", "sigungu_nm", "sido_cd", "sido_nm"]


def search_animals(spark: SparkSession, root: str, sido_cd: int | None = None, sigungu_cd: int | None = None,
                   kind_nm: str | None = None) -> DataFrame:
    """Current notices filtered by any of province, district and breed (each optional)."""
    notices = current_notices(spark, root).drop("care_nm")
    regions = _shelter_regions(spark, root)
    joined = notices.join(regions, "care_tel", "left")
    if sido_cd is not None:
        joined = joined.where(F.col("sido_cd") == F.lit(sido_cd))
    if sigungu_cd is not None:
        joined = joined.where(F.col("sigungu_cd") == F.lit(sigungu_cd))
    if kind_nm is not None:
        joined = joined.where(F.col("kind_nm") == F.lit(kind_nm))
    return joined.select(*SEARCH_COLUMNS)


def search_page(spark: SparkSession, root: str, page: int = 2, size: int = 20) -> DataFrame:
    """One page of search results in a stable total order; pages count from one.

    ``orderBy().offset().limit()`` plans as a top-N (each task keeps only its
    best ``page * size`` rows), not a full sort.
    """
    results = search_animals(spark, root)
    order = [F.col("notice_dt").desc_nulls_last(), F.col("desertion_no").asc(), F.col("st_cd").asc_nulls_first()]
    skip = (page - 1) * size
    top = results.orderBy(*order).offset(skip).limit(size)
    numbered = top.withColumn("row_no", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint"))
    return numbered.select("row_no", "desertion_no", "kind_nm", "notice_dt", "st_cd", "care_nm")
