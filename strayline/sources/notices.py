"""Parsing the landed responses of the public notice service.

A landed fetch holds the response body exactly as received.  A *readable* body
is JSON whose ``response.body.items`` is ``""`` (a day without notices) or an
object whose ``item`` is one object or an array of objects.  Parsing is done
with ``from_json`` and declared schemas, JVM side: string-typed fields keep the
raw JSON text of nested values, which lets one pass tell an array from a bare
object and an empty day from a broken one without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayline.functions.cleaning import breed_name, color_code

ITEM_FIELDS = [
    "desertionNo", "filename", "happenDt", "happenPlace", "kindCd", "colorCd", "age", "weight",
    "noticeNo", "noticeSdt", "noticeEdt", "popfile", "processState", "sexCd", "neuterYn",
    "specialMark", "careNm", "careTel", "careAddr", "orgNm",
]
ITEM_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in ITEM_FIELDS) + ">"
ENVELOPE_SCHEMA = (
    "response struct<body: struct<items: string, numOfRows: string, pageNo: string, totalCount: string>>"
)

LANDING_COLUMNS = ["fetch_id", "req_day", "page_no", "fetched_at", "http_status", "body"]


def with_parsed_body(fetches: DataFrame) -> DataFrame:
    """Add ``readable``, ``items`` (array of item structs) and ``num_rows`` parsed from ``body``.

    The parse runs as staged projections, each step referencing the previous
    one's output column: every intermediate JSON value is parsed once per row
    (an expression used in several ``CASE`` branches would otherwise be
    evaluated in each).  ``items`` is empty for an empty day and NULL when the
    body is unreadable.
    """
    cols = fetches.columns
    # As the only element of an array, a body followed by more text is not readable.
    bodies = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<struct<{ENVELOPE_SCHEMA.replace('response ', 'response: ', 1)}>>")
    env = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    s1 = fetches.select(*cols, env["response"]["body"]["items"].alias("_items_txt"),
                        env["response"]["body"]["numOfRows"].alias("num_rows"))
    s2 = s1.select(*cols, "_items_txt", "num_rows",
                   F.from_json(F.col("_items_txt"), "item string")["item"].alias("_item_txt"))
    item_txt = F.col("_item_txt")
    elements = (F.when(F.startswith(item_txt, F.lit("[")), F.from_json(item_txt, "array<string>"))
                .when(F.startswith(item_txt, F.lit("{")), F.array(item_txt)))
    s3 = s2.select(*cols, "_items_txt", "num_rows", elements.alias("_elements"))
    all_objects = F.forall(F.col("_elements"), lambda e: F.coalesce(F.startswith(e, F.lit("{")), F.lit(False)))
    empty_day = F.coalesce(F.col("_items_txt") == F.lit(""), F.lit(False))
    s4 = s3.select(*cols, "num_rows", "_elements", empty_day.alias("_empty"),
                   (empty_day | F.coalesce(all_objects, F.lit(False))).alias("readable"))
    items = (F.when(F.col("_empty"), F.array().cast(f"array<{ITEM_SCHEMA}>"))
             .when(F.col("readable"), F.transform(F.col("_elements"), lambda e: F.from_json(e, ITEM_SCHEMA))))
    # A one-element generator ends the chain: filters on ``readable`` stay above
    # it instead of being rewritten into copies of the parse expressions.
    result = F.struct(F.col("readable"), items.alias("items"), F.col("num_rows"))
    return s4.select(*cols, F.inline(F.array(result)))


def latest_success_keys(landing: DataFrame) -> DataFrame:
    """``fetch_id`` of the newest status-200 fetch of each (req_day, page_no).

    Newest means latest ``fetched_at``, ties to the larger ``fetch_id``.  Only the
    small key columns are aggregated (with map-side partial aggregation), so
    bodies never travel through this shuffle.
    """
    ok = landing.where(F.col("http_status") == 200)
    return ok.groupBy("req_day", "page_no").agg(
        F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")
    )


def stored_fetches(landing: DataFrame) -> DataFrame:
    """The stored (landed) fetch of each day and page: its newest 200 fetch, body unchanged."""
    keys = latest_success_keys(landing).select("fetch_id")
    return landing.join(keys, "fetch_id", "left_semi")


def explode_items(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item element of readable bodies, with its 0-based array position.

    ``posexplode_outer`` plus a filter on its output (instead of a filter on
    ``readable`` before an inner explode) keeps the optimizer from copying the
    whole parse expression into a pushed-down predicate, where it would be
    evaluated again for every reference.  Unreadable bodies (NULL items) and
    empty days give no rows.
    """
    exploded = parsed.select(*keep, F.posexplode_outer("items").alias("pos", "item"))
    return exploded.where(F.col("pos").isNotNull()).select(
        *keep, F.col("pos").cast("int").alias("pos"), *[F.col("item")[f].alias(f) for f in ITEM_FIELDS])


def readable_fetch_items(landing: DataFrame) -> DataFrame:
    """Items of every readable status-200 fetch (not only the stored one)."""
    ok = landing.where(F.col("http_status") == 200)
    return explode_items(with_parsed_body(ok), ["fetch_id", "req_day", "fetched_at"])


CURRENT_COLUMNS = {
    "kind_cd": "kindCd", "color_cd": "colorCd", "age_text": "age", "weight_text": "weight",
    "sex": "sexCd", "neuter_yn": "neuterYn", "process_state": "processState",
    "happen_dt": "happenDt", "notice_dt": "noticeSdt", "happen_place": "happenPlace",
    "special_mark": "specialMark", "care_nm": "careNm", "care_tel": "careTel", "profile": "filename",
}


def current_notices_of(landing: DataFrame) -> DataFrame:
    """Latest listed state of every notice across all readable fetches.

    The winner per ``desertionNo`` is the item of the latest ``fetched_at``, then
    larger ``fetch_id``, then lower array position; it is chosen with one
    ``max_by`` aggregate, which combines partially before the shuffle.
    """
    items = readable_fetch_items(landing).where(F.col("desertionNo").isNotNull())
    payload = F.struct("fetch_id", "req_day", *[F.col(src).alias(dst) for dst, src in CURRENT_COLUMNS.items()])
    order = F.struct("fetched_at", "fetch_id", (-F.col("pos")).alias("neg_pos"))
    latest = items.groupBy(F.col("desertionNo").alias("desertion_no")).agg(
        F.max_by(payload, order).alias("n"))
    n = latest.select("desertion_no", "n.*")
    return n.select(
        "desertion_no", "fetch_id", "req_day", "kind_cd",
        breed_name(F.col("kind_cd")).alias("kind_nm"),
        "color_cd", color_code(F.col("color_cd")).alias("color"),
        "age_text", "weight_text", "sex", "neuter_yn", "process_state", "happen_dt", "notice_dt",
        "happen_place", "special_mark", "care_nm", "care_tel", "profile",
    )
